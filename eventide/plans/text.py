"""Text jobs over the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import text as T
from eventide.session import new_run_dir
from eventide.sources.tables import read_table
from eventide.sources.text import read_lines

TOKEN_VIEW = "tokens"

# The query the token view answers: every token occurrence.
TOKEN_VIEW_SQL = "select f0 from tokens"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised word counts over all lines."""
    return T.word_counts(lines(spark, data_dir).select("value"))


def word_count_file_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count normalised words and write them as ``word count`` lines to a folder; returns the
    counts read back from the written files."""
    counts = word_count(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "word_count_file_job") + "/out"
    T.write_word_count_lines(counts, out_dir)
    return written_counts(spark, out_dir)


def written_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts in a folder of ``word count`` lines."""
    parts = F.split(F.col("value"), " ", 2)
    return read_lines(spark, path).select(parts.getItem(0).alias("word"), parts.getItem(1).cast("long").alias("count"))


def word_count_path_job(spark: SparkSession, in_path: str, out_path: str) -> DataFrame:
    """Count the normalised words of the text file, or of all text files in the folder, at ``in_path``
    and write them as ``word count`` lines to the new folder ``out_path``; returns what was written."""
    T.write_word_count_lines(T.word_counts(read_lines(spark, in_path)), out_path)
    return written_counts(spark, out_path)


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's ten most telling words."""
    return T.keywords(lines(spark, data_dir).select("doc_path", "value"), "doc_path")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that stand together more often than chance would have it, such as names."""
    return T.word_pairs(lines(spark, data_dir).select("value"))


def verbatim_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-split token counts, case and punctuation kept."""
    return T.verbatim_word_counts(lines(spark, data_dir).select("value"))


def token_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the token stream as view ``tokens`` (column ``f0``) and select it with SQL."""
    T.register_token_view(spark, lines(spark, data_dir).select("value"), TOKEN_VIEW)
    return spark.sql(TOKEN_VIEW_SQL)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.distinct_lines(lines(spark, data_dir).select("value"))


def word_count_by_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised word counts per document."""
    return T.word_counts(lines(spark, data_dir).select("doc_path", "value"), by=["doc_path"])


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per normalised token with its line id and 1-based position."""
    return T.word_token_rows(lines(spark, data_dir).select("line_id", "value"),
                             keep=["line_id"], with_position=True)


# Reference SQL (DuckDB, over a view ``text_lines``) for what the text jobs return.

# Normalised word counts: lower-case, split on runs of non-ASCII-word characters.
WORD_COUNT_SQL = """
select word, count(*) as count
from (select unnest(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) as word
      from text_lines where value is not null)
where word <> ''
group by word
"""

# Space-split token occurrences with Java split semantics (trailing empty tokens dropped;
# a line of only spaces gives none).
VERBATIM_TOKENS_SQL = """
select unnest(string_split(rtrim(value, ' '), ' ')) as f0
from text_lines
where value is not null and not (value <> '' and rtrim(value, ' ') = '')
"""

VERBATIM_COUNT_SQL = f"select f0 as word, count(*) as count from ({VERBATIM_TOKENS_SQL}) group by f0"

TOKEN_TOTAL_SQL = f"select count(*) as tokens from ({VERBATIM_TOKENS_SQL})"

DISTINCT_LINES_SQL = "select distinct value from text_lines"

WORD_COUNT_BY_DOC_SQL = """
select doc_path, word, count(*) as count
from (select doc_path, unnest(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) as word
      from text_lines where value is not null)
where word <> ''
group by doc_path, word
"""

# Word tokens with their 1-based position among the line's kept tokens.
LINE_TOKENS_SQL = """
select line_id, cast(row_number() over (partition by line_id order by i) as integer) as pos, word
from (select line_id, unnest(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) as word,
             unnest(range(1, len(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) + 1)) as i
      from text_lines where value is not null)
where word <> ''
"""

WORD_COLLOCATIONS_SQL = """
with words as (select list_filter(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+'), lambda w: w <> '') as w
               from text_lines where value is not null),
places as (select w, unnest(range(1, len(w))) as i from words),
pairs as (select w[i] as first_word, w[i + 1] as second_word, count(*) as count from places group by all),
shares as (select *, sum(count) over (partition by first_word) as f, sum(count) over (partition by second_word) as s,
                  sum(count) over () as n from pairs)
select first_word, second_word, count, count::double * n / (f::double * s) as lift from shares where count >= 5
"""

DOCUMENT_KEYWORDS_SQL = f"""
with counts as ({WORD_COUNT_BY_DOC_SQL}),
spread as (select word, count(*) as held from counts group by word),
scored as (select doc_path, word, count, held, (select count(distinct doc_path) from counts) as n from counts join spread using (word))
select doc_path, cast(row_number() over (partition by doc_path order by round(count * ln(n / held), 6) desc, word) as integer) as rank,
       word, count, round(count * ln(n / held), 6) as score
from scored where held < n qualify rank <= 10
"""
