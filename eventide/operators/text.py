"""Word counts and token streams over text lines.

Counting is a plain ``groupBy``: Spark combines counts inside each task before the shuffle,
so frequent words (a hot key) cost one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.tokens import NON_WORD, verbatim_tokens, word_tokens
from eventide.session import materialize


def word_token_rows(df: DataFrame, line_col: str = "value", keep=(), separator: str = NON_WORD,
                    with_position: bool = False) -> DataFrame:
    """One row per normalised word token (column ``word``), with ``pos`` (1-based) if asked."""
    tokens = word_tokens(F.col(line_col), separator)
    cols = [F.col(c) for c in keep]
    if with_position:
        return (df.select(*cols, F.posexplode(tokens).alias("_pos", "word"))
                  .withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos")
                  .select(*keep, "pos", "word"))
    return df.select(*cols, F.explode(tokens).alias("word"))


def verbatim_token_rows(df: DataFrame, line_col: str = "value", keep=(), name: str = "word") -> DataFrame:
    """One row per space-separated token, with Java ``split(" ")`` semantics."""
    return df.select(*[F.col(c) for c in keep], F.explode(verbatim_tokens(F.col(line_col))).alias(name))


def word_counts(df: DataFrame, line_col: str = "value", by=(), separator: str = NON_WORD) -> DataFrame:
    """Occurrences of each normalised word (optionally per group such as a document)."""
    return (word_token_rows(df, line_col, keep=by, separator=separator)
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count")))


def word_pairs(df: DataFrame, line_col: str = "value", least: int = 5) -> DataFrame:
    """Neighbouring words of one line that occur at least ``least`` times: ``first_word``,
    ``second_word``, ``count`` and ``lift``, how many times as often they stand together as chance
    would have it. Rare pairs count in the totals that chance is reckoned from.

    Lines are read once, and all totals come from the pair counts. Those of a frequent word are
    combined in each task before they are shuffled."""
    words = df.select(word_tokens(F.col(line_col)).alias("w")).where(F.size("w") > 1)
    pair = F.explode(F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first_word"),
                                  F.slice("w", F.lit(2), F.size("w") - 1).alias("second_word")))
    counts = materialize(words.select(pair.alias("p")).select("p.*").groupBy("first_word", "second_word").agg(
        F.count(F.lit(1)).alias("count")))
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("_second"))
    total = counts.agg(F.sum("count").alias("_all"))                      # a single row
    lift = F.col("count").cast("double") * F.col("_all") / (F.col("_first").cast("double") * F.col("_second"))
    return (counts.where(F.col("count") >= least).join(firsts, "first_word").join(seconds, "second_word")
            .crossJoin(F.broadcast(total)).select("first_word", "second_word", "count", lift.alias("lift")))


def verbatim_word_counts(df: DataFrame, line_col: str = "value") -> DataFrame:
    """Occurrences of each space-separated token, compared exactly."""
    return verbatim_token_rows(df, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def register_token_view(spark: SparkSession, df: DataFrame, view: str, line_col: str = "value") -> DataFrame:
    """Expose the space-split token stream as a view with one string column ``f0``."""
    tokens = verbatim_token_rows(df, line_col, name="f0")
    tokens.createOrReplaceTempView(view)
    return tokens


def token_total(df: DataFrame, line_col: str = "value") -> DataFrame:
    """Number of space-split token occurrences (empty tokens count)."""
    return df.select(F.coalesce(F.sum(token_count(F.col(line_col))), F.lit(0)).cast("long").alias("tokens"))


def token_count(line):
    """Number of space-split tokens of a line (0 for NULL, whatever the SQL dialect settings)."""
    return F.when(line.isNotNull(), F.size(verbatim_tokens(line))).otherwise(F.lit(0))


def distinct_lines(df: DataFrame, line_col: str = "value") -> DataFrame:
    """Distinct lines, compared exactly (a grouping with no aggregate)."""
    return df.select(F.col(line_col).alias("value")).distinct()


def keywords(df: DataFrame, document: str, line_col: str = "value", top: int = 10) -> DataFrame:
    """The ``top`` words of every document that are frequent in it and rare across the others:
    occurrences times the logarithm of how many documents there are for each that holds the word,
    rounded to 6 decimals. Equal scores rank by word; words of all documents are left out."""
    # Counted once: all that follows works on one row per document and word.
    counts = materialize(word_counts(df, line_col, by=[document]))
    documents = counts.select(document).distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("held")).where(F.col("held") < documents)
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("count") * F.log(F.lit(documents) / F.col("held")), 6))
    place = F.row_number().over(Window.partitionBy(document).orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", place).where(F.col("rank") <= top).select(document, "rank", "word", "count", "score")


def write_word_count_lines(counts: DataFrame, path: str) -> None:
    """Write ``word count`` lines (one space, no header, no quoting) as text files."""
    (counts.select(F.concat_ws(" ", F.col("word"), F.col("count").cast("string")).alias("value"))
           .write.mode("errorifexists").option("lineSep", "\n").text(path))
