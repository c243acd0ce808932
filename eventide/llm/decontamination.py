"""Find benchmark questions in documents, also with other numbers, names or units filled in.

Texts are reduced to templates: numbers, names and units become typed placeholders, and case
and punctuation go. Windows of consecutive template words are hashed and joined with those of
the benchmark; a question shorter than a window is one of its own length. Where a window matches, the whole question is aligned with the document there,
since a new value may have more or fewer words than the old one. It counts as leaked if enough of
the template agrees and every name in the question was replaced by one and the same name
throughout. Equal numbers may stand for different things, so each may change on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_if_small, read_benchmark, read_documents
from eventide.session import materialize

WINDOW_WORDS = 10
MIN_PLAIN_SHARE = 0.6  # a window of little but placeholders says nothing
MIN_SHARE = 0.6        # share of the question's template that must agree

UNITS = ("mm|cm|m|km|g|kg|mg|t|ml|l|s|ms|min|h|hours?|days?|weeks?|months?|years?|minutes?|seconds?|miles?|feet|inch(?:es)?|"
         "pounds?|ounces?|litres?|liters?|meters?|metres?|grams?|dollars?|euros?|cents?|percent|%|€|\\$|°C|°F")
NUMBER, NAME, UNIT = "<num>", "<name>", "<unit>"
SLOTS = "array<struct<q: string, d: string, named: boolean>>"


def _spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def _words(text: Column) -> Column:
    """The text's words, separated by single spaces. A name of several words counts as one."""
    return F.regexp_replace(_spaced(text), r"(?<=[\p{L}0-9,;>] )(\p{Lu}[\p{L}'’-]*) (?=\p{Lu}[^0-9 ]*(?: |$))", "$1\u0001")


def template(text: Column) -> Column:
    """The text's template words, one for each of its words (an array; empty strings where a
    word is punctuation only). A name is a capitalised word that does not start a sentence, with
    the capitalised words after it."""
    filled = F.regexp_replace(_words(text), r"[^ ]*[0-9][^ ]*", NUMBER)
    filled = F.regexp_replace(filled, rf"(?<={NUMBER} )(?:{UNITS})(?=[.,;:!?]*(?: |$))", UNIT)
    filled = F.regexp_replace(filled, r"(?<=[\p{L},;>] )\p{Lu}[\p{L}'’\x01-]*", NAME)
    return F.split(F.lower(F.regexp_replace(filled, r"[^\p{L}<> ]+", "")), " ")


def _windows(rows: DataFrame, widths: list[Column], *keep: str) -> DataFrame:
    """``keep``, ``at`` (first word, from 0), ``width`` and ``h`` of all windows of ``codes``, the
    hashed template words."""
    def of_width(width: Column) -> Column:
        starts = F.when(F.size("codes") >= width, F.sequence(F.lit(0), F.size("codes") - width))
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), width.alias("width"), F.xxhash64(F.slice("codes", i + 1, width)).alias("h")))

    found = F.flatten(F.array_compact(F.array(*[of_width(w) for w in widths])))
    return rows.select(*keep, F.explode(found).alias("w")).select(*keep, "w.*")


def _codes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The leaked questions of every document: ``row`` (hash of doc_id and text), doc_id, item_id,
    ``share`` of the question's template found, and whether values were ``changed``.

    NULL texts and questions of little but numbers and names match nothing. A question of fewer
    than ten words is found where its whole template occurs. Rows that are repeated are reported once. An empty benchmark or table gives no rows. Other columns
    are ignored.
    """
    # A generator keeps the optimizer from repeating the template inside every window.
    items = materialize(benchmark.where("text IS NOT NULL").distinct().select(
        "item_id", F.split(_words(F.col("text")), " ").alias("raw"), template(F.col("text")).alias("words")))
    plain = F.size(F.filter(F.slice("words", F.col("at") + 1, F.col("width")),
                            lambda w: (w != "") & ~w.startswith("<")))
    own_width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    # Behind a heading without punctuation, the first word of a question looks like a name.
    after_heading = F.concat(F.array(F.lit(NAME)), F.slice("words", 2, F.size("words")))
    spelled = items.select("item_id", F.explode(F.array(F.col("words"), after_heading)).alias("words"))
    probes = materialize(_windows(spelled.withColumn("codes", _codes(F.col("words"))), [own_width], "item_id", "words")
                         .where(plain >= MIN_PLAIN_SHARE * F.col("width"))
                         .select("h", "width", "item_id", F.col("at").alias("item_at")).distinct())
    widths = [F.lit(r.width) for r in probes.select("width").distinct().collect()]  # at most WINDOW_WORDS
    source = docs.select("doc_id", "text", _row_key().alias("row"))
    codes = source.select("row", F.explode(F.array(_codes(template(F.col("text"))))).alias("codes"))
    met = materialize(_windows(codes, widths or [F.lit(WINDOW_WORDS)], "row").join(broadcast_if_small(probes), ["h", "width"])
                      .select("row", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    rows = broadcast_if_small(materialize(met.select("row").distinct()))
    texts = source.join(rows, "row").dropDuplicates(["row"]).select(
        "row", "doc_id", F.explode(F.array(F.struct(
            F.split(_words(F.col("text")), " ").alias("raw"), template(F.col("text")).alias("words")))).alias("d"))
    n = F.size("words")
    # Words by which the document may have run ahead of the question, or behind it, at its ends.
    drift = F.floor(n / 4).cast("int") + 2
    begin = F.greatest(F.col("shift") - drift, F.lit(0))
    laid = met.join(texts, "row").join(items, "item_id").select(
        "row", "doc_id", "item_id", n.alias("n"), drift.alias("drift"), (begin - F.col("shift") + drift).alias("lead"),
        F.arrays_zip("words", "raw").alias("question"),
        *[F.slice(F.col("d")[c], begin + 1, n + 2 * drift).alias(f"d_{c}") for c in ("raw", "words")])
    judged = laid.select("row", "doc_id", "item_id", "n", F.explode(F.array(_alignment())).alias("best")).select(
        "row", "doc_id", "item_id", (F.col("best.score") / F.col("n")).alias("share"), F.array_distinct("best.slots").alias("slots"))
    names = F.filter("slots", lambda s: s["named"])
    consistent = F.size(names) == F.size(F.array_distinct(F.transform(names, lambda s: s["q"])))
    changed = F.exists("slots", lambda s: s["q"] != s["d"])
    return (judged.where((F.col("share") >= MIN_SHARE) & consistent)
            .groupBy("row", "doc_id", "item_id").agg(F.max("share").alias("share"), F.min(changed).alias("changed")))


def _alignment() -> Column:
    """The best way to lay ``question`` over the document's words: ``score`` (template words that
    agree, less one for every change of the shift between the two) and the ``slots`` filled.

    One path is kept for every shift. At each word of the question a path goes on, or starts
    again from the best one if that is ahead by more than the change costs.
    """
    def path(score: Column, slots: Column) -> Column:
        return F.struct(score.cast("int").alias("score"), slots.cast(SLOTS).alias("slots"))

    def ranked(paths: Column) -> Column:
        return F.transform(F.array(paths), lambda p: F.struct(p.alias("paths"), F.array_max(p).alias("best")))[0]

    def step(state: Column, word: Column) -> Column:
        best, at, q = state["best"], word["at"], word["q"]

        def go_on(before: Column, i: Column) -> Column:
            d_raw = F.get("d_raw", i)
            slot = F.struct(_value(q["raw"]).alias("q"), _value(d_raw).alias("d"), (q["words"] == NAME).alias("named"))
            slots = F.when(q["words"].startswith("<"), F.concat(before["slots"], F.array(slot))).otherwise(before["slots"])
            same = (F.get("d_words", i) == q["words"]) | ((at == 0) & (_value(d_raw) == _value(q["raw"])))
            return F.when(same, path(before["score"] + 1, slots)).otherwise(before)

        def advance(old: Column, shift: Column) -> Column:
            before = F.when(best["score"] - 1 > old["score"], path(best["score"] - 1, best["slots"])).otherwise(old)
            return F.transform(F.array(before), lambda b: go_on(b, at + shift - F.col("lead")))[0]

        return ranked(F.transform(state["paths"], advance))

    start = F.transform(F.sequence(F.lit(0), 2 * F.col("drift")), lambda _: path(F.lit(0), F.array()))
    words = F.transform("question", lambda q, at: F.struct(q.alias("q"), at.alias("at")))
    return F.aggregate(words, ranked(start), step, lambda state: state["best"])


def _value(word: Column) -> Column:
    return F.lower(F.regexp_replace(word, r"^[^\p{L}0-9]+|[^\p{L}0-9%]+$", ""))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark question was found, with all their columns."""
    leaked = broadcast_if_small(materialize(find_leaks(docs, benchmark).select("row").distinct()))
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), _row_key().alias("row"))
    return marked.join(leaked, "row", "left_anti").select(*[F.col("_doc")[c].alias(c) for c in docs.columns])


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark question found in a document, and whether its values were changed."""
    return find_leaks(read_documents(spark, data_dir), read_benchmark(spark, data_dir)).drop("row")
