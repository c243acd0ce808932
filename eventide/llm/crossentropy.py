"""Score documents by how much better a model of good text predicts them than one of all text.

Two n-gram models of the same form, over one vocabulary (UTF-8 bytes), are counted: the target
model from documents known to be good, the background model from the whole corpus. The loss
difference of every byte after the four before it, averaged over a document, is its score:
the lower, the more the document reads like the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_if_small, read_documents
from eventide.session import materialize
from eventide.sources.tables import table_path

ORDER = 5                # bytes per n-gram; shorter ones smooth the rarer contexts
BACK_OFF = (5, 3, 1)
SMOOTHING = 5.0          # weight of the next shorter n-gram, in observations
SHARED_NGRAMS = 4_000_000  # most frequent n-grams, looked up in memory; all others are joined
BATCH_BYTES = 4 << 20


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text with the four before it, as one number, and each
    text's first position. Zero bytes stand for
    what is before a text's start."""
    lead = bytes(ORDER - 1)
    data = np.frombuffer(b"".join(lead + t for t in texts), np.uint8).astype(np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat((ORDER - 1) * np.arange(len(texts)), sizes)
    grams = np.zeros(len(at), np.int64)
    for i in range(ORDER):
        grams = (grams << 8) | data[at + i]
    return grams, first


def _parts(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
    part = pdf["text"].str.len().fillna(0).cumsum() // BATCH_BYTES
    for _, rows in pdf.groupby(part, sort=False):
        yield rows


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for rows in _parts(pdf):
            texts = [t.encode() for t in rows["text"]]
            grams, n = np.unique(_ngrams(texts)[0], return_counts=True)
            good, n_good = np.unique(_ngrams([t for t, g in zip(texts, rows["is_target"]) if g])[0], return_counts=True)
            target = np.zeros(len(grams), np.int64)
            target[np.searchsorted(grams, good)] = n_good
            yield pd.DataFrame({"gram": grams, "target": target, "background": n})


def loss_table(docs: DataFrame) -> DataFrame:
    """``gram`` and its loss in bits under both models, from all of ``docs`` (text, is_target)."""
    counts = materialize(docs.where("text IS NOT NULL AND text != ''").mapInPandas(
        _count, "gram long, target long, background long")
        .groupBy("gram").agg(F.sum("target").alias("target"), F.sum("background").alias("background")))
    models = ("target", "background")
    table = counts.select("gram", *[F.lit(1 / 256).alias(f"p_{m}") for m in models])
    for order in reversed(BACK_OFF):
        # The last bytes of the n-gram, and the context that they complete.
        tail = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
        seen = counts.groupBy(tail.alias("tail")).agg(*[F.sum(m).alias(m) for m in models])
        contexts = seen.groupBy(F.shiftright("tail", 8).alias("context")).agg(*[F.sum(m).alias(f"all_{m}") for m in models])
        seen = seen.withColumn("context", F.shiftright("tail", 8)).join(contexts, "context").drop("context")
        smoothed = [((F.col(m) + SMOOTHING * F.col(f"p_{m}")) / (F.col(f"all_{m}") + SMOOTHING)).alias(f"p_{m}") for m in models]
        table = table.withColumn("tail", tail).join(seen, "tail").select("gram", *smoothed)
    return materialize(table.join(counts.select("gram", F.col("background").alias("n")), "gram").select(
        "gram", "n", *[(-F.log2(f"p_{m}")).cast("float").alias(m) for m in models]))


def _shared_from(losses: DataFrame) -> int:
    """The count from which on at most SHARED_NGRAMS n-grams are as frequent."""
    # Four groups of counts for every power of two.
    groups = losses.groupBy(F.floor(4 * F.log2("n"))).agg(F.min("n").alias("least"), F.count("*").alias("held"))
    held, least = 0, 1 << 62
    for row in groups.orderBy(F.desc("least")).collect():
        held += row["held"]
        if held > SHARED_NGRAMS:
            break
        least = row["least"]
    return least


def _packed(losses: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams in order and their losses under both models. They are packed where they lie, and
    take 16 bytes each on their way to the driver."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"grams": [pdf["gram"].to_numpy(np.int64).tobytes()],
                                "losses": [pdf[["target", "background"]].to_numpy(np.float32).tobytes()]})

    parts = losses.select("gram", "target", "background").mapInPandas(pack, "grams binary, losses binary").collect()
    grams = np.frombuffer(b"".join(p["grams"] for p in parts), np.int64)
    order = np.argsort(grams)
    return grams[order], np.frombuffer(b"".join(p["losses"] for p in parts), np.float32).reshape(-1, 2)[order]


def score_documents(docs: DataFrame, is_target: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns of every document with ``n_tokens``, ``target_loss``, ``background_loss``
    (bits per byte) and ``difference`` (target minus background).

    The models are counted from all documents; those with ``is_target`` form the target. NULL and
    empty texts have no tokens and NULL losses. Without any target document the target model is
    uniform. Repeated rows count, and are scored, each time. An empty table gives no rows.
    """
    losses = loss_table(docs.select("text", F.coalesce(is_target, F.lit(False)).alias("is_target")))
    least = _shared_from(losses)
    others = losses.where(F.col("n") < least)
    grams, losses_of = _packed(losses.where(F.col("n") >= least))
    shared = docs.sparkSession.sparkContext.broadcast((grams, losses_of))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, losses_of = shared.value
        for pdf in batches:
            for rows in _parts(pdf):
                texts = [(t or "").encode() for t in rows["text"].where(rows["text"].notna(), None)]
                found, first = _ngrams(texts)
                sizes = np.array([len(t) for t in texts], np.int64)
                sums, others = np.zeros((len(texts), 2)), [[]] * len(texts)
                others = np.split(found, first[1:]) if not len(grams) else others
                if len(found) and len(grams):
                    at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
                    known = grams[at] == found
                    some = sizes > 0
                    sums[some] = np.add.reduceat(np.where(known[:, None], losses_of[at], np.float32(0)), first[some],
                                                 axis=0, dtype=np.float64)
                    rare = np.flatnonzero(~known)
                    others = np.split(found[rare], np.searchsorted(rare, first[1:]))
                yield rows[keep].assign(n_tokens=sizes, _target=sums[:, 0], _background=sums[:, 1], _others=others)

    columns = docs.select(*keep)
    schema = ", ".join(f"`{n}` {t}" for n, t in columns.dtypes) + (
        ", n_tokens long, _target double, _background double, _others array<long>")
    # Stored with its row numbers, which would differ if the rows were computed again.
    scored = materialize(docs.select(*keep, "text").mapInPandas(score, schema)
                         .withColumn("_row", F.monotonically_increasing_id()))
    rest = (scored.select("_row", F.explode("_others").alias("gram")).join(others, "gram").groupBy("_row")
            .agg(F.sum("target").alias("_more_target"), F.sum("background").alias("_more_background")))
    means = [F.when(F.col("n_tokens") > 0, (F.col(f"_{m}") + F.coalesce(f"_more_{m}", F.lit(0.0))) / F.col("n_tokens"))
             .alias(f"{m}_loss") for m in ("target", "background")]
    return scored.join(rest, "_row", "left").select(*keep, "n_tokens", *means).withColumn(
        "difference", F.col("target_loss") - F.col("background_loss"))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against a model of the documents labelled as good and not toxic."""
    labels = spark.read.schema("doc_id long, quality int, toxic int").parquet(table_path(data_dir, "labels"))
    good = broadcast_if_small(labels.where("quality = 1 AND toxic = 0").select("doc_id").distinct().withColumn("good", F.lit(True)))
    docs = read_documents(spark, data_dir).select("doc_id", "text").join(good, "doc_id", "left")
    return score_documents(docs, F.col("good"), ["doc_id"])
