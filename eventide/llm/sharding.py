"""Contiguous shards of nearly equal size, from global prefix sums of row sizes.

Rows are laid out in one global order. Each partition of that order is totalled, the totals
are summed up to give every partition its starting offset, and a running sum inside each
partition completes the global prefix sum. A row belongs to the shard in whose equal share
of all bytes its middle lies, so a shard's size is off its target by at most one row at
either end. Only the partition totals (one row per partition) meet in a single place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import read_documents
from eventide.session import materialize

ROW_OVERHEAD_BYTES = 16
SHARDS = 40


def text_size(text: Column | str) -> Column:
    """Stored size of a document: the UTF-8 bytes of its text (none for NULL) plus a fixed
    overhead per row."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long")


def balanced_shards(rows: DataFrame, n_shards: int, size: Column, order: list[Column]) -> DataFrame:
    """All rows and columns of ``rows`` plus ``shard`` (0 to ``n_shards`` - 1, contiguous in
    ``order``, near-equal total ``size``) and ``slot`` (gapless position in the shard, from 0).

    Rows that tie in ``order`` keep the order they were read in. NULL order keys come first;
    a NULL size counts as 0. With fewer rows than shards some shards stay empty; an empty
    input gives no rows. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    keys = [f"k{i}" for i in range(len(order))]
    # The source row travels as one struct, so its column names cannot clash with ours.
    # ``id`` is stored with the rows: both uses below read the same numbers.
    stored = materialize(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        *[c.alias(k) for c, k in zip(order, keys)],
        F.monotonically_increasing_id().alias("id")))

    # Range-partitioned narrow rows; the written table fixes each row's partition number.
    ranged = materialize(stored.select("id", "size", *keys)
                         .repartitionByRange(*keys, "id")
                         .withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"))

    inside = Window.partitionBy("part").orderBy(*keys, "id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") * 2 + F.sum("size").over(inside) * 2 - F.col("size")
    placed = materialize(
        ranged.join(offsets, "part")
        .withColumn("middle", middle)
        .withColumn("position", F.col("rows_before") + F.count("*").over(inside) - 1)
        .select("id", "position",
                F.expr(f"CAST(least({n_shards - 1}, (CAST(middle AS DECIMAL(30, 0)) * {n_shards}) "
                       "DIV greatest(2 * all_bytes, 1)) AS INT)").alias("shard")))
    # At most one row per shard.
    starts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    located = placed.join(F.broadcast(starts), "shard").select(
        "id", "shard", (F.col("position") - F.col("first")).alias("slot"))
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    return stored.join(located, "id").select(*[F.col("row")[c].alias(c) for c in kept], "shard", "slot")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards of near-equal bytes, in doc_id order.

    Columns: doc_id, size (bytes), text_crc32 (of the UTF-8 text, 0 for NULL or empty text),
    law (``bytes``: shard sizes are near equal), shard, slot, grown_shard (always NULL: size
    balancing recuts every boundary when a shard is added).
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id", text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return balanced_shards(docs, SHARDS, F.col("size"), [F.col("doc_id"), F.col("text_crc32")]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
