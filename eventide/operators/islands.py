"""Group ordered rows into stretches without gaps: visits, merged intervals, unbroken series.

All of them are built on the blocked scans of :mod:`eventide.operators.scans`, so a stretch may
last any time, and a key that holds a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import scans
from eventide.session import materialize


def islands(df: DataFrame, keys, start: Column, reach: Column, row_id: str, out: str = "island") -> DataFrame:
    """``out``: the number of the stretch that a row belongs to, among those of its ``keys``.

    Rows are taken by ``start``. One that starts after the ``reach`` of all rows before it begins a
    new stretch. Both are whole numbers, such as microseconds. Keys must not be NULL, and
    ``row_id`` must be unique within them."""
    rows = materialize(df.withColumn("_start", start).withColumn("_reach", reach))
    blocked = materialize(scans.with_blocks(rows, F.col("_start")))
    order = ["_start", row_id]
    known = scans.prior_max(blocked, keys, order, "_reach", "_before")
    begins = F.col("_before").isNull() | (F.col("_start") > F.col("_before"))
    return scans.running_count(known, keys, order, begins, out, include_self=True).drop(
        "_start", "_reach", "_before", scans.BLOCK)


def unbroken_series(df: DataFrame, keys, order, holds: Column, first: dict, time: str) -> DataFrame:
    """The longest series of successive rows that ``holds`` is true for: keys, ``first`` (a struct of
    the first row), ``last`` (the last one's ``time``), ``length``, and ``ended`` (``time`` of the next
    row, which ended the series; NULL if none follows).

    A series is put together with the row that ends it by the number of rows before it that
    ``holds`` is not true for: it is the same for all of them."""
    lead = F.unix_micros(F.col(order[0]))
    rows = materialize(df.withColumn("_holds", F.coalesce(holds, F.lit(False))))
    counted = scans.running_count(materialize(scans.with_blocks(rows, lead)), keys, order, ~F.col("_holds"), "_series")
    place = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                     *[F.col(c).alias(name) for name, c in first.items()])
    series = counted.groupBy(*keys, "_series").agg(
        F.min(F.when(F.col("_holds"), place)).alias("_first"), F.max(F.when(F.col("_holds"), F.col(time))).alias("last"),
        F.count_if("_holds").alias("length"), F.max(F.when(~F.col("_holds"), F.col(time))).alias("ended"))
    return series.where("length > 0").select(
        *keys, F.struct(*[F.col("_first")[n].alias(n) for n in first]).alias("first"), "last", "length", "ended")
