"""Tumbling event-time windows: whole-window aggregates and per-event running results.

Windows are aligned to the epoch and half-open ``[start, start + size)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.times import floor_to_span


def with_window(df: DataFrame, ts_col: str, size_seconds: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts_col``."""
    start = floor_to_span(F.col(ts_col), size_seconds)
    return (df.withColumn("window_start", start)
              .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size_seconds} SECONDS")))


def tumbling(df: DataFrame, ts_col: str, size_seconds: int, keys, aggs: list[Column]) -> DataFrame:
    """Aggregate per key and tumbling window (partial aggregation happens before the shuffle)."""
    return (with_window(df, ts_col, size_seconds)
            .groupBy(*keys, "window_start", "window_end").agg(*aggs))


def amount_stats(value_col: str) -> list[Column]:
    """Sum, count and mean of an integer amount."""
    return [F.sum(value_col).cast("long").alias("pay_sum"),
            F.count(value_col).cast("long").alias("pay_count"),
            (F.sum(value_col) / F.count(value_col)).cast("double").alias("pay_mean")]


def running_stats(df: DataFrame, keys, order_col: str, value_col: str) -> DataFrame:
    """Per-event running sum, count and mean of ``value_col`` within each key and window, in
    ``order_col`` order (the row itself included).

    The frame is partitioned by key *and* window, so a hot key is spread over its windows.
    """
    w = (Window.partitionBy(*keys, "window_start").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = F.sum(value_col).over(w)
    c = F.count(value_col).over(w)
    return (df.withColumn("pay_sum", s.cast("long"))
              .withColumn("pay_count", c.cast("long"))
              .withColumn("pay_mean", (F.col("pay_sum") / F.col("pay_count")).cast("double")))
