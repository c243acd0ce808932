"""As-of joins: the latest earlier row of another table, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import scans
from eventide.session import materialize


def latest_before(rows: DataFrame, others: DataFrame, keys, time: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the largest ``time`` of the rows of ``others`` with the same ``keys`` that
    is not after their own; NULL if there is none.

    Both tables are put into one order, in which a running maximum carries the latest time along.
    It runs in blocks of time, so a key with very many rows is spread over many tasks. Keys must
    not be NULL."""
    known = others.select(*keys, time).distinct().select(*keys, time, F.col(time).alias("_known"), F.lit(0).alias("_asks"))
    both = rows.withColumn("_asks", F.lit(1)).unionByName(known, allowMissingColumns=True)
    blocked = materialize(scans.with_blocks(materialize(both), F.unix_micros(time)))
    found = scans.prior_max(blocked, keys, [time, "_asks"], "_known", out)
    return found.where("_asks = 1").drop("_asks", "_known", scans.BLOCK)
