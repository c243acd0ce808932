"""Ordered scans that stay parallel when one key holds a large share of the rows.

A window partitioned only by a key runs each key in one task, so a hot key (one user or
one topic partition with a third of all rows) would serialise the job. Every scan here cuts
the order into *blocks*: the leading order column is split at global approximate quantiles
(bounded in number, computed in one pass over that single column), so each key's sequence is
spread over many blocks. A scan then runs in two levels:

1. inside each ``(key, block)`` with an ordinary window, and
2. across blocks on a per-``(key, block)`` summary, whose carry is joined back.

The summary has at most one row per non-empty ``(key, block)``, so it is never larger than
the input and is tiny for hot keys. All frames are running frames (unbounded preceding up to
an offset), which Spark evaluates incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize

BLOCK = "_blk"
DEFAULT_BLOCKS = 64
ROWS_PER_BLOCK = 1_000_000
MAX_BLOCKS = 20_000


def default_block_count(df: DataFrame) -> int:
    """At least two blocks per task slot, so the in-block work spreads over the cluster, and
    enough blocks that each holds about a million rows (the row count of a materialised
    input is read from its files' metadata)."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    by_size = -(-df.count() // ROWS_PER_BLOCK)
    return int(min(MAX_BLOCKS, max(DEFAULT_BLOCKS, 2 * parallelism, by_size)))


def block_bounds(df: DataFrame, key: Column, blocks: int | None = None) -> list[float]:
    """Approximate quantile bounds of ``key`` that cut it into ``blocks`` ranges."""
    blocks = blocks or default_block_count(df)
    if blocks <= 1:
        return []
    probs = [i / blocks for i in range(1, blocks)]
    values = df.select(key.cast("double").alias("_key")).where(F.col("_key").isNotNull())
    bounds = values.approxQuantile("_key", probs, 1.0 / (4 * blocks))
    return sorted(set(bounds))


def block_of(key: Column, bounds: list[float]) -> Column:
    """Block number of a key: how many bounds are <= key, found by binary search."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    n = len(bounds)
    steps, step = [], 1
    while step * 2 <= n:
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2
    k = key.cast("double")
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda acc, s: F.when((acc + s <= n) & (F.element_at(arr, acc + s) <= k), acc + s).otherwise(acc))


def with_blocks(df: DataFrame, lead: Column, blocks: int | None = None,
                bounds: list[float] | None = None) -> DataFrame:
    """Add the block column for the leading order expression ``lead``."""
    if bounds is None:
        bounds = block_bounds(df, lead, blocks)
    return df.withColumn(BLOCK, block_of(lead, bounds))


def _order(cols, descending=False):
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]


def prior_max(df: DataFrame, keys, order, value: Column | str, out: str,
              include_self: bool = False) -> DataFrame:
    """``out``: the maximum of ``value`` over earlier rows (by ``order``) of the same keys;
    the current row is included when ``include_self``. NULL values take no part.
    ``df`` must carry the block column (see :func:`with_blocks`)."""
    keys = list(keys)
    value = F.col(value) if isinstance(value, str) else value
    upper = 0 if include_self else -1
    inner = Window.partitionBy(*keys, BLOCK).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, upper)
    with_inner = df.withColumn("_v", value).withColumn("_inner", F.max("_v").over(inner))
    summary = with_inner.groupBy(*keys, BLOCK).agg(F.max("_v").alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BLOCK, F.max("_bmax").over(across).alias("_carry"))
    return (with_inner.join(carry, [*keys, BLOCK], "left")
                      .withColumn(out, F.greatest("_carry", "_inner"))
                      .drop("_v", "_inner", "_carry"))


def running_count(df: DataFrame, keys, order, condition: Column, out: str,
                  include_self: bool = False) -> DataFrame:
    """``out``: how many earlier rows (same keys, by ``order``) satisfy ``condition``."""
    keys = list(keys)
    upper = 0 if include_self else -1
    inner = Window.partitionBy(*keys, BLOCK).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, upper)
    flagged = df.withColumn("_c", F.when(condition, 1).otherwise(0).cast("long"))
    with_inner = flagged.withColumn("_inner", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
    summary = with_inner.groupBy(*keys, BLOCK).agg(F.sum("_c").alias("_bsum"))
    across = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BLOCK, F.coalesce(F.sum("_bsum").over(across), F.lit(0)).alias("_carry"))
    return (with_inner.join(carry, [*keys, BLOCK], "left")
                      .withColumn(out, (F.col("_carry") + F.col("_inner")).cast("long"))
                      .drop("_c", "_inner", "_carry"))


def row_number(df: DataFrame, keys, order, out: str) -> DataFrame:
    """``out``: 1-based position of the row in ``order`` within its keys."""
    return running_count(df, keys, order, F.lit(True), out, include_self=True)


def next_match(df: DataFrame, keys, order, condition: Column, payload: dict[str, Column | str],
               out: str) -> DataFrame:
    """``out``: a struct of ``payload`` taken from the first *later* row (same keys, by
    ``order``) that satisfies ``condition``; NULL when there is none.

    ``order`` names columns; the struct also carries them, so the first match is the minimum
    struct. Within a block the nearest match comes from a running frame over the reversed
    order; across blocks from the earliest match of the nearest later block that has one.
    """
    keys = list(keys)
    order = list(order)
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in payload.items()]
    candidate = F.when(condition, F.struct(*fields))
    inner = (Window.partitionBy(*keys, BLOCK).orderBy(*_order(order, descending=True))
             .rowsBetween(Window.unboundedPreceding, -1))
    with_inner = (df.withColumn("_cand", candidate)
                    .withColumn("_inner", F.last("_cand", ignorenulls=True).over(inner)))
    summary = with_inner.groupBy(*keys, BLOCK).agg(F.min("_cand").alias("_first"))
    later = Window.partitionBy(*keys).orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    # The carry is written once: it is small (one row per key and block), and reading struct
    # fields through a window over an aggregate trips Spark's nested-field pruning.
    carry = materialize(summary.select(*keys, BLOCK, F.last("_first", ignorenulls=True).over(later).alias("_carry")))
    result = (with_inner.join(carry, [*keys, BLOCK], "left")
                        .withColumn("_m", F.coalesce("_inner", "_carry")))
    return (result.withColumn(out, F.when(F.col("_m").isNotNull(),
                                          F.struct(*[F.col("_m")[k].alias(k) for k in payload])))
                  .drop("_cand", "_inner", "_carry", "_m"))
