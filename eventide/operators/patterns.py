"""Two-step event patterns ("A followed by B") on tables, per key, in event-time order.

Rows are ordered by an explicit, unique order (event time, then a tie-break such as the
arrival number), and an event never pairs with itself. The modes:

* :func:`followed_by` - every A pairs with the first later B, whatever lies between;
  several As may share one B (skip-till-next-match).
* :func:`followed_by_disjoint` - at most one open A per key: an A opens when none is open,
  a B closes the open A and emits the pair; partial matches that began before a match are
  dropped. So each B closes the first A after the previous B.
* :func:`adjacent` - an A whose very next event is a B.
* :func:`timeouts` - As whose B does not come strictly within ``within`` (or never comes).
* :func:`next_pairs` - every row paired with the next one (both predicates always true).
* :func:`consecutive_pairs` - rows 2k-1 and 2k of the order form pair k (always-true
  predicates with skip-past-last-event).

All of them are built on the blocked scans of :mod:`eventide.operators.scans`, so a key
that holds a large share of the rows is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import scans
from eventide.operators.scans import BLOCK
from eventide.session import materialize


def _blocked(df: DataFrame, order, blocks=None, bounds=None) -> DataFrame:
    """Materialise the input (it feeds the bounds pass, the in-block scan and the block
    summary), add the block column, and store that too, so the block number is a plain
    column that filters and joins can use without re-evaluating the search."""
    df = materialize(df)
    lead = F.col(order[0]) if isinstance(order[0], str) else order[0]
    lead = F.unix_micros(lead) if dict(df.dtypes).get(order[0], "").startswith("timestamp") else lead
    return materialize(scans.with_blocks(df, lead, blocks, bounds))


def followed_by(df: DataFrame, keys, order, is_a: Column, is_b: Column, payload: dict,
                out: str = "next", blocks=None, bounds=None) -> DataFrame:
    """A rows with ``out``: the payload struct of the first later B (rows without a B kept,
    with ``out`` NULL)."""
    blocked = _blocked(df, order, blocks, bounds)
    matched = scans.next_match(blocked, keys, order, is_b, payload, out)
    return matched.where(is_a).drop(BLOCK)


def next_pairs(df: DataFrame, keys, order, payload: dict, out: str = "next",
               blocks=None, bounds=None) -> DataFrame:
    """Every row with ``out``: the payload of the next row of its key (NULL for the last)."""
    blocked = _blocked(df, order, blocks, bounds)
    return scans.next_match(blocked, keys, order, F.lit(True), payload, out).drop(BLOCK)


def adjacent(df: DataFrame, keys, order, is_a: Column, is_b: Column, payload: dict,
             out: str = "next", blocks=None, bounds=None) -> DataFrame:
    """A rows whose next event (of any kind) is a B, with that B as ``out``."""
    pairs = next_pairs(df.withColumn("_is_b", F.coalesce(is_b, F.lit(False))), keys, order,
                       {**payload, "_is_b": "_is_b"}, out, blocks, bounds)
    return (pairs.where(is_a & F.col(out).isNotNull() & F.col(out)["_is_b"])
                 .withColumn(out, F.col(out).dropFields("_is_b")).drop("_is_b"))


def timeouts(matched: DataFrame, ts_col: str, next_ts: Column, within_seconds: int,
             out: str = "timeout_at") -> DataFrame:
    """Rows whose follower is missing or comes at or after ``ts + within`` (a gap equal to
    the limit is a timeout), stamped with ``ts + within``."""
    limit = F.col(ts_col) + F.expr(f"INTERVAL {within_seconds} SECONDS")
    expired = next_ts.isNull() | (next_ts >= limit)
    return matched.where(expired).withColumn(out, limit)


def followed_by_disjoint(df: DataFrame, keys, order, is_a: Column, is_b: Column,
                         payload: dict, blocks=None, bounds=None, exclusive: bool = False) -> DataFrame:
    """Non-overlapping matches: one row per B that closes an open A, with structs ``start``
    and ``next``. Rows that are neither A nor B are ignored. A row that is both closes an open
    A, or else opens one; if no row can be both, ``exclusive`` saves two scans."""
    keys = list(keys)
    if not exclusive:
        return _alternating(df, keys, order, is_a, is_b, payload, blocks, bounds)
    relevant = df.where(is_a | is_b).withColumn("_is_b", is_b).withColumn("_is_a", is_a)
    blocked = _blocked(relevant, order, blocks, bounds)
    counted = scans.running_count(blocked, keys, order, F.col("_is_b"), "_segment")
    ordered = [F.col(c) for c in order]
    event = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(ordered)],
                     *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in payload.items()])
    segments = counted.groupBy(*keys, "_segment").agg(
        F.min(F.when(F.col("_is_a"), event)).alias("_a"),
        F.min(F.when(F.col("_is_b"), event)).alias("_b"))
    fields = list(payload)
    return (segments.where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
                    .select(*keys,
                            F.struct(*[F.col("_a")[k].alias(k) for k in fields]).alias("start"),
                            F.struct(*[F.col("_b")[k].alias(k) for k in fields]).alias("next")))


def _alternating(df: DataFrame, keys, order, is_a: Column, is_b: Column, payload: dict,
                 blocks, bounds) -> DataFrame:
    """Non-overlapping matches whose steps may hold for the same row.

    A row that is only A leaves a match open and one that is only B leaves none, whatever was
    before; a row that is both changes between the two. So the last row of the first kinds and
    the number of changes since then tell whether a match is open."""
    both = F.coalesce(is_a, F.lit(False)) & F.coalesce(is_b, F.lit(False))
    relevant = df.where(is_a | is_b).withColumn("_both", both).withColumn("_is_a", F.coalesce(is_a, F.lit(False)))
    blocked = _blocked(relevant, order, blocks, bounds)
    changed = scans.running_count(blocked, keys, order, F.col("_both"), "_changes")
    # The state that the changes so far would have had to start from.
    origin = (F.col("_is_a").cast("long") + F.col("_changes")) % 2
    fixed = F.when(~F.col("_both"), F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], origin.alias("_origin")))
    known = materialize(scans.prior_max(changed, keys, order, fixed, "_fixed"))
    before = (F.coalesce("_fixed._origin", F.lit(0)) + F.col("_changes")) % 2 == 1
    steps = known.withColumn("_open", before).where(F.col("_both") | (F.col("_open") != F.col("_is_a")))
    numbered = scans.running_count(steps, keys, order, ~F.col("_open"), "_match", include_self=True)
    event = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in payload.items()])
    matches = numbered.groupBy(*keys, "_match").agg(
        F.first(F.when(~F.col("_open"), event), ignorenulls=True).alias("start"),
        F.first(F.when(F.col("_open"), event), ignorenulls=True).alias("next"))
    return matches.where("start IS NOT NULL AND next IS NOT NULL").select(*keys, "start", "next")


def consecutive_pairs(df: DataFrame, order, payload: dict, blocks=None, bounds=None) -> DataFrame:
    """Number rows by ``order`` from 1 and pair rows 2k-1 and 2k as pair k (a last unpaired
    row gives nothing). Numbering is a blocked running count, not a single-task window."""
    blocked = _blocked(df, order, blocks, bounds)
    numbered = scans.row_number(blocked, [], order, "_rn")
    event = F.struct(F.col("_rn").alias("_rn"),
                     *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in payload.items()])
    pairs = (numbered.withColumn("pair_no", F.floor((F.col("_rn") + 1) / 2).cast("long"))
                     .groupBy("pair_no").agg(F.min(event).alias("_s"), F.max(event).alias("_n"),
                                             F.count(F.lit(1)).alias("_c")))
    fields = list(payload)
    return (pairs.where(F.col("_c") == 2)
                 .select("pair_no",
                         F.struct(*[F.col("_s")[k].alias(k) for k in fields]).alias("start"),
                         F.struct(*[F.col("_n")[k].alias(k) for k in fields]).alias("next")))
