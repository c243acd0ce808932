"""Per-row event-time watermarks and late-row tagging, on stored tables.

Two watermark rules are supported, both evaluated after every row in arrival order:

* **single sequence** - the largest event time among earlier-arriving rows, minus a delay;
* **minimum over sources** - for every source (topic partition) that holds timed rows, the
  largest event time among its earlier-arriving rows; the watermark is the smallest of
  these, minus a delay, and is undefined while any source has no earlier row. Every log
  type moves it, so it is computed before any routing.

A row is late for a pattern when ``event_ts <= watermark`` and late for a window when
``window_end - 1 ms <= watermark``.

The single-sequence rule is a blocked running maximum (:mod:`eventide.operators.scans`).
The source rule needs one running maximum per source at every row; it is computed per
arrival block by a vectorised sweep (``cogroup(...).applyInPandas``) that starts from each
source's maximum over earlier blocks, which Spark computes from a per-block summary. Each
block holds a bounded slice of the arrival order, whatever the key skew.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scans import BLOCK, prior_max, with_blocks
from eventide.session import materialize

MILLIS = 1000  # microseconds per millisecond

# Rows per vectorised step of the source sweep, divided by the number of sources.
SWEEP_CELLS = 4_000_000
_NONE = np.iinfo(np.int64).min


def sequence_watermark(df: DataFrame, order, event_col: str, delay_ms: int,
                       out: str = "watermark", bounds=None, blocks=None,
                       initial_max_us: int | None = None) -> DataFrame:
    """``out``: the largest ``event_col`` among rows earlier in ``order`` minus ``delay_ms``
    (NULL for the first timed row). Rows with a NULL event time do not move it.
    ``initial_max_us`` is the largest event time (epoch microseconds) seen before ``df``,
    as carried between micro-batches of a stream."""
    lead = F.col(order[0]) if isinstance(order[0], str) else order[0]
    if BLOCK not in df.columns:
        df = materialize(df)
        df = with_blocks(df, lead, blocks, bounds)
    blocked = materialize(df)
    result = prior_max(blocked, [], order, F.unix_micros(F.col(event_col)), "_prior_us")
    prior = F.col("_prior_us")
    if initial_max_us is not None:
        prior = F.greatest(prior, F.lit(int(initial_max_us)))
    return (result.withColumn(out, F.timestamp_micros(prior - delay_ms * MILLIS))
                  .drop("_prior_us", BLOCK))


def late_for_pattern(event_ts: Column, watermark: Column) -> Column:
    """A row is late for a pattern when its event time is at or behind the watermark."""
    return F.coalesce(event_ts <= watermark, F.lit(False))


def late_for_window(window_end: Column, watermark: Column) -> Column:
    """A row is late for a window when the window's last millisecond is at or behind the
    watermark; an old row whose window is still open is kept."""
    return F.coalesce(window_end - F.expr("INTERVAL 1 MILLISECOND") <= watermark, F.lit(False))


def _sweep(source_col: str):
    def run(rows: pd.DataFrame, carry: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({source_col: pd.Series([], dtype="int64"),
                                 "_off": pd.Series([], dtype="int64"),
                                 "_wm_us": pd.Series([], dtype="Int64")})
        carry = carry.sort_values("_csrc")
        sources = carry["_csrc"].to_numpy()
        state = carry["_carry_us"].fillna(_NONE).to_numpy(dtype=np.int64)
        width = len(sources)
        position = {s: i for i, s in enumerate(sources)}
        rows = rows.sort_values(["_arr_us", source_col, "_off"], kind="stable")
        column = rows[source_col].map(position).to_numpy(dtype=np.int64)
        event = rows["_ev_us"].to_numpy(dtype=np.int64)
        out = np.empty(len(rows), dtype=np.int64)
        step = max(1, SWEEP_CELLS // max(width, 1))
        for start in range(0, len(rows), step):
            stop = min(start + step, len(rows))
            n = stop - start
            cells = np.full((n + 1, width), _NONE, dtype=np.int64)
            cells[0] = state
            cells[np.arange(1, n + 1), column[start:stop]] = event[start:stop]
            running = np.maximum.accumulate(cells, axis=0)
            before = running[:-1]
            low = before.min(axis=1)
            out[start:stop] = low
            state = running[-1]
        wm = pd.array(out, dtype="Int64")
        wm[out == _NONE] = pd.NA
        return pd.DataFrame({source_col: rows[source_col].to_numpy(),
                             "_off": rows["_off"].to_numpy(dtype=np.int64), "_wm_us": wm})
    return run


def source_min_watermark(timed: DataFrame, source_col: str, arrival_col: str, seq_col: str,
                         event_col: str, delay_ms: int, out: str = "watermark",
                         bounds=None, blocks=None, initial: DataFrame | None = None) -> DataFrame:
    """``out``: the minimum-over-sources watermark of every timed row.

    Arrival order is ``(arrival_col, source_col, seq_col)``; ``timed`` must hold only rows
    with an event time and be unique on ``(source_col, seq_col)``. ``initial`` optionally
    gives, per source, the largest event time seen before ``timed`` (columns ``source_col``
    and ``max_us``, NULL for a source known to exist but not yet seen), as carried between
    micro-batches of a stream.
    """
    base = (timed.withColumn("_arr_us", F.unix_micros(F.col(arrival_col)))
                 .withColumn("_ev_us", F.unix_micros(F.col(event_col))))
    base = materialize(with_blocks(base, F.col("_arr_us"), blocks, bounds))
    summary = base.groupBy(BLOCK, source_col).agg(F.max("_ev_us").alias("_bmax"))
    # Written once: it is small (one row per block and source) and read twice below.
    summary = materialize(summary)
    if initial is not None:
        start = initial.select(F.lit(-1).alias(BLOCK), F.col(source_col).cast(timed.schema[source_col].dataType),
                               F.col("max_us").cast("long").alias("_bmax"))
        summary = summary.unionByName(start)
    everyone = Window.partitionBy()
    per_block = (summary.withColumn("_all", F.collect_set(source_col).over(everyone))
                        .groupBy(BLOCK).agg(F.first("_all").alias("_all")))
    grid = per_block.select(BLOCK, F.explode("_all").alias(source_col))
    grid = grid.join(summary, [BLOCK, source_col], "left")
    earlier = Window.partitionBy(source_col).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = grid.select(F.col(BLOCK).alias("_cblk"), F.col(source_col).alias("_csrc"),
                        F.max("_bmax").over(earlier).alias("_carry_us"))
    rows = base.select(BLOCK, source_col, "_arr_us", F.col(seq_col).alias("_off"), "_ev_us")
    source_type = timed.schema[source_col].dataType.simpleString()
    swept = (rows.groupBy(BLOCK).cogroup(carry.groupBy("_cblk"))
                 .applyInPandas(_sweep(source_col), f"{source_col} {source_type}, _off long, _wm_us long")
                 .withColumnRenamed("_off", seq_col))
    return (base.join(swept, [source_col, seq_col], "left")
                .withColumn(out, F.timestamp_micros(F.col("_wm_us") - delay_ms * MILLIS))
                .drop("_arr_us", "_ev_us", "_wm_us", BLOCK))
