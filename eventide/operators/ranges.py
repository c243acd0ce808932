"""Time ranges: slicing, calendar arithmetic in a zone, and usage per local day or month.

A range ``[start, end)`` counts when both ends are set and ``end > start``. Slices are
consecutive and anchored at ``start``; the last is clipped to ``end`` and an exact fit adds
no empty slice, so the slices of a range tile it without gaps or overlaps.

* Elapsed steps (seconds, minutes, hours) are exact multiples of the step from ``start``:
  daylight saving does not change slice lengths.
* Calendar steps (days, months) are taken on the local wall time in the row's zone, from
  the *previous boundary*: month ends clamp and the clamp carries on (Jan 31, Feb 29,
  Mar 29), and a boundary that falls into a daylight-saving gap moves forward by the gap,
  which also carries on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.times import LABEL_PATTERN, MICROS_PER_SECOND
from eventide.functions.zones import from_wall, to_wall, with_valid_zone

UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600}
CALENDAR_UNITS = ("day", "month")

# Long ranges are exploded in two levels: chunks of this many slices first, spread over the
# cluster, then the slices inside each chunk.
CHUNK_SLICES = 8192


def valid_ranges(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start)))


def slice_elapsed(df: DataFrame, start: str, end: str, unit: str, step: int) -> DataFrame:
    """Slices of ``step`` elapsed ``unit``\\ s: adds ``slice_no`` (from 1), ``slice_start`` and
    ``slice_end``; one row per slice."""
    if step <= 0:
        raise ValueError("step must be positive")
    step_us = UNIT_SECONDS[unit] * step * MICROS_PER_SECOND
    s_us, e_us = F.unix_micros(F.col(start)), F.unix_micros(F.col(end))
    ranges = (valid_ranges(df, start, end)
              .withColumn("_n", F.ceil((e_us - s_us) / F.lit(step_us)).cast("long")))
    chunks = (ranges.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                               F.floor((F.col("_n") - 1) / CHUNK_SLICES).cast("long"))))
                    .repartition("_chunk", *[c for c in df.columns[:1]]))
    first = F.col("_chunk") * CHUNK_SLICES
    last = F.least(F.col("_n"), first + CHUNK_SLICES) - 1
    sliced = chunks.withColumn("_i", F.explode(F.sequence(first, last)))
    lo = F.unix_micros(F.col(start)) + F.col("_i") * step_us
    return (sliced.withColumn("slice_no", (F.col("_i") + 1).cast("int"))
                  .withColumn("slice_start", F.timestamp_micros(lo))
                  .withColumn("slice_end", F.least(F.timestamp_micros(lo + step_us), F.col(end)))
                  .drop("_n", "_chunk", "_i"))


def _calendar_step(wall: Column, unit: str, step: int) -> Column:
    return F.timestamp_add(unit.upper(), F.lit(step), wall)


def calendar_boundaries(start: Column, end: Column, zone: Column, unit: str, step: int,
                        max_steps: Column) -> Column:
    """Array of boundaries ``b0 = start, b(i) = resolve(wall(b(i-1)) + step unit)``, up to the
    first boundary at or after ``end`` (at most ``max_steps`` steps)."""
    def add(acc, _):
        last = F.element_at(acc, -1)
        following = from_wall(_calendar_step(to_wall(last, zone), unit, step), zone)
        return F.when(last >= end, acc).otherwise(F.concat(acc, F.array(following)))
    return F.aggregate(F.sequence(F.lit(1), max_steps), F.array(start), add)


def slice_calendar(df: DataFrame, start: str, end: str, zone: str | None, unit: str, step: int,
                   labels: bool = False) -> DataFrame:
    """Slices of ``step`` calendar ``unit``\\ s (``day`` or ``month``) in the row's zone (NULL
    or unknown zones mean UTC). Adds ``slice_no``, ``slice_start``, ``slice_end`` and, with
    ``labels``, ``start_label`` and ``end_label`` in local wall time."""
    if step <= 0:
        raise ValueError("step must be positive")
    if unit not in CALENDAR_UNITS:
        raise ValueError(f"calendar unit must be one of {CALENDAR_UNITS}")
    ranges = valid_ranges(df, start, end)
    if zone is None:
        ranges = ranges.withColumn("_zone", F.lit("UTC"))
    else:
        ranges = with_valid_zone(ranges, zone, "_zone")
    s, e, z = F.col(start), F.col(end), F.col("_zone")
    elapsed_days = (F.unix_micros(e) - F.unix_micros(s)) / (86_400 * MICROS_PER_SECOND)
    if unit == "day":
        # A calendar day lasts at least 21 hours, even across a daylight-saving change.
        bound = F.ceil(elapsed_days * 24 / (21 * step)) + 1
    else:
        # A calendar month lasts at least 27 days.
        bound = F.ceil(elapsed_days / (27 * step)) + 1
    bound = bound.cast("int")
    folded = calendar_boundaries(s, e, z, unit, step, bound)
    if unit == "day":
        # Days never clamp, so boundaries only depend on each other through a daylight-saving
        # gap. Take them in closed form from the starting wall time, and fold (quadratic in the
        # slice count) only for the rare rows where some boundary fell into a gap.
        ranges = ranges.withColumn("_w0", to_wall(s, z))
        offsets = F.sequence(F.lit(0), bound)
        walls = F.transform(offsets, lambda i: F.timestamp_add("DAY", i * step, F.col("_w0")))
        ranges = ranges.withColumn("_walls", walls)
        ranges = ranges.withColumn("_naive", F.transform("_walls", lambda w: from_wall(w, z)))
        exact = F.forall(F.arrays_zip(F.col("_walls").alias("w"), F.col("_naive").alias("b")),
                         lambda x: to_wall(x["b"], z) == x["w"])
        reach = F.array_position(F.transform("_naive", lambda b: b >= e), True)
        # The first slice starts with the range itself, also in an hour that clocks repeat.
        closed_form = F.concat(F.array(s), F.slice("_naive", F.lit(2), F.greatest(reach.cast("int") - 1, F.lit(0))))
        bounds = F.when(exact & (reach > 0), closed_form).otherwise(folded)
    else:
        bounds = folded
    with_bounds = (ranges.withColumn("_b", bounds).withColumn("_k", F.size("_b") - 1)
                         .drop("_w0", "_walls", "_naive"))
    sliced = with_bounds.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_k"))))
    out = (sliced.withColumn("slice_no", F.col("_i").cast("int"))
                 .withColumn("slice_start", F.element_at("_b", F.col("_i")))
                 .withColumn("slice_end", F.least(F.element_at("_b", F.col("_i") + 1), e)))
    if labels:
        out = (out.withColumn("start_label", F.date_format(to_wall(F.col("slice_start"), z), LABEL_PATTERN))
                  .withColumn("end_label", F.date_format(to_wall(F.col("slice_end"), z), LABEL_PATTERN)))
    return out.drop("_zone", "_b", "_k", "_i")


def local_periods(df: DataFrame, start: str, end: str, zone: str, unit: str) -> DataFrame:
    """Split ranges at local midnights (``unit='day'``) or local month starts (``'month'``)
    in the row's zone. Adds ``period`` (the local date, or the month's first day) and
    ``seconds``, the length of the range inside that period (microseconds kept)."""
    ranges = with_valid_zone(valid_ranges(df, start, end), zone, "_zone")
    s, e, z = F.col(start), F.col(end), F.col("_zone")
    first_day = F.to_date(to_wall(s, z))
    last_day = F.to_date(to_wall(F.timestamp_micros(F.unix_micros(e) - 1), z))
    if unit == "day":
        periods = F.sequence(first_day, last_day, F.expr("INTERVAL 1 DAY"))
        following = F.date_add(F.col("period"), 1)
    elif unit == "month":
        periods = F.sequence(F.trunc(first_day, "month"), F.trunc(last_day, "month"), F.expr("INTERVAL 1 MONTH"))
        following = F.add_months(F.col("period"), 1)
    else:
        raise ValueError("unit must be 'day' or 'month'")
    exploded = ranges.withColumn("period", F.explode(periods))
    lo = from_wall(F.col("period").cast("timestamp_ntz"), z)
    hi = from_wall(following.cast("timestamp_ntz"), z)
    overlap_us = F.unix_micros(F.least(e, hi)) - F.unix_micros(F.greatest(s, lo))
    return (exploded.withColumn("seconds", (overlap_us / MICROS_PER_SECOND).cast("double"))
                    .where(F.col("seconds") > 0).drop("_zone"))
