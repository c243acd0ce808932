"""Time-range slicing, day bounds and buckets (the ranges below are made up for the test)."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventide.functions.times import day_end_ms, day_start_ms, floor_to_span, utc_label
from eventide.operators import ranges as R


def one_range(spark, start, end, zone="UTC"):
    """One range given by local wall times in ``zone``."""
    df = spark.createDataFrame([(1, start, end, zone)], "range_id long, start string, end string, zone string")
    return df.select("range_id",
                     F.to_utc_timestamp(F.col("start").cast("timestamp"), F.col("zone")).alias("start_at"),
                     F.to_utc_timestamp(F.col("end").cast("timestamp"), F.col("zone")).alias("end_at"), "zone")


def local_bounds(df, zone):
    """Slice boundaries as local wall times (month-day and time)."""
    def wall(ts):
        return ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone)).strftime("%m-%d %H:%M:%S")
    rows = sorted(df.collect(), key=lambda r: r.slice_no)
    return [wall(r.slice_start) for r in rows] + [wall(rows[-1].slice_end)]


@pytest.mark.parametrize("start,end,unit,step,expected", [
    ("2021-01-01 00:00:00", "2021-01-01 00:00:25", "second", 10,
     ["01-01 00:00:00", "01-01 00:00:10", "01-01 00:00:20", "01-01 00:00:25"]),
    ("2021-01-01 00:00:00", "2021-01-01 00:30:00", "minute", 15,
     ["01-01 00:00:00", "01-01 00:15:00", "01-01 00:30:00"]),
    ("2021-01-01 00:20:00", "2021-01-01 05:00:00", "hour", 2,
     ["01-01 00:20:00", "01-01 02:20:00", "01-01 04:20:00", "01-01 05:00:00"]),
])
def test_elapsed_slices(spark, start, end, unit, step, expected):
    df = R.slice_elapsed(one_range(spark, start, end), "start_at", "end_at", unit, step)
    assert local_bounds(df, "UTC") == expected


def test_calendar_days_and_months(spark):
    days = R.slice_calendar(one_range(spark, "2021-07-11 00:00:00", "2021-07-16 00:00:00"),
                            "start_at", "end_at", "zone", "day", 2)
    assert local_bounds(days, "UTC") == ["07-11 00:00:00", "07-13 00:00:00", "07-15 00:00:00", "07-16 00:00:00"]
    months = R.slice_calendar(one_range(spark, "2021-01-31 00:00:00", "2021-05-01 00:00:00"),
                              "start_at", "end_at", "zone", "month", 1)
    assert local_bounds(months, "UTC") == ["01-31 00:00:00", "02-28 00:00:00", "03-28 00:00:00",
                                           "04-28 00:00:00", "05-01 00:00:00"]


def test_daylight_saving_days_versus_hours(spark):
    ny = "America/New_York"
    rng = one_range(spark, "2021-03-13 12:00:00", "2021-03-15 00:00:00", ny)
    days = R.slice_calendar(rng, "start_at", "end_at", "zone", "day", 1)
    assert local_bounds(days, ny) == ["03-13 12:00:00", "03-14 12:00:00", "03-15 00:00:00"]
    hours = R.slice_elapsed(rng, "start_at", "end_at", "hour", 24)
    assert local_bounds(hours, ny) == ["03-13 12:00:00", "03-14 13:00:00", "03-15 00:00:00"]


def test_gap_shift_carries_and_labels(spark):
    ny = "America/New_York"
    rng = one_range(spark, "2021-03-12 02:30:00", "2021-03-20 00:00:00", ny)
    days = R.slice_calendar(rng, "start_at", "end_at", "zone", "day", 2, labels=True).orderBy("slice_no").collect()
    # 2021-03-14 02:30 does not exist in New York: it moves to 03:30 and later boundaries keep 03:30.
    assert [r.start_label for r in days] == ["2021-03-12 02:30:00", "2021-03-14 03:30:00",
                                             "2021-03-16 03:30:00", "2021-03-18 03:30:00"]


def test_empty_reversed_and_bad_steps(spark):
    rows = spark.createDataFrame([(1, "2021-01-02", "2021-01-01"), (2, "2021-01-01", "2021-01-01"),
                                  (3, None, "2021-01-01")], "range_id long, s string, e string").select(
        "range_id", F.col("s").cast("timestamp").alias("start_at"), F.col("e").cast("timestamp").alias("end_at"),
        F.lit(None).cast("string").alias("zone"))
    assert R.slice_elapsed(rows, "start_at", "end_at", "second", 10).count() == 0
    assert R.slice_calendar(rows, "start_at", "end_at", "zone", "month", 1).count() == 0
    with pytest.raises(ValueError):
        R.slice_elapsed(rows, "start_at", "end_at", "second", 0)
    with pytest.raises(ValueError):
        R.slice_calendar(rows, "start_at", "end_at", "zone", "day", -1)


def test_day_bounds_and_buckets(spark):
    df = spark.createDataFrame([("2021-07-11", "2020-04-12", "2021-12-03 12:23:23")], "a string, b string, c string")
    row = df.select(day_start_ms(F.to_date("a"), 8).alias("s"), day_end_ms(F.to_date("b"), 8).alias("e"),
                    utc_label(floor_to_span(F.col("c").cast("timestamp"), 360)).alias("label")).collect()[0]
    assert (row.s, row.e, row.label) == (1625932800000, 1586707199999, "2021-12-03 12:18:00")
    before = spark.createDataFrame([("1969-12-31 23:59:59",)], "c string").select(
        utc_label(floor_to_span(F.col("c").cast("timestamp"), 360)).alias("label")).collect()[0]
    assert before.label == "1969-12-31 23:54:00"


def test_local_days_split_and_sum(spark):
    rng = one_range(spark, "2021-03-13 12:00:00", "2021-03-15 06:00:00", "America/New_York")
    days = {str(r.period): r.seconds for r in R.local_periods(rng, "start_at", "end_at", "zone", "day").collect()}
    assert days == {"2021-03-13": 12 * 3600.0, "2021-03-14": 23 * 3600.0, "2021-03-15": 6 * 3600.0}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400 * 86400), st.integers(1, 200 * 86400),
                          st.sampled_from(["UTC", "America/New_York", "Australia/Sydney", None, "Mars/Olympus"])),
                min_size=1, max_size=12),
       st.sampled_from([("second", 1800), ("minute", 15), ("hour", 2), ("day", 2), ("month", 1)]))
def test_slices_tile_their_ranges(spark, ranges, unit_step):
    unit, step = unit_step
    base = 1_704_067_200  # 2024-01-01T00:00:00Z, seconds
    rows = [(i, base + s, base + s + length, z) for i, (s, length, z) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "period_id long, s long, e long, zone string").select(
        "period_id", F.timestamp_seconds("s").alias("start_at"), F.timestamp_seconds("e").alias("end_at"), "zone")
    if unit in ("day", "month"):
        sliced = R.slice_calendar(df, "start_at", "end_at", "zone", unit, step)
    else:
        sliced = R.slice_elapsed(df, "start_at", "end_at", unit, step)
    by_period = {}
    for r in sliced.collect():
        by_period.setdefault(r.period_id, []).append(r)
    step_seconds = {"second": 1, "minute": 60, "hour": 3600}.get(unit, 0) * step
    for pid, start, end, _ in rows:
        slices = sorted(by_period[pid], key=lambda r: r.slice_no)
        assert [r.slice_no for r in slices] == list(range(1, len(slices) + 1))
        assert slices[0].slice_start == dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None)
        assert slices[-1].slice_end == dt.datetime.fromtimestamp(end, dt.timezone.utc).replace(tzinfo=None)
        for a, b in zip(slices, slices[1:]):
            assert a.slice_end == b.slice_start
        for r in slices:
            assert r.slice_start < r.slice_end
            if step_seconds:
                assert (r.slice_end - r.slice_start).total_seconds() <= step_seconds
