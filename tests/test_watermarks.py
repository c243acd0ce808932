"""Per-row watermarks against sequential models, with many blocks to exercise the carries."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventide.operators.watermarks import (late_for_pattern, late_for_window, sequence_watermark,
                                           source_min_watermark)


def seq_model(times, delay):
    best, out = None, []
    for t in times:
        out.append(None if best is None else best - delay)
        if t is not None:
            best = t if best is None else max(best, t)
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 60_000)), min_size=1, max_size=40))
def test_sequence_watermark_equals_model(spark, times):
    rows = [(i, None if t is None else t * 1000) for i, t in enumerate(times)]
    df = (spark.createDataFrame(rows, "arrival_no long, us long")
               .withColumn("event_ts", F.timestamp_micros("us")))
    got = {r.arrival_no: r.watermark for r in
           sequence_watermark(df, ["arrival_no"], "event_ts", 10, blocks=4).collect()}
    expected = seq_model([None if t is None else t * 1000 for t in times], 10_000)
    for i, e in enumerate(expected):
        if times[i] is None:
            continue
        w = got[i]
        assert (None if w is None else int(w.timestamp() * 1_000_000)) == e


def source_model(rows, delay_us):
    """rows: (arrival, source, seq, event_us) -> {(source, seq): watermark_us}"""
    sources = {r[1] for r in rows}
    cur, out = {}, {}
    for arr, src, seq, ev in sorted(rows):
        out[(src, seq)] = min(cur.values()) - delay_us if set(cur) == sources else None
        cur[src] = max(cur.get(src, ev), ev)
    return out


def test_source_min_watermark_equals_model(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        src = rng.choice([0, 1, 1, 1, 2])
        arrival = i * 1000 + rng.randint(0, 500)
        rows.append((arrival, src, i, arrival - rng.choice([0, 500, 1500, 3000, 20000]) * 1000))
    df = (spark.createDataFrame(rows, "arr long, partition int, offset long, ev long")
               .withColumn("timestamp", F.timestamp_micros("arr"))
               .withColumn("event_ts", F.timestamp_micros("ev")))
    got = source_min_watermark(df, "partition", "timestamp", "offset", "event_ts", 2001, blocks=6).collect()
    expected = source_model(rows, 2001 * 1000)
    for r in got:
        w = None if r.watermark is None else round(r.watermark.timestamp() * 1_000_000)
        assert w == expected[(r.partition, r.offset)]


def test_network_log_fixture(spark):
    # arrival order 1..7; partition 0; times in ms after 2024-01-01T00:00:00Z
    base = 1704067200000
    events = [(1, 10000), (2, 13000), (3, 12000), (4, 11000), (5, 10999)]
    df = (spark.createDataFrame([(a, 0, a, base + ms) for a, ms in events],
                                "arr long, partition int, offset long, ms long")
               .withColumn("timestamp", F.timestamp_micros(F.col("arr") * 1000))
               .withColumn("event_ts", F.timestamp_millis("ms")))
    tagged = source_min_watermark(df, "partition", "timestamp", "offset", "event_ts", 2001)
    late = {r.offset: r.late for r in tagged.select("offset", late_for_pattern(F.col("event_ts"), F.col("watermark")).alias("late")).collect()}
    assert late == {1: False, 2: False, 3: False, 4: False, 5: True}


def test_window_lateness_keeps_rows_of_open_windows(spark):
    df = (spark.createDataFrame([(1, 21000), (2, 10500), (3, 9999)], "arrival_no long, ms long")
               .withColumn("event_ts", F.timestamp_millis("ms")))
    rows = sequence_watermark(df, ["arrival_no"], "event_ts", 10_000)
    rows = rows.withColumn("window_end", F.timestamp_millis((F.floor(F.col("ms") / 2000) + 1) * 2000))
    late = {r.arrival_no: r.late for r in rows.select("arrival_no", late_for_window(F.col("window_end"), F.col("watermark")).alias("late")).collect()}
    assert late == {1: False, 2: False, 3: True}


def test_source_maxima_are_taken_once(spark):
    """The plan reads the stored maxima of each block instead of taking them again for every use."""
    df = (spark.createDataFrame([(i, i % 2, i) for i in range(20)], "arr long, partition int, offset long")
               .withColumn("timestamp", F.timestamp_micros("arr")).withColumn("event_ts", F.timestamp_millis("arr")))
    tagged = source_min_watermark(df, "partition", "timestamp", "offset", "event_ts", 5, blocks=3)
    assert "partial_max(_ev_us" not in tagged._jdf.queryExecution().executedPlan().toString()
    assert tagged.count() == 20
