"""Streams equal tables, across several micro-batches and a restart (the shop events below
are made up for the test)."""

import datetime as dt
import json
import os
import random
import time

from pyspark.sql import functions as F

from eventide.operators import patterns as P
from eventide.operators.watermarks import late_for_pattern
from eventide.plans import netlog as netlog_plans
from eventide.plans import shop as shop_plans
from eventide.plans.topic import timed_partitions
from eventide.sources.tables import NETLOG_SCHEMA, SHOP_SCHEMA
from eventide.streaming import netlog as LS
from eventide.streaming import shop as S
from eventide.streaming import text as ST
from eventide.streaming.runner import replay


def one_file_per_batch(spark, folder, table):
    return replay(spark, folder, table, max_files_per_trigger=1, max_bytes_per_trigger=None)


def make_events(n=400, seed=5):
    rng = random.Random(seed)
    rows, clock = [], 1_700_000_000_000
    for i in range(n):
        clock += rng.randint(0, 3000)
        late = rng.random() < 0.05
        ts = clock - (rng.randint(20_000, 60_000) if late else rng.randint(0, 8000))
        payload = {"userid": rng.choice(["1", "1", "1", "2", "3", " 1"]), "orderid": rng.choice([ts, str(ts)]),
                   "behave": rng.choice(["order", "pay", "view", "Pay"]), "pay": rng.randint(-5, 50)}
        text = json.dumps(payload) if rng.random() > 0.02 else json.dumps(payload)[:20]
        rows.append((i * 10, None, text))
    return rows


def write_in_files(spark, folder, rows, files=3, reverse=False):
    path = os.path.join(folder, "shop_events.parquet")
    size = len(rows) // files + 1
    for k in reversed(range(files)) if reverse else range(files):
        part = rows[k * size:(k + 1) * size]
        spark.createDataFrame(part, SHOP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        time.sleep(1.1)


def test_stream_matches_table_over_batches_and_restart(spark, scratch):
    rows = make_events()
    write_in_files(spark, scratch, rows)
    table = spark.read.parquet(os.path.join(scratch, "shop_events.parquet"))
    assert table.count() == len(rows)

    late_stream = {r.arrival_no for r in S.stream_late_shop_rows(
        spark, scratch, source=one_file_per_batch(spark, scratch, "shop_events")).collect()}
    late_table = {r.arrival_no for r in shop_plans.late_shop_rows(spark, scratch, out_dir=f"{scratch}/late").collect()}
    assert late_stream == late_table and late_table

    run_dir = f"{scratch}/otp"
    first = {tuple(r) for r in S.stream_order_then_pay(
        spark, scratch, run_dir=run_dir, source=one_file_per_batch(spark, scratch, "shop_events")).collect()}
    wm = shop_plans.with_watermark(spark, scratch).where("status = 'ok' and userid is not null")
    on_time = wm.where(~late_for_pattern(F.col("event_ts"), F.col("watermark")))
    expected = shop_plans._match_columns(shop_plans.orders_with_next_pay(on_time).where("next is not null"))
    assert first == {tuple(r) for r in expected.collect()} and first
    again = {tuple(r) for r in S.stream_order_then_pay(
        spark, scratch, run_dir=run_dir, source=one_file_per_batch(spark, scratch, "shop_events")).collect()}
    assert again == first


def test_running_word_counts_and_total(spark, scratch):
    lines = ["a b a", "", "  ", " x  y ", None, "a"]
    folder = os.path.join(scratch, "text_lines.parquet")
    for i, line in enumerate(lines):
        spark.createDataFrame([(i, "doc", i + 1, line)], "line_id long, doc_path string, line_no int, value string") \
             .write.mode("append").parquet(folder)
        time.sleep(1.1 if i in (1, 3) else 0)
    counts = {r.word: r["count"] for r in ST.stream_verbatim_word_count(
        spark, scratch, source=one_file_per_batch(spark, scratch, "text_lines")).collect()}
    assert counts == {"a": 3, "b": 1, "": 3, "x": 1, "y": 1}
    assert ST.token_total(spark, scratch, source=one_file_per_batch(spark, scratch, "text_lines")).collect()[0].tokens == 9


def test_resumed_stream_equals_table(spark, scratch):
    """Stop after two files, add a third, resume from the checkpoint: windows flushed at the
    first stop are replaced, not repeated, and the result equals the table of all files."""
    from eventide.operators.watermarks import late_for_window
    from eventide.operators.windows import amount_stats, with_window

    rows = make_events(n=300, seed=9)
    third = len(rows) * 2 // 3
    write_in_files(spark, scratch, rows[:third], files=2)
    run_dir = f"{scratch}/means"
    S.stream_user_window_mean(spark, scratch, run_dir=run_dir, source=one_file_per_batch(spark, scratch, "shop_events"))
    write_in_files(spark, scratch, rows[third:], files=1)
    resumed = S.stream_user_window_mean(spark, scratch, run_dir=run_dir,
                                        source=one_file_per_batch(spark, scratch, "shop_events"))
    got = sorted((r.userid, r.window_start, r.pay_sum, r.pay_count) for r in resumed.collect())

    wm = shop_plans.with_watermark(spark, scratch).where("status = 'ok' and userid is not null and pay is not null")
    kept = with_window(wm, "event_ts", 2).where(~late_for_window(F.col("window_end"), F.col("watermark")))
    table = kept.groupBy("userid", "window_start", "window_end").agg(*amount_stats("pay"))
    expected = sorted((r.userid, r.window_start, r.pay_sum, r.pay_count) for r in table.collect())
    assert got == expected and len(got) == len(set(got))


def test_jobs_accept_an_explicit_source_stream(spark, scratch):
    rows = make_events(n=120, seed=2)
    write_in_files(spark, scratch, rows, files=1)
    given = replay(spark, scratch, "shop_events", max_files_per_trigger=5)
    late = {r.arrival_no for r in S.stream_late_shop_rows(spark, "/nonexistent", source=given).collect()}
    table = {r.arrival_no for r in shop_plans.late_shop_rows(spark, scratch, out_dir=f"{scratch}/late").collect()}
    assert late == table


def test_order_of_files_changes_nothing(spark, scratch):
    rows = make_events(n=200, seed=4)
    write_in_files(spark, scratch, rows, reverse=True)
    stream = one_file_per_batch(spark, scratch, "shop_events")
    late = {r.arrival_no for r in S.stream_late_shop_rows(spark, scratch, source=stream).collect()}
    table = {r.arrival_no for r in shop_plans.late_shop_rows(spark, scratch).collect()}
    assert late == table and late


def test_unique_events_over_batches_and_restart(spark, scratch):
    """Copies of made-up events arrive in the same file, in later ones, and too late."""
    rows = make_events(n=200, seed=7)
    repeated = sorted(rows + [(no + shift, at, text) for no, at, text in rows[::4] for shift in (3, 25, 1501)])
    write_in_files(spark, scratch, repeated)
    run_dir = f"{scratch}/unique"
    once = lambda: sorted(tuple(r) for r in S.stream_unique_shop_events(
        spark, scratch, run_dir=run_dir, source=one_file_per_batch(spark, scratch, "shop_events")).collect())
    found = once()
    assert once() == found
    wm = shop_plans.with_watermark(spark, scratch).where("status = 'ok'")
    on_time = {r.arrival_no for r in wm.where(~late_for_pattern(F.col("event_ts"), F.col("watermark"))).collect()}
    first = {}
    for no, _, text in repeated:
        if no in on_time:
            first.setdefault(text, no)
    assert {(no, text) for no, _, text in found} == {(no, text) for text, no in first.items()}
    assert len(found) == len(first)


def test_log_watermark_waits_for_every_partition(spark, scratch):
    """Partition 1 of these made-up records first appears in the second file."""
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    def record(partition, offset, arrival, event):
        stamp = (start + dt.timedelta(seconds=event)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        return None, json.dumps({"timestamp": stamp}).encode(), "t", partition, offset, start + dt.timedelta(seconds=arrival), 1
    files = [[record(0, 0, 0, 0), record(0, 1, 100, 100), record(0, 2, 101, 5)],
             [record(1, 0, 102, 90), record(0, 3, 103, 6), record(1, 1, 104, 120)]]
    for rows in files:
        spark.createDataFrame(rows, NETLOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/netlog_records.parquet")
        time.sleep(1.1)
    stream = one_file_per_batch(spark, scratch, "netlog_records")
    late = LS.stream_tag_late_logs(spark, scratch, source=stream, partitions=timed_partitions(spark, scratch)).collect()
    table = netlog_plans.tag_late_logs(spark, scratch).where("is_late").collect()
    assert {(r.partition, r.offset) for r in late} == {(r.partition, r.offset) for r in table} == {(0, 3)}
