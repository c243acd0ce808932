"""The log topic's partition list and pattern streams (all log records here are made up)."""

import datetime as dt
import json
import random
import time

from pyspark.sql import functions as F

from eventide.plans import topic
from eventide.sources.tables import NETLOG_SCHEMA
from eventide.streaming import netlog as streams
from eventide.streaming.runner import replay

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def record(partition, offset, arrival, event, **fields):
    """A delivered record; ``event`` gives its event time in seconds, None leaves it without one."""
    if event is not None:
        fields["timestamp"] = (START + dt.timedelta(seconds=event)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return None, json.dumps(fields).encode(), "t", partition, offset, START + dt.timedelta(seconds=arrival), 1


def test_partition_list_decodes_few_records(spark, scratch, monkeypatch):
    """Partition 1 has no timed record, partition 2 has one only behind its first offsets, and partition 3
    starts at a high offset, as after old records were deleted."""
    rows = [record(0, i, i, i) for i in range(300)]
    rows += [record(1, i, i, None) for i in range(20)]
    rows += [record(2, i, i, i if i == 19 else None) for i in range(20)]
    rows += [record(3, 10_000 + i, i, i) for i in range(300)]
    spark.createDataFrame(rows, NETLOG_SCHEMA).write.parquet(f"{scratch}/netlog_records.parquet")
    decoded, decode = [], topic.decode_log_records

    def counted(df, *args, **options):
        decoded.append(df.count())
        return decode(df, *args, **options)

    monkeypatch.setattr(topic, "decode_log_records", counted)
    monkeypatch.setattr(topic, "FIRST_OFFSETS", 10, raising=False)
    assert sorted(r.partition for r in topic.timed_partitions(spark, scratch).collect()) == [0, 2, 3]
    assert decoded == [40, 40]


def test_partition_list_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], NETLOG_SCHEMA).write.parquet(f"{scratch}/netlog_records.parquet")
    assert topic.timed_partitions(spark, scratch).collect() == []


def delivered(n=230, seed=3):
    """Log records of three partitions in arrival order: some late, some unusable, some delivered twice."""
    rng, offsets, rows = random.Random(seed), [0, 0, 0], []
    for i in range(n):
        p = i if i < 3 else rng.choice([0, 1, 1, 2])
        event = None if i > 3 and rng.random() < 0.05 else i * 5 - rng.choice([0, 1, 2, 60 if rng.random() < 0.3 else 1])
        fields = {"sys_log_type": rng.choice(["bro_conn", "bro_conn", "bro_dns"]), "type": rng.choice(["a", "a", "b", None, 5])}
        rows.append(record(p, offsets[p], i * 5, event, **fields))
        offsets[p] += 1
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def expected(rows, keyed):
    """On-time bro_conn records by type (all under None if not ``keyed``), in event-time order, and the late ones."""
    latest, seen, on_time, late = {}, set(), {}, set()
    usable = []
    for _, value, _, p, o, arrival, _ in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        fields = json.loads(value)
        if (p, o) not in seen and "timestamp" in fields:
            usable.append((dt.datetime.fromisoformat(fields["timestamp"]), arrival, p, o, fields))
        seen.add((p, o))
    for event, arrival, p, o, fields in usable:
        watermark = min(latest.values()) - dt.timedelta(milliseconds=2001) if len(latest) == 3 else None
        latest[p] = max(latest.get(p, event), event)
        if fields["sys_log_type"] == "bro_conn" and (not keyed or isinstance(fields["type"], str)):
            if watermark and event <= watermark:
                late.add((p, o))
            else:
                on_time.setdefault(fields["type"] if keyed else None, []).append((event, arrival, p, o))
    return {k: sorted(v) for k, v in on_time.items()}, late


def test_pattern_streams_equal_a_sequential_model(spark, scratch):
    """Over two batches, whose border falls between records that belong together."""
    rows = delivered()
    for part in (rows[:130], rows[130:]):
        spark.createDataFrame(part, NETLOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/netlog_records.parquet")
        time.sleep(1.1)
    by_file = lambda: {"source": replay(spark, scratch, "netlog_records", max_files_per_trigger=1, max_bytes_per_trigger=None),
                       "partitions": topic.timed_partitions(spark, scratch)}
    pairs = lambda groups: sorted((a[2], a[3], b[2], b[3]) for g in groups.values() for a, b in zip(g, g[1:]))
    found = lambda df: sorted((r.start_partition, r.start_offset, r.next_partition, r.next_offset) for r in df.collect())

    by_type, _ = expected(rows, keyed=True)
    assert found(streams.stream_log_pairs_by_type(spark, scratch, **by_file())) == pairs(by_type)
    limit = dt.timedelta(seconds=60)
    gaps = sorted((a[2], a[3]) for g in by_type.values() for a, b in zip(g, [*g[1:], None]) if b is None or b[0] - a[0] >= limit)
    assert sorted((r.partition, r.offset) for r in streams.stream_conn_log_gaps(spark, scratch, **by_file()).collect()) == gaps

    together, late = expected(rows, keyed=False)
    run_dir = f"{scratch}/pattern"
    assert found(streams.conn_log_pattern_job(spark, scratch, run_dir=run_dir, **by_file())) == pairs(together)
    texts = {(r[3], r[4]): r[1].decode() for r in rows}
    side = lambda name: sorted((r.partition, r.offset, r.value_text) for r in spark.read.parquet(f"{run_dir}/tables/out/{name}").collect())
    assert late and side("late") == sorted((*k, texts[k]) for k in late)
    assert side("bad") == sorted((*k, v) for k, v in texts.items() if "timestamp" not in json.loads(v))


def test_open_records_are_carried_without_a_join(spark):
    pool = spark.createDataFrame([("a", 0, i, START, START + dt.timedelta(seconds=i)) for i in range(5)], streams.POOL)
    step, _ = streams._pairs_step(["type"])
    final, carry = step(pool, F.lit(START + dt.timedelta(seconds=2)))
    assert sorted(r.start_offset for r in final.collect()) == [0, 1]
    assert sorted(r.offset for r in carry.collect()) == [2, 3, 4]
    assert "Join" not in carry._jdf.queryExecution().executedPlan().toString()
    assert carry.count() == step(pool, F.lit(None).cast("timestamp"))[1].count() - 2


def test_text_is_stored_only_by_jobs_that_write_it(spark, scratch, monkeypatch):
    rows = [record(0, i, i, i, sys_log_type="bro_conn", type="a") for i in range(5)]
    spark.createDataFrame(rows, NETLOG_SCHEMA).coalesce(1).write.parquet(f"{scratch}/netlog_records.parquet")
    stored, store = set(), streams.materialize
    monkeypatch.setattr(streams, "materialize", lambda df: stored.update(df.columns) or store(df))
    assert streams.stream_log_pairs_by_type(spark, scratch).count() == 4
    assert "event_ts" in stored and "value_text" not in stored
