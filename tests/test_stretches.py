"""Visits, merged periods, failed series, as-of joins and step pairs against plain loops, in small
blocks so that results cross their borders. All rows are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions.jsonfields import parse_object
from eventide.operators import scans
from eventide.operators.asof import latest_before
from eventide.operators.islands import islands, unbroken_series
from eventide.plans import sales, text, topic
from eventide.sources.tables import SHOP_SCHEMA


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(scans, "default_block_count", lambda df: 9)


def test_islands(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("aaab"), s := rng.randrange(900), s + rng.choice([1, 5, 20])) for i in range(250)]
    rows += [(900, "a", 100, 400), (901, "a", 100, 400), (902, "b", 5000, 5001)]   # one spans many others
    expected = []
    for key in "ab":
        for row, _, start, end in sorted((r for r in rows if r[1] == key), key=lambda r: r[2]):
            if expected and expected[-1][0] == key and start <= expected[-1][2]:
                expected[-1] = (key, expected[-1][1], max(end, expected[-1][2]), expected[-1][3] + 1)
            else:
                expected.append((key, start, end, 1))
    found = islands(spark.createDataFrame(rows, "id long, k string, s long, e long"), ["k"], F.col("s"), F.col("e"), "id")
    found = found.groupBy("k", "island").agg(F.min("s"), F.max("e"), F.count("*")).drop("island")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def at(seconds):
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def test_unbroken_series(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("aaab"), at(i), rng.random() < 0.7) for i in range(200)]
    expected = []
    for key in "ab":
        run = []
        for row in [r for r in rows if r[1] == key] + [(None, key, None, False)]:
            if row[3]:
                run.append(row)
            elif run:
                expected.append((key, run[0][0], run[-1][2], len(run), row[2]))
                run = []
    found = unbroken_series(spark.createDataFrame(rows, "id long, k string, t timestamp, bad boolean"), ["k"], ["t", "id"],
                            F.col("bad"), {"id": "id"}, "t")
    assert sorted(map(str, expected)) == sorted(str((r.k, r.first.id, r.last, r.length, r.ended)) for r in found.collect())


def test_latest_before(spark):
    rng = random.Random(3)
    make = lambda n: [(i, rng.choice("aaab"), at(rng.randrange(300))) for i in range(n)]
    rows, others = make(150), make(60) + [(99, "c", at(0))]
    found = latest_before(spark.createDataFrame(rows, "id long, k string, t timestamp"),
                          spark.createDataFrame(others, "id long, k string, t timestamp"), ["k"], "t", "last")
    expected = {i: max((o[2] for o in others if o[1] == k and o[2] <= t), default=None) for i, k, t in rows}
    assert {r.id: r["last"] for r in found.collect()} == expected


def test_purchase_steps(spark, scratch):
    rng, rows = random.Random(4), []
    for i in range(300):
        event = {"userid": rng.choice("1112"), "orderid": 1_700_000_000_000 + 1000 * (i // 2), "behave": rng.choice(["order", "pay", "refund", "view"])}
        rows.append((i, None, json.dumps(event)))
    spark.createDataFrame(rows, SHOP_SCHEMA).write.parquet(f"{scratch}/shop_events.parquet")
    expected, waiting = [], {}
    for no, _, payload in rows:
        event = json.loads(payload)
        user, behave = event["userid"], event["behave"]
        if user in waiting and behave in ("pay", "refund"):
            expected.append((waiting.pop(user), no))
        elif user not in waiting and behave in ("order", "pay"):
            waiting[user] = no
    found = sales.purchase_step_pairs(spark, scratch)
    assert found.columns == ["userid", "start_arrival_no", "start_behave", "start_ts", "next_arrival_no", "next_behave", "next_ts"]
    assert sorted((r.start_arrival_no, r.next_arrival_no) for r in found.collect()) == sorted(expected)


def test_missing_offsets(spark):
    offsets = [o for o in range(100) if o not in (5, 6, 40, 98)] + [200]
    rows = spark.createDataFrame([("t", 1, o) for o in offsets] + [("t", 2, 7)], "topic string, partition int, offset long")
    found = topic.missing_ranges(rows).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(1, 5, 6), (1, 40, 40), (1, 98, 98), (1, 100, 199)]


def test_word_count_of_a_file_and_a_folder(spark, scratch):
    for name, lines in (("a.txt", "The cat\nthe é-cat\n\n"), ("b.txt", "CAT_1 it's\rcat")):
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write(lines)
    counts = lambda source, out: dict(map(tuple, text.word_count_path_job(spark, f"{scratch}{source}", f"{scratch}-{out}").collect()))
    assert counts("/a.txt", "one") == {"the": 2, "cat": 2}
    assert counts("", "all") == {"the": 2, "cat": 3, "cat_1": 1, "it": 1, "s": 1}


def test_only_whole_objects_are_decoded(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1},1] xyz', '{"a":1},{"b":2}', '{"a":1}]', '[{"a":1}]', "", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").where(parse_object(F.col("t")).isNotNull())
    assert sorted(r.i for r in found.select("i").collect()) == [0, 1]
