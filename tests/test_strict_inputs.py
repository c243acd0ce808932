"""Malformed input that resembles valid input (all of it made up for the tests) is refused."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions import jsonfields as J
from eventide.functions.ipaddr import with_address, with_cidr
from eventide.functions.tokens import verbatim_tokens
from eventide.operators.ranges import slice_calendar
from eventide.sources.tables import NETLOG_SCHEMA
from eventide.streaming.netlog import replay_log_history
from eventide.streaming.runner import replay


def test_only_one_whole_json_object_is_accepted(spark):
    texts = ['{"a":1}', ' {"a":{"b":[1]}}\n', '{"a":1} xyz', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1},1', '[1]', '{"a":', '{}']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    found = [r[0] for r in rows.select("i", J.parse_object(F.col("t")).isNotNull().alias("ok")).where("ok").collect()]
    assert sorted(found) == [0, 1, 8]
    broken = spark.createDataFrame([(bytearray(b'{"a":"\xff"}'),)], "b binary").select(F.col("b").cast("string").alias("t"))
    assert broken.select(J.parse_object(F.col("t")).isNull()).first()[0]


def test_digits_with_a_line_feed_are_no_number(spark):
    rows = spark.createDataFrame([('{"n":"12"}',), ('{"n":"12\\n"}',)], "t string")
    found = rows.select(J.digit_text_or_integer(J.parse_object(F.col("t")), "n")).collect()
    assert [r[0] for r in found] == [12, None]


def test_space_before_a_carriage_return_separates(spark):
    rows = spark.createDataFrame([("a b \r",), ("a b  ",)], "t string")
    assert [r[0] for r in rows.select(verbatim_tokens(F.col("t"))).collect()] == [["a", "b", "\r"], ["a", "b"]]


@pytest.mark.parametrize("text", ["1.2.3.4\n", "::1\n"])
def test_addresses_with_a_line_feed(spark, text):
    rows = with_address(spark.createDataFrame([(text,), (text.strip(),)], "t string"), "t", "x")
    assert [r.x_version is None for r in rows.collect()] == [True, False]


def test_blocks_with_a_line_feed(spark):
    rows = with_cidr(spark.createDataFrame([("10.0.0.0/8\n",), ("10.0.0.0/8",)], "t string"), "t", "x")
    assert [r.x_version is None for r in rows.collect()] == [True, False]


def test_first_slice_starts_with_its_range_in_a_repeated_hour(spark):
    # 06:30Z is the second 01:30 of that night in New York.
    start, end = dt.datetime(2021, 11, 7, 6, 30), dt.datetime(2021, 11, 10)
    rows = spark.createDataFrame([("America/New_York",)], "zone string").select(
        "zone", F.lit(start).alias("a"), F.lit(end).alias("b"))
    first = slice_calendar(rows, "a", "b", "zone", "day", 2).orderBy("slice_no").first()
    same = rows.select(F.unix_micros("a")).first()[0]
    assert slice_calendar(rows, "a", "b", "zone", "day", 2).where("slice_no = 1").select(F.unix_micros("slice_start")).first()[0] == same
    assert first.slice_no == 1


def test_streams_read_every_record_of_every_file(spark, small_dir, scratch):
    table = spark.read.schema(NETLOG_SCHEMA).parquet(f"{small_dir}/netlog_records.parquet")
    once = table.dropDuplicates(["topic", "partition", "offset"]).count()
    # Later files hold earlier offsets, and the last file repeats some records.
    middle = table.approxQuantile("offset", [0.3, 0.6], 0.0)
    folder = f"{scratch}/netlog_records.parquet"
    for part in (f"offset > {middle[1]}", f"offset <= {middle[0]}", f"offset > {middle[0]}"):
        table.where(part).coalesce(1).write.mode("append").parquet(folder)
    source = replay(spark, f"file://{scratch}", "netlog_records", max_files_per_trigger=1)
    assert replay_log_history(spark, f"file://{scratch}", source=source).count() == once
