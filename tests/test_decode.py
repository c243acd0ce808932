"""Strict decoding of log records and shop events (the records below are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators.decode import decode_log_records, decode_shop_events

UTC = dt.timezone.utc


def records(spark, values):
    return spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(values)],
                                 "offset long, value binary")


def test_log_status_and_fields(spark):
    values = [
        '{"timestamp":"2024-01-01T00:00:10.000Z","sys_log_type":"bro_conn","id.resp_h":"1.2.3.4","id.resp_p":80,"orig_bytes":"7"}',
        '{"timestamp":"2024-02-30T00:00:00.000Z","sys_log_type":"bro_conn"}',
        '{"timestamp":1709515057308,"sys_log_type":"BRO_CONN"}',
        '{"timestamp":"yesterday"}',
        '{"timestamp":"2024-03-06 12:55:25"}',
        '{"sys_log_type":"bro_conn"}',
        '{"timestamp":"2024-01-01T00:00:10.5Z"}',
        '{bad',
        '[1, 2]',
        None,
        '{"timestamp":"2024-01-01T00:00:10.000Z","resp_bytes":1.0,"id.resp_p":-3}',
    ]
    rows = decode_log_records(records(spark, values)).orderBy("offset").collect()
    assert [r.status for r in rows] == ["ok", "bad_time", "bad_time", "bad_time", "bad_time", "bad_time",
                                        "bad_time", "bad_json", "bad_json", "bad_json", "ok"]
    assert rows[0].event_ts == dt.datetime(2024, 1, 1, 0, 0, 10)
    assert (rows[0].resp_h, rows[0].resp_p, rows[0].orig_bytes) == ("1.2.3.4", 80, None)
    assert rows[2].sys_log_type == "BRO_CONN" and rows[2].event_ts is None
    assert (rows[10].resp_bytes, rows[10].resp_p) == (None, -3)


def test_shop_payloads(spark):
    payloads = [
        '{"userid":"1","orderid":"1627291880000","behave":"order","pay":3}',
        '{"userid":" 1","orderid":1627291885001,"behave":"Pay ","pay":"4"}',
        '{"userid":"2","orderid":"","behave":"view"}',
        '{"userid":"2","orderid":"16x","behave":"view"}',
        '{"userid":2,"behave":"view"}',
        '{"userid":"3","orderid"',
        '{"userid":"4","orderid":1,"pay":null,"pay":5}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "arrival_no long, payload string")
    rows = decode_shop_events(df).orderBy("arrival_no").collect()
    assert [r.status for r in rows] == ["ok", "ok", "bad_time", "bad_time", "bad_time", "bad_json", "ok"]
    assert rows[0].event_ts == dt.datetime(2021, 7, 26, 9, 31, 20)
    assert (rows[1].userid, rows[1].behave, rows[1].pay) == (" 1", "Pay ", None)
    assert rows[4].userid is None
    assert rows[5].userid is None and rows[5].pay is None
    assert rows[6].pay == 5


def test_opt_in_time_fallback_keeps_the_flag(spark):
    values = ['{"timestamp":"yesterday"}', '{"timestamp":"2024-01-01T00:00:10.000Z"}', "{bad"]
    fallback = F.lit("2030-01-01 00:00:00").cast("timestamp")
    rows = decode_log_records(records(spark, values), fields=[], time_fallback=fallback).orderBy("offset").collect()
    assert [(r.status, r.event_ts) for r in rows] == [
        ("bad_time", dt.datetime(2030, 1, 1)), ("ok", dt.datetime(2024, 1, 1, 0, 0, 10)), ("bad_json", None)]
