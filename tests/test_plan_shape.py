"""Physical plans: pruned scans, equality joins and no single-task windows over event rows."""

import re

from pyspark.sql import functions as F

from eventide.operators import patterns as P
from eventide.plans import geo, netlog, shop


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_reads_only_needed_columns(spark, small_dir):
    text = plan_text(netlog.log_time_buckets(spark, small_dir))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text
    assert "key:binary" not in text


def test_lookup_is_an_equality_join(spark, small_dir):
    text = plan_text(geo.ip_lookup_job(spark, small_dir))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_keyed_patterns_do_not_run_in_one_task(spark, small_dir):
    events = shop.user_events(spark, small_dir)
    matched = P.followed_by(events, ["userid"], shop.EVENT_ORDER, F.col("behave") == "order",
                            F.col("behave") == "pay", shop.EVENT_PAYLOAD)
    text = plan_text(matched)
    # Event rows are windowed per (user, block), so a hot user is spread over many tasks;
    # only the small per-block summary is ordered per user.
    assert re.search(r"windowspecdefinition\(userid#\d+, _blk#\d+", text)


def test_table_patterns_run_without_python(spark, small_dir):
    text = plan_text(shop.order_then_pay(spark, small_dir)) + plan_text(shop.unpaid_orders(spark, small_dir))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|FlatMapCoGroupsInPandas|MapInPandas", text)
