"""Jobs compared with their reference SQL, run by DuckDB over the same stored tables."""

import datetime as dt
import os

import duckdb
import pytest

from eventide.plans import hosts, netlog, sales, shop, text, topic, usage
from eventide.streaming import shop as shop_stream
from eventide.streaming import text as text_stream

CASES = [
    (text.word_count_file_job, text.WORD_COUNT_SQL),
    (text.verbatim_word_count_job, text.VERBATIM_COUNT_SQL),
    (text_stream.stream_verbatim_word_count, text.VERBATIM_COUNT_SQL),
    (text.token_sql_job, text.VERBATIM_TOKENS_SQL),
    (text_stream.token_total, text.TOKEN_TOTAL_SQL),
    (text.distinct_lines, text.DISTINCT_LINES_SQL),
    (text.word_count_by_doc, text.WORD_COUNT_BY_DOC_SQL),
    (usage.slice_periods_seconds, usage.SLICE_SECONDS_SQL),
    (usage.slice_periods_minutes, usage.SLICE_MINUTES_SQL),
    (usage.slice_periods_hours, usage.SLICE_HOURS_SQL),
    (usage.day_bounds, usage.DAY_BOUNDS_SQL),
    (shop.decode_shop_events_job, shop.DECODE_SHOP_EVENTS_SQL),
    (shop.shop_window_count, shop.SHOP_WINDOW_COUNT_SQL),
    (shop.user_window_mean, shop.USER_WINDOW_MEAN_SQL),
    (shop.order_then_pay, shop.ORDER_THEN_PAY_SQL),
    (shop.unpaid_orders, shop.UNPAID_ORDERS_SQL),
    (netlog.route_conn_logs, netlog.ROUTE_CONN_LOGS_SQL),
    (netlog.log_time_buckets, netlog.LOG_TIME_BUCKETS_SQL),
    (netlog.log_volume_per_bucket, netlog.LOG_VOLUME_PER_BUCKET_SQL),
    (netlog.sensor_window_count, netlog.SENSOR_WINDOW_COUNT_SQL),
    (netlog.conn_pairs_history, netlog.CONN_PAIRS_HISTORY_SQL),
    (netlog.log_pairs_by_type, netlog.LOG_PAIRS_BY_TYPE_SQL),
    (netlog.conn_log_gaps, netlog.CONN_LOG_GAPS_SQL),
    (netlog.tag_late_logs, netlog.TAG_LATE_LOGS_SQL),
    (netlog.sensor_hourly_health, netlog.SENSOR_HOURLY_HEALTH_SQL),
    (shop.late_shop_rows, shop.LATE_SHOP_ROWS_SQL),
    (shop.late_window_rows, shop.LATE_WINDOW_ROWS_SQL),
    (shop_stream.order_running_mean_job, shop.ORDER_RUNNING_MEAN_SQL),
    (shop_stream.stream_unique_shop_events, shop.STREAM_UNIQUE_SHOP_EVENTS_SQL),
    (shop_stream.stream_order_then_pay, shop.STREAM_ORDER_THEN_PAY_SQL),
    (shop.order_then_pay_adjacent, shop.ORDER_THEN_PAY_ADJACENT_SQL),
    (shop.order_pay_delay_by_user, shop.ORDER_PAY_DELAY_BY_USER_SQL),
    (shop.daily_order_conversion, shop.DAILY_ORDER_CONVERSION_SQL),
    (netlog.decode_log_records_job, netlog.DECODE_LOG_RECORDS_SQL),
    (netlog.quarantine_bad_logs, netlog.QUARANTINE_BAD_LOGS_SQL),
    (netlog.split_logs_by_type, netlog.SPLIT_LOGS_BY_TYPE_SQL),
    (text.line_tokens, text.LINE_TOKENS_SQL),
    (shop.user_running_mean_history, shop.USER_RUNNING_MEAN_HISTORY_SQL),
    (shop.order_then_pay_disjoint, shop.ORDER_THEN_PAY_DISJOINT_SQL),
    (netlog.silent_sensors, netlog.SILENT_SENSORS_SQL),
    (shop.order_funnel_by_hour, shop.ORDER_FUNNEL_BY_HOUR_SQL),
    (usage.usage_overlap_by_account, usage.USAGE_OVERLAP_BY_ACCOUNT_SQL),
    (usage.continuous_usage, usage.CONTINUOUS_USAGE_SQL),
    (text.document_keywords, text.DOCUMENT_KEYWORDS_SQL),
    (text.word_collocations, text.WORD_COLLOCATIONS_SQL),
    (topic.topic_partition_audit, topic.TOPIC_PARTITION_AUDIT_SQL),
    (topic.watermark_delay_advice, topic.WATERMARK_DELAY_ADVICE_SQL),
    (sales.user_visits, sales.USER_VISITS_SQL),
    (sales.daily_net_sales, sales.DAILY_NET_SALES_SQL),
    (sales.late_window_corrections, sales.LATE_WINDOW_CORRECTIONS_SQL),
    (sales.buyer_retention, sales.BUYER_RETENTION_SQL),
    (hosts.web_request_lookups, hosts.WEB_REQUEST_LOOKUPS_SQL),
    (hosts.host_inventory, hosts.HOST_INVENTORY_SQL),
    (hosts.failed_connection_runs, hosts.FAILED_CONNECTION_RUNS_SQL),
]


def normal(value):
    if isinstance(value, float):
        return float(f"{value:.7g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in ("text_lines", "usage_periods", "shop_events", "netlog_records"):
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return sorted((tuple(normal(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, small_dir, job, sql):
    got = sorted((tuple(normal(v) for v in row) for row in job(spark, small_dir).collect()), key=repr)
    assert got == duck_rows(small_dir, sql)
