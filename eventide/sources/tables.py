"""Stored tables, read with explicit schemas (no inference; only the needed columns are scanned)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from eventide.session import prepare

# Kafka source schema of the sensor-log topic.
NETLOG_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

SHOP_SCHEMA = StructType([
    StructField("arrival_no", LongType()),
    StructField("received_at", TimestampType()),
    StructField("payload", StringType()),
])

TEXT_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("doc_path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("value", StringType()),
])

USAGE_SCHEMA = StructType([
    StructField("period_id", LongType()),
    StructField("account", StringType()),
    StructField("start_at", TimestampType()),
    StructField("end_at", TimestampType()),
    StructField("zone", StringType()),
])

IP_BLOCKS_SCHEMA = StructType([
    StructField("network", StringType()),
    StructField("country_iso", StringType()),
    StructField("city", StringType()),
])

SCHEMAS = {
    "netlog_records": NETLOG_SCHEMA,
    "shop_events": SHOP_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "usage_periods": USAGE_SCHEMA,
    "ip_blocks": IP_BLOCKS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read a stored table ``<data_dir>/<name>.parquet`` with its declared schema.

    With ``spread``, a scan that yields fewer partitions than the cluster has task slots (a
    small table stored as one or two row groups) is spread evenly over all slots, so the
    CPU-heavy work that follows (JSON parsing, tokenizing) is not confined to a few tasks.
    Large tables already scan as many partitions and are left as they are.
    """
    prepare(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if spread:
        slots = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < slots:
            df = df.repartition(slots)
    return df
