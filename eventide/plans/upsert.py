"""Merging successive loads of topic records into one decoded table keyed by record id.

Each load is decoded, de-duplicated, and anti-joined against the keys already in the
target; only new keys are appended. Existing rows are never changed, so loads may overlap
or repeat in any split and re-running a load leaves the target as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from eventide.operators.decode import decode_log_records
from eventide.sources.topic import RECORD_KEY
from eventide.session import is_missing_path

DECODED_COLUMNS = ["topic", "partition", "offset", "status", "event_ts", "sys_log_type"]


def decode_load(load: DataFrame) -> DataFrame:
    """A load of raw topic records decoded to the target's columns, one row per record."""
    dec = decode_log_records(load, fields=["sys_log_type"])
    return dec.select(*DECODED_COLUMNS).dropDuplicates(RECORD_KEY)


def merge_new_rows(spark: SparkSession, rows: DataFrame, target: str, key=RECORD_KEY) -> None:
    """Append the rows whose key is not yet in the Parquet table at ``target`` (created on
    first use). The target's file list is fixed when the merge is planned, so the rows being
    appended are never compared with themselves."""
    try:
        existing = spark.read.parquet(target).select(*key)
        new = rows.join(existing, list(key), "left_anti")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        new = rows
    new.write.mode("append").parquet(target)


def upsert_decoded(spark: SparkSession, load: DataFrame, target: str) -> None:
    """Decode one load and merge it into the decoded table at ``target``."""
    merge_new_rows(spark, decode_load(load), target)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*DECODED_COLUMNS)
