"""Jobs that place log records' responder addresses in the address-block table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import geo as G
from eventide.operators.decode import OK
from eventide.plans.netlog import CONN, decoded
from eventide.session import materialize, new_run_dir
from eventide.sources.tables import read_table

BLOCK_COLUMNS = ["network", "version", "prefix_len", "first_ip", "last_ip", "country_iso", "city"]


def valid_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = G.load_blocks(read_table(spark, data_dir, "ip_blocks"))
    return valid


def load_ip_blocks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid blocks with first and last address; malformed rows go to a quarantine table."""
    valid, invalid = G.load_blocks(read_table(spark, data_dir, "ip_blocks"))
    out_dir = out_dir or new_run_dir(spark, "load_ip_blocks")
    invalid.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    valid.select(*BLOCK_COLUMNS, "prefix").write.mode("errorifexists").parquet(f"{out_dir}/blocks")
    return spark.read.parquet(f"{out_dir}/blocks").select(*BLOCK_COLUMNS)


def _responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with their responder address text. Written once: it feeds both the
    address lookup and the join back, and decoding is the expensive part."""
    return materialize(decoded(spark, data_dir, ["resp_h"], fields=["id.resp_h"]))


def ip_lookup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct record with its responder's country and city (NULL when unmatched);
    malformed block rows are set aside in a quarantine table."""
    valid, invalid = G.load_blocks(read_table(spark, data_dir, "ip_blocks"))
    out_dir = out_dir or new_run_dir(spark, "ip_lookup_job")
    invalid.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    records = _responders(spark, data_dir)
    places = G.lookup(records, "resp_h", valid)
    return (records.join(places, "resp_h", "left")
                   .select("partition", "offset", "resp_h", "country_iso", "city"))


def unmatched_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responder address texts that no valid block covers, with how many records carry each."""
    records = _responders(spark, data_dir).where(F.col("resp_h").isNotNull())
    counts = materialize(records.groupBy("resp_h").agg(F.count(F.lit(1)).alias("records")))
    places = G.lookup(counts, "resp_h", valid_blocks(spark, data_dir))
    return (counts.join(places, "resp_h").where(~F.col("matched"))
                  .select("resp_h", "is_address", "records"))


def traffic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections and bytes per responder country and event hour, from timed bro_conn records."""
    conn = materialize(decoded(spark, data_dir, ["status", "event_ts", "sys_log_type", "resp_h", "orig_bytes",
                                                 "resp_bytes"],
                               fields=["sys_log_type", "id.resp_h", "orig_bytes", "resp_bytes"],
                               where=(F.col("status") == OK) & (F.col("sys_log_type") == CONN)))
    places = G.lookup(conn, "resp_h", valid_blocks(spark, data_dir), attrs=("country_iso",))
    joined = conn.join(places.select("resp_h", "country_iso"), "resp_h", "left")
    return (joined.withColumn("hour_start", F.date_trunc("hour", "event_ts"))
                  .groupBy("hour_start", "country_iso")
                  .agg(F.count(F.lit(1)).alias("connections"),
                       F.coalesce(F.sum("orig_bytes"), F.lit(0)).cast("long").alias("orig_bytes"),
                       F.coalesce(F.sum("resp_bytes"), F.lit(0)).cast("long").alias("resp_bytes")))
