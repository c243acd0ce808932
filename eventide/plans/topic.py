"""Audit of the stored log topic: what its partitions miss, repeat, and hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import scans
from eventide.operators.decode import OK, decode_log_records
from eventide.plans.netlog import DECODED_RECORDS_SQL, decoded, records
from eventide.session import materialize, new_run_dir


# Offsets at the start of a partition in which a timed record is looked for first.
FIRST_OFFSETS = 1000


def _holding_timed(rows: DataFrame) -> set:
    """The partitions of the timed ones among ``rows``."""
    timed = decode_log_records(rows, fields=[], barrier=True).where(F.col("status") == OK)
    return {r["partition"] for r in timed.select("partition").distinct().collect()}


def timed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partitions that hold timed records (column ``partition``). A watermark that is given this
    list waits for the first record of each, however late it appears.

    One timed record settles a partition, so only its first offsets are decoded. All records are
    decoded for those partitions alone that have no timed one there."""
    raw = records(spark, data_dir)
    starts = raw.groupBy("partition").agg(F.min("offset").alias("start")).collect()

    def within(partitions, condition=F.lit(True)):
        listed = spark.createDataFrame(partitions, "_partition int, _start long")
        same = F.col("partition").eqNullSafe(F.col("_partition"))
        return raw.join(F.broadcast(listed), same & condition, "left_semi")

    # The plain limit on offsets lets the reader skip the files and row groups above it.
    last = max((r["start"] for r in starts if r["start"] is not None), default=0) + FIRST_OFFSETS
    early = within(starts, F.col("offset") < F.col("_start") + FIRST_OFFSETS).where(F.col("offset") < last)
    found = _holding_timed(early)
    unsettled = [r for r in starts if r["partition"] not in found]
    if unsettled:
        found |= _holding_timed(within(unsettled))
    return spark.createDataFrame([(p,) for p in found], "partition int")


def missing_ranges(offsets: DataFrame) -> DataFrame:
    """Gapless ranges ``first_missing`` to ``last_missing`` of the offsets that no row of a topic and
    partition has, between its smallest and its largest one. Offsets must be distinct."""
    blocked = materialize(scans.with_blocks(materialize(offsets), F.col("offset")))
    before = scans.prior_max(blocked, ["topic", "partition"], ["offset"], "offset", "_before")
    return before.where(F.col("offset") > F.col("_before") + 1).select(
        "topic", "partition", (F.col("_before") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"))


def topic_partition_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per topic and partition: distinct records and repeated deliveries, the range of offsets and how
    many of it are missing, timed records and the largest event time.

    Also writes two tables to ``out_dir``: ``missing``, the ranges of missing offsets, and
    ``timed_partitions``, the list that the log streams' watermark takes."""
    rows = decode_log_records(records(spark, data_dir), fields=[]).select("topic", "partition", "offset", "status", "event_ts")
    distinct = materialize(rows.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("copies"), F.max(F.when(F.col("status") == OK, F.col("event_ts"))).alias("event_ts")))
    found = materialize(distinct.groupBy("topic", "partition").agg(
        F.count("*").alias("records"), (F.sum("copies") - F.count("*")).alias("repeats"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"),
        F.count("event_ts").alias("timed_records"), F.max("event_ts").alias("last_event_ts")))
    out_dir = out_dir or new_run_dir(spark, "topic_partition_audit")
    missing_ranges(distinct.select("topic", "partition", "offset")).write.mode("errorifexists").parquet(f"{out_dir}/missing")
    found.where("timed_records > 0").select("topic", "partition").write.mode("errorifexists").parquet(f"{out_dir}/timed_partitions")
    return found


def event_lags(timed: DataFrame) -> DataFrame:
    """topic, partition and ``lag_ms`` of every timed record: how far its event time lies behind the
    largest one that arrived before it in its partition, 0 if it does not.

    ``timed`` has topic, partition, offset, timestamp (of arrival) and event_ts. The running maximum
    is taken in blocks of arrival time, so a busy partition is spread over many tasks."""
    blocked = materialize(scans.with_blocks(materialize(timed), F.unix_micros("timestamp")))
    known = scans.prior_max(blocked, ["topic", "partition"], ["timestamp", "offset"], F.unix_millis("event_ts"), "_latest")
    behind = F.coalesce(F.col("_latest") - F.unix_millis("event_ts"), F.lit(0))
    return known.select("topic", "partition", F.greatest(behind, F.lit(0)).alias("lag_ms"))


def watermark_delay_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition, the delay in milliseconds that 99% and 99.9% of its timed records keep
    within, and the longest one: how long a watermark has to wait so that few records are late.

    Records are counted by lag first, so what is sorted are the different lags, not the records."""
    timed = decoded(spark, data_dir, ["timestamp", "event_ts", "status"], fields=[], where=F.col("status") == OK)
    counts = event_lags(timed.drop("status")).groupBy("topic", "partition", "lag_ms").agg(F.count("*").alias("held"))
    one = Window.partitionBy("topic", "partition")
    within = counts.withColumn("_within", F.sum("held").over(one.orderBy("lag_ms"))).withColumn("_all", F.sum("held").over(one))
    covers = lambda thousandths: F.min(F.when(1000 * F.col("_within") >= thousandths * F.col("_all"), F.col("lag_ms")))
    return within.groupBy("topic", "partition").agg(
        F.sum("held").alias("records"), F.sum(F.when(F.col("lag_ms") > 0, F.col("held")).otherwise(0)).alias("disordered"),
        covers(990).alias("delay_99_ms"), covers(999).alias("delay_999_ms"), F.max("lag_ms").alias("max_lag_ms"))


WATERMARK_DELAY_ADVICE_SQL = f"""
with seen as (select topic, partition, epoch_ms(event_ts) as t, max(epoch_ms(event_ts)) over (
                  partition by topic, partition order by arrival_ts, "offset" rows between unbounded preceding and 1 preceding) as latest
              from ({DECODED_RECORDS_SQL}) where status = 'ok'),
lags as (select topic, partition, greatest(coalesce(latest - t, 0), 0) as lag from seen),
placed as (select *, row_number() over (partition by topic, partition order by lag) as place,
                  count(*) over (partition by topic, partition) as n from lags)
select topic, partition, count(*) as records, count(*) filter (where lag > 0) as disordered,
       min(lag) filter (where 100 * place >= 99 * n) as delay_99_ms,
       min(lag) filter (where 1000 * place >= 999 * n) as delay_999_ms, max(lag) as max_lag_ms
from placed group by topic, partition
"""

TOPIC_PARTITION_AUDIT_SQL = f"""
select topic, partition, count(*) as records,
       (select count(*) from netlog_records r where r.topic = d.topic and r.partition = d.partition) - count(*) as repeats,
       min("offset") as first_offset, max("offset") as last_offset, max("offset") - min("offset") + 1 - count(*) as missing,
       count(*) filter (where status = 'ok') as timed_records, max(event_ts) filter (where status = 'ok') as last_event_ts
from ({DECODED_RECORDS_SQL}) d group by topic, partition
"""
