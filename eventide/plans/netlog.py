"""Batch jobs over the sensor-log topic records (``netlog_records``).

Every job decodes first and projects the few columns it needs; only then does it drop the
exact copies of a record (same topic, partition and offset), so the de-duplication shuffle
moves narrow rows rather than multi-kilobyte values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import floor_to_span, utc_label
from eventide.operators import patterns as P
from eventide.operators.decode import BAD_JSON, BAD_TIME, NULL_VALUE, OK, decode_log_records
from eventide.operators.routing import write_by_route
from eventide.operators.scans import block_bounds
from eventide.operators.watermarks import late_for_pattern, source_min_watermark
from eventide.operators.windows import with_window
from eventide.session import materialize, new_run_dir
from eventide.sources.tables import read_table
from eventide.sources.topic import as_text, distinct_records

CONN = "bro_conn"
LOG_DELAY_MS = 2001          # 2 s of tolerated disorder, watermark one millisecond behind
BUCKET_SECONDS = 360
SENSOR_WINDOW_SECONDS = 5
GAP_SECONDS = 60
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "netlog_records")


def decoded(spark: SparkSession, data_dir: str, columns, fields=None, value_text=False,
            where=None) -> DataFrame:
    """Decoded records, one per (topic, partition, offset), with ``columns`` kept.

    Copies of a record are identical, so a row filter (``where``) commutes with dropping
    them; it is applied first, so only the kept rows are shuffled. Decoding then sits behind
    a generator, so the filter does not make Spark parse the JSON a second time."""
    dec = decode_log_records(records(spark, data_dir), fields=fields, keep_value_text=value_text,
                             barrier=where is not None)
    if where is not None:
        dec = dec.where(where)
    return distinct_records(dec.select(*dict.fromkeys(["topic", "partition", "offset", *columns])))


def arrival_bounds(spark: SparkSession, data_dir: str):
    """Block bounds of the arrival order, from the arrival-time column alone."""
    raw = records(spark, data_dir)
    return block_bounds(raw, F.unix_micros("timestamp"))


def read_log_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered record once, with key and value as UTF-8 text."""
    raw = as_text(records(spark, data_dir))
    return distinct_records(raw.select("topic", "partition", "offset", "key_text", "value_text",
                                       F.col("timestamp").alias("arrival_ts")))


def decode_log_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns, event time and status of every distinct record."""
    cols = ["status", "event_ts", "sys_log_type", "type", "sensor", "orig_h", "resp_h",
            "resp_p", "orig_bytes", "resp_bytes"]
    return decoded(spark, data_dir, cols).select("partition", "offset", *cols)


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: null_value, bad_json or bad_time (first that applies), else NULL."""
    reason = (F.when(F.col("value").isNull(), NULL_VALUE)
               .when(F.col("status") == BAD_JSON, BAD_JSON)
               .when(F.col("status") == BAD_TIME, BAD_TIME))
    return df.withColumn("reason", reason)


QUARANTINE_COLUMNS = ["partition", "offset", "arrival_ts", "reason", "raw_value"]


def quarantine_bad_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the distinct records into a clean table (usable records, unchanged) and a
    quarantine table (unusable ones with reason and raw text), written in one pass as the
    two folders ``outcome=clean`` and ``outcome=quarantine``; returns the quarantine table."""
    dec = decode_log_records(records(spark, data_dir), fields=[])
    dec = distinct_records(quarantine_reason(dec).drop("status", "event_ts"))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    out_dir = out_dir or new_run_dir(spark, "quarantine_bad_logs") + "/records"
    dec.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    bad = spark.read.parquet(f"{out_dir}/outcome=quarantine")
    return bad.select("partition", "offset", F.col("timestamp").alias("arrival_ts"), "reason",
                      F.col("value").cast("string").alias("raw_value"))


def clean_records(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The usable records written by :func:`quarantine_bad_logs`, in the source schema."""
    return spark.read.parquet(f"{quarantine_dir}/outcome=clean").drop("reason")


def route_conn_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose ``sys_log_type`` is exactly ``bro_conn``, passed on unchanged."""
    dec = decoded(spark, data_dir, ["sys_log_type", "value_text"], fields=["sys_log_type"], value_text=True,
                  where=F.col("sys_log_type") == CONN)
    return dec.select("partition", "offset", "value_text")


def split_logs_by_type(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record into a folder per ``sys_log_type`` (and one for unrouted records);
    returns the written rows."""
    dec = decoded(spark, data_dir, ["sys_log_type", "value_text"], fields=["sys_log_type"], value_text=True)
    rows = dec.select("partition", "offset", F.col("sys_log_type").alias("route"), "value_text")
    out_dir = out_dir or new_run_dir(spark, "split_logs_by_type") + "/routes"
    write_by_route(rows, "route", out_dir)
    return spark.read.parquet(out_dir).select("partition", "offset", "route", "value_text")


def timed_with_watermark(spark: SparkSession, data_dir: str, columns=(), fields=None,
                         value_text: bool = False) -> DataFrame:
    """Timed records with the minimum-over-partitions watermark each one met."""
    dec = decoded(spark, data_dir, ["status", "event_ts", "timestamp", *columns],
                  fields=fields if fields is not None else [], value_text=value_text,
                  where=F.col("status") == OK)
    timed = dec.drop("status")
    return source_min_watermark(timed, "partition", "timestamp", "offset", "event_ts", LOG_DELAY_MS,
                                bounds=arrival_bounds(spark, data_dir))


def tag_late_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every timed record on time or late; late records go unchanged to their own table.

    The tagging runs on narrow columns only. The raw text of the (few) late records is then
    fetched by joining their keys back to the records, so the log text is never rewritten
    for the on-time majority (Spark can prune the record side with a runtime filter built
    from the late keys)."""
    tagged = (timed_with_watermark(spark, data_dir)
              .withColumn("is_late", late_for_pattern(F.col("event_ts"), F.col("watermark")))
              .select("partition", "offset", "event_ts", "watermark", "is_late"))
    out_dir = out_dir or new_run_dir(spark, "tag_late_logs")
    tagged.write.mode("errorifexists").parquet(f"{out_dir}/tagged")
    result = spark.read.parquet(f"{out_dir}/tagged")
    late_keys = result.where("is_late").select("partition", "offset")
    texts = as_text(records(spark, data_dir)).select("topic", "partition", "offset", "value_text")
    late = distinct_records(texts.join(late_keys, ["partition", "offset"], "left_semi"))
    late.select("partition", "offset", "value_text").write.mode("errorifexists").parquet(f"{out_dir}/late")
    return result


def late_rate_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and event hour: timed records, late ones and their share."""
    tagged = timed_with_watermark(spark, data_dir)
    late = late_for_pattern(F.col("event_ts"), F.col("watermark"))
    return (tagged.withColumn("hour_start", F.date_trunc("hour", "event_ts"))
                  .groupBy("partition", "hour_start")
                  .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(late, 1)).alias("late"))
                  .withColumn("late_share", F.col("late") / F.col("records")))


def sensor_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and arrival hour: records, unusable records and late records."""
    # Narrow decoded rows feed both the watermark and the counts: decode once.
    dec = materialize(decoded(spark, data_dir, ["status", "event_ts", "timestamp", "key"], fields=[]))
    timed = dec.where(F.col("status") == OK).drop("status")
    tagged = source_min_watermark(timed, "partition", "timestamp", "offset", "event_ts", LOG_DELAY_MS,
                                  bounds=arrival_bounds(spark, data_dir))
    late = (tagged.where(late_for_pattern(F.col("event_ts"), F.col("watermark")))
                  .select("partition", "offset", F.lit(True).alias("_late")))
    rows = dec.join(late, ["partition", "offset"], "left")
    return (rows.withColumn("sensor", F.col("key").cast("string"))
                .withColumn("hour_start", F.date_trunc("hour", "timestamp"))
                .groupBy("sensor", "hour_start")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count(F.when(F.col("status") != OK, 1)).alias("bad"),
                     F.count(F.when(F.col("_late"), 1)).alias("late")))


def log_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed record with its 360-second bucket and the bucket's UTC label."""
    dec = decoded(spark, data_dir, ["status", "event_ts"], fields=[], where=F.col("status") == OK)
    return (dec.withColumn("bucket_start", floor_to_span(F.col("event_ts"), BUCKET_SECONDS))
               .select("partition", "offset", "event_ts", "bucket_start",
                       utc_label(F.col("bucket_start")).alias("bucket_label")))


def log_volume_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per 360-second bucket and log type."""
    dec = decoded(spark, data_dir, ["status", "event_ts", "sys_log_type"], fields=["sys_log_type"],
                  where=F.col("status") == OK)
    return (dec.withColumn("bucket_start", floor_to_span(F.col("event_ts"), BUCKET_SECONDS))
               .groupBy("bucket_start", "sys_log_type").agg(F.count(F.lit(1)).alias("records"))
               .select("bucket_start", utc_label(F.col("bucket_start")).alias("bucket_label"),
                       "sys_log_type", "records"))


def sensor_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per sensor key and 5-second event-time window, labelled ``sensor,count``."""
    dec = decoded(spark, data_dir, ["status", "event_ts", "key"], fields=[],
                  where=(F.col("status") == OK) & F.col("key").isNotNull())
    counts = (with_window(dec.withColumn("sensor", F.col("key").cast("string")), "event_ts", SENSOR_WINDOW_SECONDS)
              .groupBy("sensor", "window_start", "window_end").agg(F.count(F.lit(1)).alias("records")))
    return counts.withColumn("label", F.concat_ws(",", "sensor", F.col("records").cast("string")))


def _timed_conn(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir, ["status", "event_ts", "timestamp", "sys_log_type", "type"],
                   fields=["sys_log_type", "type"], where=(F.col("status") == OK) & (F.col("sys_log_type") == CONN))


PAIR_ORDER = ["event_ts", "timestamp", "partition", "offset"]
PAIR_PAYLOAD = {"partition": "partition", "offset": "offset", "ts": "event_ts"}


def _pair_columns(df: DataFrame, keys=()) -> DataFrame:
    return df.select(*keys,
                     F.col("partition").alias("start_partition"), F.col("offset").alias("start_offset"),
                     F.col("event_ts").alias("start_ts"),
                     F.col("next.partition").alias("next_partition"),
                     F.col("next.offset").alias("next_offset"), F.col("next.ts").alias("next_ts"))


def conn_pairs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed bro_conn record paired with the next one in event time (no late drops)."""
    conn = _timed_conn(spark, data_dir)
    pairs = P.next_pairs(conn, [], PAIR_ORDER, PAIR_PAYLOAD).where(F.col("next").isNotNull())
    return _pair_columns(pairs)


def log_pairs_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each connection type, every bro_conn record paired with the next one."""
    conn = _timed_conn(spark, data_dir).where(F.col("type").isNotNull())
    pairs = P.next_pairs(conn, ["type"], PAIR_ORDER, PAIR_PAYLOAD).where(F.col("next").isNotNull())
    return _pair_columns(pairs, ["type"])


def conn_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """bro_conn records not followed by another of their type within 60 seconds."""
    conn = _timed_conn(spark, data_dir).where(F.col("type").isNotNull())
    pairs = P.next_pairs(conn, ["type"], PAIR_ORDER, PAIR_PAYLOAD)
    gaps = P.timeouts(pairs, "event_ts", F.col("next.ts"), GAP_SECONDS)
    return gaps.select("type", "partition", "offset", "event_ts", "timeout_at")


# Reference SQL (DuckDB, over a view ``netlog_records``) for what the log jobs return.

# One row per record id with strict decoding: a JSON object value, string fields taken
# exactly, and a timestamp of exactly yyyy-MM-ddTHH:mm:ss.SSSZ that is a real date.
DECODED_RECORDS_SQL = r"""
with records as (
  select topic, partition, "offset", any_value(timestamp) as arrival_ts, any_value(key) as key,
         any_value(try(decode(value))) as vt
  from netlog_records group by topic, partition, "offset"
), parsed as (
  select *, case when vt is not null and json_valid(vt) then json_type(vt) = 'OBJECT' else false end as is_obj
  from records
), typed as (
  select *,
    case when is_obj and json_type(vt, '$.timestamp') = 'VARCHAR'
              and regexp_full_match(json_extract_string(vt, '$.timestamp'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
         then try_strptime(json_extract_string(vt, '$.timestamp'), '%Y-%m-%dT%H:%M:%S.%gZ') end as event_ts,
    case when is_obj and json_type(vt, '$.sys_log_type') = 'VARCHAR'
         then json_extract_string(vt, '$.sys_log_type') end as sys_log_type,
    case when is_obj and json_type(vt, '$.type') = 'VARCHAR' then json_extract_string(vt, '$.type') end as type
  from parsed
)
select topic, partition, "offset", arrival_ts, try(decode(key)) as sensor, vt as value_text, sys_log_type, type,
       case when not is_obj then 'bad_json' when event_ts is null then 'bad_time' else 'ok' end as status,
       event_ts
from typed
"""

ROUTE_CONN_LOGS_SQL = f"""
select partition, "offset", value_text from ({DECODED_RECORDS_SQL}) where sys_log_type = 'bro_conn'
"""

LOG_TIME_BUCKETS_SQL = f"""
select partition, "offset", event_ts,
       make_timestamp((epoch_us(event_ts) // 360000000) * 360000000) as bucket_start,
       strftime(make_timestamp((epoch_us(event_ts) // 360000000) * 360000000), '%Y-%m-%d %H:%M:%S') as bucket_label
from ({DECODED_RECORDS_SQL}) where status = 'ok'
"""

LOG_VOLUME_PER_BUCKET_SQL = f"""
select bucket_start, bucket_label, sys_log_type, count(*) as records
from (select *, make_timestamp((epoch_us(event_ts) // 360000000) * 360000000) as bucket_start,
             strftime(make_timestamp((epoch_us(event_ts) // 360000000) * 360000000), '%Y-%m-%d %H:%M:%S') as bucket_label
      from ({DECODED_RECORDS_SQL}) where status = 'ok')
group by bucket_start, bucket_label, sys_log_type
"""

SENSOR_WINDOW_COUNT_SQL = f"""
select sensor, make_timestamp(w * 5000000) as window_start, make_timestamp((w + 1) * 5000000) as window_end,
       count(*) as records, sensor || ',' || cast(count(*) as varchar) as label
from (select sensor, epoch_us(event_ts) // 5000000 as w from ({DECODED_RECORDS_SQL})
      where status = 'ok' and sensor is not null)
group by sensor, w
"""

# Each timed bro_conn record with the next one in (event time, arrival, partition, offset).
CONN_PAIRS_HISTORY_SQL = f"""
select * from (
  select partition as start_partition, "offset" as start_offset, event_ts as start_ts,
         lead(partition) over w as next_partition, lead("offset") over w as next_offset, lead(event_ts) over w as next_ts
  from ({DECODED_RECORDS_SQL}) where status = 'ok' and sys_log_type = 'bro_conn'
  window w as (order by event_ts, arrival_ts, partition, "offset"))
where next_offset is not null
"""

LOG_PAIRS_BY_TYPE_SQL = f"""
select * from (
  select type, partition as start_partition, "offset" as start_offset, event_ts as start_ts,
         lead(partition) over w as next_partition, lead("offset") over w as next_offset, lead(event_ts) over w as next_ts
  from ({DECODED_RECORDS_SQL}) where status = 'ok' and sys_log_type = 'bro_conn' and type is not null
  window w as (partition by type order by event_ts, arrival_ts, partition, "offset"))
where next_offset is not null
"""

CONN_LOG_GAPS_SQL = f"""
select type, partition, "offset", event_ts, event_ts + interval 60 second as timeout_at from (
  select type, partition, "offset", event_ts, lead(event_ts) over w as next_ts
  from ({DECODED_RECORDS_SQL}) where status = 'ok' and sys_log_type = 'bro_conn' and type is not null
  window w as (partition by type order by event_ts, arrival_ts, partition, "offset"))
where next_ts is null or next_ts >= event_ts + interval 60 second
"""

# Timed records with the minimum-over-partitions watermark: for each partition holding timed
# records, its largest event time among timed records arriving earlier (an as-of lookup into
# that partition's running maximum), the smallest of these minus 2,001 ms; NULL while any
# partition has none earlier.
LOG_WATERMARK_SQL = f"""
with timed as (
  select partition, "offset", arrival_ts, sensor, event_ts, value_text,
         row_number() over (order by arrival_ts, partition, "offset") as pos
  from ({DECODED_RECORDS_SQL}) where status = 'ok'
), running as (
  select partition as src, pos,
         max(epoch_us(event_ts)) over (partition by partition order by pos rows unbounded preceding) as m
  from timed
), per_source as (
  select t.*, unnest((select list(distinct partition) from timed)) as src from timed t
), seen as (
  select p.partition, p."offset", p.src, r.m
  from per_source p asof left join running r on p.src = r.src and p.pos > r.pos
), wm as (
  select partition, "offset", case when count(m) = count(*) then min(m) - 2001000 end as wm_us
  from seen group by partition, "offset"
)
select t.*, make_timestamp(wm.wm_us) as watermark,
       wm.wm_us is not null and epoch_us(t.event_ts) <= wm.wm_us as is_late
from timed t join wm using (partition, "offset")
"""

TAG_LATE_LOGS_SQL = f'select partition, "offset", event_ts, watermark, is_late from ({LOG_WATERMARK_SQL})'

STREAM_TAG_LATE_LOGS_SQL = f'select partition, "offset", value_text from ({LOG_WATERMARK_SQL}) where is_late'

LATE_RATE_BY_PARTITION_SQL = f"""
select partition, date_trunc('hour', event_ts) as hour_start, count(*) as records,
       count(*) filter (where is_late) as late,
       (count(*) filter (where is_late)) / count(*) as late_share
from ({LOG_WATERMARK_SQL}) group by partition, date_trunc('hour', event_ts)
"""

SENSOR_HOURLY_HEALTH_SQL = f"""
select d.sensor, date_trunc('hour', d.arrival_ts) as hour_start, count(*) as records,
       count(*) filter (where d.status <> 'ok') as bad, count(*) filter (where w.is_late) as late
from ({DECODED_RECORDS_SQL}) d left join ({LOG_WATERMARK_SQL}) w using (partition, "offset")
group by d.sensor, date_trunc('hour', d.arrival_ts)
"""

# Typed fields of every distinct record.
DECODE_LOG_RECORDS_SQL = f"""
with d as ({DECODED_RECORDS_SQL})
select partition, "offset", status, case when status = 'ok' then event_ts end as event_ts, sys_log_type, type,
  case when status <> 'bad_json' and json_type(value_text, '$.sensor') = 'VARCHAR' then json_extract_string(value_text, '$.sensor') end as sensor,
  case when status <> 'bad_json' and json_type(value_text, '$."id.orig_h"') = 'VARCHAR' then json_extract_string(value_text, '$."id.orig_h"') end as orig_h,
  case when status <> 'bad_json' and json_type(value_text, '$."id.resp_h"') = 'VARCHAR' then json_extract_string(value_text, '$."id.resp_h"') end as resp_h,
  case when status <> 'bad_json' and json_type(value_text, '$."id.resp_p"') in ('BIGINT', 'UBIGINT') then try_cast(json_extract_string(value_text, '$."id.resp_p"') as bigint) end as resp_p,
  case when status <> 'bad_json' and json_type(value_text, '$.orig_bytes') in ('BIGINT', 'UBIGINT') then try_cast(json_extract_string(value_text, '$.orig_bytes') as bigint) end as orig_bytes,
  case when status <> 'bad_json' and json_type(value_text, '$.resp_bytes') in ('BIGINT', 'UBIGINT') then try_cast(json_extract_string(value_text, '$.resp_bytes') as bigint) end as resp_bytes
from d
"""

REPLAY_LOG_HISTORY_SQL = f"""
select partition, "offset", status, case when status = 'ok' then event_ts end as event_ts, sys_log_type
from ({DECODED_RECORDS_SQL})
"""

UPSERT_DECODED_LOGS_SQL = f"""
select topic, partition, "offset", status, case when status = 'ok' then event_ts end as event_ts, sys_log_type
from ({DECODED_RECORDS_SQL})
"""

QUARANTINE_BAD_LOGS_SQL = f"""
select partition, "offset", arrival_ts,
       case when value_text is null then 'null_value' else status end as reason, value_text as raw_value
from ({DECODED_RECORDS_SQL}) where status <> 'ok'
"""

SPLIT_LOGS_BY_TYPE_SQL = f'select partition, "offset", sys_log_type as route, value_text from ({DECODED_RECORDS_SQL})'

READ_LOG_TOPIC_SQL = f"""
select topic, partition, "offset", sensor as key_text, value_text, arrival_ts from ({DECODED_RECORDS_SQL})
"""

# The log pattern over on-time records: bro_conn records not late for the watermark.
_ON_TIME_CONN = f"""
select w.*, d.sys_log_type, d.type from ({LOG_WATERMARK_SQL}) w join ({DECODED_RECORDS_SQL}) d using (partition, "offset")
where not w.is_late and d.sys_log_type = 'bro_conn'
"""

CONN_LOG_PATTERN_JOB_SQL = f"""
select * from (
  select partition as start_partition, "offset" as start_offset, event_ts as start_ts,
         lead(partition) over w as next_partition, lead("offset") over w as next_offset, lead(event_ts) over w as next_ts
  from ({_ON_TIME_CONN}) window w as (order by event_ts, arrival_ts, partition, "offset"))
where next_offset is not null
"""

STREAM_LOG_PAIRS_BY_TYPE_SQL = f"""
select * from (
  select type, partition as start_partition, "offset" as start_offset, event_ts as start_ts,
         lead(partition) over w as next_partition, lead("offset") over w as next_offset, lead(event_ts) over w as next_ts
  from ({_ON_TIME_CONN}) where type is not null
  window w as (partition by type order by event_ts, arrival_ts, partition, "offset"))
where next_offset is not null
"""

STREAM_CONN_LOG_GAPS_SQL = f"""
select type, partition, "offset", event_ts, event_ts + interval 60 second as timeout_at from (
  select type, partition, "offset", event_ts, lead(event_ts) over w as next_ts
  from ({_ON_TIME_CONN}) where type is not null
  window w as (partition by type order by event_ts, arrival_ts, partition, "offset"))
where next_ts is null or next_ts >= event_ts + interval 60 second
"""

# Windows kept under the watermark: a record is dropped when its 5-second window's last
# millisecond is at or behind the watermark it met, or its key is null.
STREAM_SENSOR_WINDOW_COUNT_SQL = f"""
select sensor, make_timestamp(w * 5000000) as window_start, make_timestamp((w + 1) * 5000000) as window_end,
       count(*) as records, sensor || ',' || cast(count(*) as varchar) as label
from (select sensor, epoch_us(event_ts) // 5000000 as w, watermark from ({LOG_WATERMARK_SQL}))
where sensor is not null
  and (watermark is null or make_timestamp((w + 1) * 5000000) - interval 1 millisecond > watermark)
group by sensor, w
"""


SILENCE_SECONDS = 300


def silent_sensors(spark: SparkSession, data_dir: str, limit_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Per sensor (record key), arrival-time gaps longer than ``limit_seconds`` between
    consecutive records: when a sensor went quiet and when it was heard again. Records are
    ordered by (arrival time, partition, offset); a hot sensor is scanned in blocks."""
    dec = decoded(spark, data_dir, ["timestamp", "key"], fields=[]).where(F.col("key").isNotNull())
    rows = dec.withColumn("sensor", F.col("key").cast("string"))
    nxt = P.next_pairs(rows, ["sensor"], ARRIVAL_ORDER, {"ts": "timestamp"}).where(F.col("next").isNotNull())
    gap = (F.unix_micros(F.col("next.ts")) - F.unix_micros(F.col("timestamp"))) / 1_000_000
    return (nxt.withColumn("gap_seconds", gap.cast("double"))
               .where(F.col("gap_seconds") > limit_seconds)
               .select("sensor", F.col("timestamp").alias("quiet_from"), F.col("next.ts").alias("heard_again"),
                       "gap_seconds"))


SILENT_SENSORS_SQL = f"""
select sensor, arrival_ts as quiet_from, next_ts as heard_again, gap_seconds from (
  select sensor, arrival_ts, lead(arrival_ts) over w as next_ts,
         (epoch_us(lead(arrival_ts) over w) - epoch_us(arrival_ts)) / 1000000.0 as gap_seconds
  from ({DECODED_RECORDS_SQL}) where sensor is not null
  window w as (partition by sensor order by arrival_ts, partition, "offset"))
where gap_seconds > {SILENCE_SECONDS}
"""
