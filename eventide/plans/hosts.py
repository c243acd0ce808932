"""Batch jobs on hosts and connections over the sensor-log records: which names appear, which
requests had a lookup before them, and where connections kept failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.asof import latest_before
from eventide.operators.decode import OK, decode_log_records
from eventide.operators.islands import unbroken_series
from eventide.plans.netlog import ARRIVAL_ORDER, CONN, DECODED_RECORDS_SQL, decoded, records

# The field that names the host, by log type.
HOST_FIELDS = {"bro_dns": "query", "bro_http": "host", "bro_ssl": "server_name"}
LOOKUP = "bro_dns"
FAILED_STATES = ["S0", "REJ"]   # no answer, rejected
LEAST_ATTEMPTS = 3


def named_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed DNS, web and TLS records, each once, with the ``host`` that they name."""
    host = F.coalesce(*[F.when(F.col("sys_log_type") == kind, F.col(field)) for kind, field in HOST_FIELDS.items()])
    rows = decoded(spark, data_dir, ["event_ts", "sys_log_type", "sensor", *HOST_FIELDS.values()],
                   fields=["sys_log_type", "sensor", *HOST_FIELDS.values()],
                   where=(F.col("status") == OK) & F.col("sys_log_type").isin(*HOST_FIELDS))
    return rows.withColumn("name", host).drop(*HOST_FIELDS.values()).withColumnRenamed("name", "host").where("host IS NOT NULL")


def web_request_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web and TLS request with the latest DNS lookup of its host on the same sensor up to then."""
    rows = named_hosts(spark, data_dir).where("sensor IS NOT NULL").withColumn("_host", F.lower("host"))
    is_lookup = F.col("sys_log_type") == LOOKUP
    requests = rows.where(~is_lookup).select("partition", "offset", "event_ts", "sensor", "host", "_host")
    found = latest_before(requests, rows.where(is_lookup), ["sensor", "_host"], "event_ts", "lookup_ts")
    return found.select("partition", "offset", "event_ts", "sensor", "host", "lookup_ts")


def host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host name with its first and last sighting, records by type, and number of sensors."""
    rows = named_hosts(spark, data_dir).where("host != ''").withColumn("host", F.lower("host"))
    kinds = {"dns_records": "bro_dns", "http_requests": "bro_http", "tls_sessions": "bro_ssl"}
    # Per sensor first: a name that all sensors see is put together from a row for each of them.
    by_sensor = rows.groupBy("host", "sensor").agg(
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"),
        *[F.count_if(F.col("sys_log_type") == kind).alias(name) for name, kind in kinds.items()])
    return by_sensor.groupBy("host").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        *[F.sum(name).alias(name) for name in kinds], F.count("sensor").alias("sensors"))


def failed_connection_runs(spark: SparkSession, data_dir: str, least: int = LEAST_ATTEMPTS) -> DataFrame:
    """Per sensor, ``least`` or more connection attempts in a row that failed, and when the next
    connection followed. Records with equal values are one, sent again."""
    rows = decode_log_records(records(spark, data_dir), fields=["sys_log_type", "sensor", "conn_state"], barrier=True)
    rows = rows.where((F.col("status") == OK) & (F.col("sys_log_type") == CONN)
                      & F.col("sensor").isNotNull() & F.col("conn_state").isNotNull())
    first = F.min(F.struct(*ARRIVAL_ORDER, "event_ts", "sensor", "conn_state"))
    attempts = rows.groupBy(F.sha2("value", 256)).agg(first.alias("record")).select("record.*")
    series = unbroken_series(attempts, ["sensor"], ["event_ts", *ARRIVAL_ORDER], F.col("conn_state").isin(*FAILED_STATES),
                             {"partition": "partition", "offset": "offset", "ts": "event_ts"}, "event_ts")
    return series.where(F.col("length") >= least).select(
        "sensor", F.col("first.partition").alias("start_partition"), F.col("first.offset").alias("start_offset"),
        F.col("first.ts").alias("start_ts"), F.col("last").alias("last_ts"), F.col("length").alias("attempts"),
        F.col("ended").alias("recovered_at"))


# Reference SQL (DuckDB, over a view ``netlog_records``) for what these jobs return.

NAMED_HOSTS_SQL = f"""
select *, case when json_type(value_text, '$.sensor') = 'VARCHAR' then json_extract_string(value_text, '$.sensor') end as origin
from (select partition, "offset", event_ts, sys_log_type, value_text,
             case when sys_log_type = 'bro_dns' and json_type(value_text, '$.query') = 'VARCHAR' then json_extract_string(value_text, '$.query')
                  when sys_log_type = 'bro_http' and json_type(value_text, '$.host') = 'VARCHAR' then json_extract_string(value_text, '$.host')
                  when sys_log_type = 'bro_ssl' and json_type(value_text, '$.server_name') = 'VARCHAR'
                  then json_extract_string(value_text, '$.server_name') end as host
      from ({DECODED_RECORDS_SQL}) where status = 'ok')
where host is not null
"""

WEB_REQUEST_LOOKUPS_SQL = f"""
with named as ({NAMED_HOSTS_SQL})
select r.partition, r."offset", r.event_ts, r.origin as sensor, r.host, max(l.event_ts) as lookup_ts
from named r left join named l on l.sys_log_type = 'bro_dns' and l.origin = r.origin and lower(l.host) = lower(r.host)
     and l.event_ts <= r.event_ts
where r.sys_log_type <> 'bro_dns' and r.origin is not null
group by all
"""

HOST_INVENTORY_SQL = f"""
select lower(host) as host, min(event_ts) as first_seen, max(event_ts) as last_seen,
       count(*) filter (where sys_log_type = 'bro_dns') as dns_records, count(*) filter (where sys_log_type = 'bro_http') as http_requests,
       count(*) filter (where sys_log_type = 'bro_ssl') as tls_sessions, count(distinct origin) as sensors
from ({NAMED_HOSTS_SQL}) where host <> '' group by lower(host)
"""

# Series by the difference of two row numbers.
FAILED_CONNECTION_RUNS_SQL = f"""
with conn as (
  select partition, "offset", arrival_ts, event_ts, value_text, json_extract_string(value_text, '$.sensor') as origin,
         json_extract_string(value_text, '$.conn_state') in ('S0', 'REJ') as failed
  from ({DECODED_RECORDS_SQL}) where status = 'ok' and sys_log_type = 'bro_conn'
    and json_type(value_text, '$.sensor') = 'VARCHAR' and json_type(value_text, '$.conn_state') = 'VARCHAR'
  qualify row_number() over (partition by value_text order by arrival_ts, partition, "offset") = 1
), numbered as (
  select *, lead(event_ts) over w as next_ts,
         row_number() over w - row_number() over (partition by origin, failed order by event_ts, arrival_ts, partition, "offset") as run
  from conn window w as (partition by origin order by event_ts, arrival_ts, partition, "offset")
)
select origin as sensor, arg_min(partition, (event_ts, arrival_ts, partition, "offset")) as start_partition,
       arg_min("offset", (event_ts, arrival_ts, partition, "offset")) as start_offset, min(event_ts) as start_ts,
       max(event_ts) as last_ts, count(*) as attempts, arg_max_null(next_ts, (event_ts, arrival_ts, partition, "offset")) as recovered_at
from numbered where failed group by origin, run having count(*) >= 3
"""
