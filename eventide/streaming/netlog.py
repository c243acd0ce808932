"""Streaming jobs over the sensor-log topic (live, or stored records replayed in order).

Every job first keeps each delivered record once: within a batch by ``(topic, partition,
offset)``, and across batches by the largest offset already delivered per topic partition
(offsets rise within a partition, so a repeat of an earlier record has an offset at or below
it). The only state this needs is one number per partition.

Watermark jobs carry, per topic partition, the largest event time seen so far; the watermark
of a record is the smallest of these minus 2,001 ms, advanced after every record. It waits for
every partition of a list: by default those that hold timed records in the stored table, or for
another source those given as ``partitions`` (else those seen so far). A record at or below the watermark after a batch (``W``) keeps its place
in event-time order, since later on-time records are all above ``W``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from eventide.operators import geo as G
from eventide.operators import patterns as P
from eventide.operators.decode import BAD_JSON, BAD_TIME, OK, decode_log_records
from eventide.operators.routing import route_where
from eventide.operators.watermarks import MILLIS, late_for_pattern, late_for_window, source_min_watermark
from eventide.operators.windows import with_window
from eventide.plans.topic import timed_partitions
from eventide.plans.netlog import CONN, GAP_SECONDS, LOG_DELAY_MS, PAIR_ORDER, PAIR_PAYLOAD, SENSOR_WINDOW_SECONDS
from eventide.session import materialize
from eventide.sources.tables import read_table
from eventide.sources.topic import as_text
from eventide.streaming.runner import BatchTables, job_folders, replay, run_batches

# Offsets delivered so far, as gapless ranges within stretches of OFFSET_STRETCH offsets.
OFFSET_STRETCH = 1_000_000
DELIVERED = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                        StructField("stretch", LongType()), StructField("low", LongType()),
                        StructField("high", LongType())])
MAXEV = StructType([StructField("partition", IntegerType()), StructField("max_us", LongType())])


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, data_dir, "netlog_records")

def _input(spark: SparkSession, data_dir: str, source: DataFrame | None) -> DataFrame:
    """The job's input stream: ``source`` when given (for example a live topic subscription
    in the same schema), else the stored table replayed in bounded batches."""
    return source if source is not None else topic_stream(spark, data_dir)



def _merged(ranges: DataFrame) -> DataFrame:
    """Offset ranges with those that touch made one (a stretch has a bounded number of them)."""
    earlier = Window.partitionBy("topic", "partition", "stretch").orderBy("low")
    begins = F.col("low") > F.max("high").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) + 1
    numbered = ranges.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("run", F.sum("begins").over(earlier))
    return numbered.groupBy("topic", "partition", "stretch", "run").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).select(*DELIVERED.fieldNames())


def _known(spark: SparkSession, data_dir: str, source: DataFrame | None, partitions: DataFrame | None) -> DataFrame:
    """The partitions that the watermark waits for, with no event time yet."""
    if partitions is None:
        partitions = timed_partitions(spark, data_dir) if source is None else spark.createDataFrame([], "partition int")
    return materialize(partitions.select("partition", F.lit(None).cast("long").alias("max_us")).distinct())


def _fresh(batch: DataFrame, tables: BatchTables, batch_id: int, columns) -> DataFrame:
    """Records of the batch delivered for the first time (``columns`` kept). The offsets of each
    partition may arrive in any order across batches; exact ranges of them are carried."""
    seen = tables.load("delivered", batch_id, DELIVERED)
    record = ["topic", "partition", "offset"]
    rows = batch.select(*dict.fromkeys([*record, *columns])).dropDuplicates(record)
    rows = rows.withColumn("stretch", F.floor(F.col("offset") / OFFSET_STRETCH))
    known = seen.select(*[F.col(c).alias(f"_{c}") for c in seen.columns])
    same = [F.col(c) == F.col(f"_{c}") for c in ("topic", "partition", "stretch")]
    rows = materialize(rows.join(known, [*same, F.col("offset").between(F.col("_low"), F.col("_high"))], "left_anti"))
    place = F.row_number().over(Window.partitionBy("topic", "partition", "stretch").orderBy("offset"))
    ranges = (rows.select(*record, "stretch", (F.col("offset") - place).alias("run"))
              .groupBy("topic", "partition", "stretch", "run").agg(F.min("offset").alias("low"), F.max("offset").alias("high")))
    tables.save("delivered", batch_id, _merged(seen.unionByName(ranges.drop("run"))))
    rows = rows.drop("stretch")
    return rows


def _tag(timed: DataFrame, tables: BatchTables, batch_id: int, known: DataFrame):
    """Every timed record with its watermark (not stored yet, so that callers store only what they
    keep), and the watermark after the batch (a Column)."""
    carried = tables.load("maxev", batch_id, MAXEV).unionByName(known).groupBy("partition").agg(F.max("max_us").alias("max_us"))
    tagged = source_min_watermark(timed, "partition", "timestamp", "offset", "event_ts", LOG_DELAY_MS, initial=carried)
    maxev = (carried.unionByName(timed.groupBy("partition").agg(F.max(F.unix_micros("event_ts")).alias("max_us")))
                    .groupBy("partition").agg(F.max("max_us").alias("max_us")))
    maxev = materialize(maxev)
    tables.save("maxev", batch_id, maxev)
    row = maxev.agg(F.min("max_us").alias("low"), F.count(F.lit(1)).alias("n"),
                    F.count("max_us").alias("known")).collect()[0]
    if row["n"] == 0 or row["known"] < row["n"]:
        sealed = F.lit(None).cast("timestamp")
    else:
        sealed = F.timestamp_micros(F.lit(int(row["low"] - LOG_DELAY_MS * MILLIS)))
    return tagged, sealed


def _output(tables: BatchTables, name: str, schema: StructType) -> DataFrame:
    return tables.output(name, schema).drop("batch_id")


# -- stateless jobs ---------------------------------------------------------------------------

TOPIC_TEXT = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                         StructField("offset", LongType()), StructField("key_text", StringType()),
                         StructField("value_text", StringType()), StructField("arrival_ts", TimestampType())])


def read_log_topic(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Read the topic as a stream with its source schema; each delivered record once, with
    key and value as UTF-8 text, in a checkpointed table."""
    run_dir, checkpoint, tables = job_folders(spark, "read_log_topic", run_dir)

    def handle(batch, batch_id):
        rows = _fresh(as_text(batch), tables, batch_id, ["key_text", "value_text", "timestamp"])
        tables.emit("records", batch_id, rows.select("topic", "partition", "offset", "key_text", "value_text",
                                                     F.col("timestamp").alias("arrival_ts")))
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    return _output(tables, "records", TOPIC_TEXT)


DECODED = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                      StructField("status", StringType()), StructField("event_ts", TimestampType()),
                      StructField("sys_log_type", StringType())])


def replay_log_history(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Replay stored records as a stream in bounded batches into a decoded table."""
    run_dir, checkpoint, tables = job_folders(spark, "replay_log_history", run_dir)

    def handle(batch, batch_id):
        dec = decode_log_records(batch, fields=["sys_log_type"])
        rows = _fresh(dec, tables, batch_id, ["status", "event_ts", "sys_log_type"])
        tables.emit("decoded", batch_id, rows.select(*DECODED.fieldNames()))
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    return _output(tables, "decoded", DECODED)


ROUTED = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                     StructField("value_text", StringType())])


def stream_route_conn_logs(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Continuously decode the topic and write bro_conn records, unchanged, to their own table."""
    run_dir, checkpoint, tables = job_folders(spark, "stream_route_conn_logs", run_dir)

    def handle(batch, batch_id):
        dec = decode_log_records(batch, fields=["sys_log_type"], keep_value_text=True)
        rows = _fresh(dec, tables, batch_id, ["sys_log_type", "value_text"])
        tables.emit("routed", batch_id, route_where(rows, F.col("sys_log_type"), CONN).select(*ROUTED.fieldNames()))
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    return _output(tables, "routed", ROUTED)


ENRICHED = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                       StructField("resp_h", StringType()), StructField("country_iso", StringType()),
                       StructField("city", StringType())])


def stream_enrich_logs(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Enrich the stream with the responder's country and city from the static block table."""
    run_dir, checkpoint, tables = job_folders(spark, "stream_enrich_logs", run_dir)
    blocks, _ = G.load_blocks(read_table(spark, data_dir, "ip_blocks"))

    def handle(batch, batch_id):
        dec = decode_log_records(batch, fields=["id.resp_h"])
        rows = _fresh(dec, tables, batch_id, ["resp_h"])
        places = G.lookup(rows, "resp_h", blocks)
        enriched = rows.join(places, "resp_h", "left").select(*ENRICHED.fieldNames())
        tables.emit("enriched", batch_id, enriched)
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    return _output(tables, "enriched", ENRICHED)


# -- late records -----------------------------------------------------------------------------------

def _timed_batch(batch, tables, batch_id, fields, extra=(), text=True):
    """Decoded records of the batch delivered for the first time, with their text if a job writes it."""
    dec = decode_log_records(batch, fields=fields, keep_value_text=text)
    rows = _fresh(dec, tables, batch_id, ["status", "event_ts", "timestamp", *(["value_text"] if text else []), *extra])
    return rows


def stream_tag_late_logs(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None, partitions: DataFrame | None = None) -> DataFrame:
    """Divert records late against the per-partition watermark, unchanged, to their own
    table; on-time records go on to an on-time table for matching."""
    run_dir, checkpoint, tables = job_folders(spark, "stream_tag_late_logs", run_dir)
    known = _known(spark, data_dir, source, partitions)

    def handle(batch, batch_id):
        rows = _timed_batch(batch, tables, batch_id, [])
        tagged, _ = _tag(rows.where(F.col("status") == OK), tables, batch_id, known)
        tagged = materialize(tagged)
        late = late_for_pattern(F.col("event_ts"), F.col("watermark"))
        tables.emit("late", batch_id, tagged.where(late).select(*ROUTED.fieldNames()))
        tables.emit("on_time", batch_id, tagged.where(~late).select(*ROUTED.fieldNames(), "event_ts"))
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    return _output(tables, "late", ROUTED)


# -- windows ----------------------------------------------------------------------------------------

SENSOR_OPEN = StructType([StructField("sensor", StringType()), StructField("window_start", TimestampType()),
                          StructField("window_end", TimestampType()), StructField("records", LongType())])


def _sensor_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.concat_ws(",", "sensor", F.col("records").cast("string")))


def stream_sensor_window_count(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None, partitions: DataFrame | None = None) -> DataFrame:
    """One final record count per sensor and closed 5-second window."""
    run_dir, checkpoint, tables = job_folders(spark, "stream_sensor_window_count", run_dir)
    known = _known(spark, data_dir, source, partitions)

    def handle(batch, batch_id):
        rows = _timed_batch(batch, tables, batch_id, [], extra=["key"], text=False)
        tagged, sealed = _tag(rows.where(F.col("status") == OK), tables, batch_id, known)
        kept = (with_window(tagged, "event_ts", SENSOR_WINDOW_SECONDS)
                .where(~late_for_window(F.col("window_end"), F.col("watermark")) & F.col("key").isNotNull())
                .withColumn("sensor", F.col("key").cast("string")))
        partial = kept.groupBy("sensor", "window_start", "window_end").agg(F.count(F.lit(1)).alias("records"))
        merged = materialize(tables.load("open", batch_id, SENSOR_OPEN).unionByName(partial)
                             .groupBy("sensor", "window_start", "window_end")
                             .agg(F.sum("records").cast("long").alias("records")))
        closed = late_for_window(F.col("window_end"), sealed)
        tables.emit("windows", batch_id, _sensor_rows(merged.where(closed)))
        tables.save("open", batch_id, merged.where(~closed))
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    last = tables.last_committed()
    if last is not None:
        tables.emit("windows", last + 1, _sensor_rows(tables.load("open", last + 1, SENSOR_OPEN)))
    schema = StructType([*SENSOR_OPEN.fields, StructField("label", StringType())])
    return _output(tables, "windows", schema)


# -- patterns -------------------------------------------------------------------------------------

POOL = StructType([StructField("type", StringType()), StructField("partition", IntegerType()),
                   StructField("offset", LongType()), StructField("timestamp", TimestampType()),
                   StructField("event_ts", TimestampType())])
PAIRS = StructType([StructField("type", StringType()), StructField("start_partition", IntegerType()),
                    StructField("start_offset", LongType()), StructField("start_ts", TimestampType()),
                    StructField("next_partition", IntegerType()), StructField("next_offset", LongType()),
                    StructField("next_ts", TimestampType())])
GAPS = StructType([StructField("type", StringType()), StructField("partition", IntegerType()),
                   StructField("offset", LongType()), StructField("event_ts", TimestampType()),
                   StructField("timeout_at", TimestampType())])
BAD = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                  StructField("status", StringType()), StructField("value_text", StringType())])


def _pairs(pool: DataFrame, keys) -> DataFrame:
    return materialize(P.next_pairs(pool, keys, PAIR_ORDER, PAIR_PAYLOAD))


def _split(paired: DataFrame, settled: Column) -> tuple[DataFrame, DataFrame]:
    """The rows that ``settled`` holds for, and all others."""
    settled = F.coalesce(settled, F.lit(False))
    return paired.where(settled), paired.where(~settled)


def _pair_rows(paired: DataFrame) -> DataFrame:
    return paired.select("type", F.col("partition").alias("start_partition"), F.col("offset").alias("start_offset"),
                         F.col("event_ts").alias("start_ts"), F.col("next.partition").alias("next_partition"),
                         F.col("next.offset").alias("next_offset"), F.col("next.ts").alias("next_ts"))


def _conn_job(spark, data_dir, job, run_dir, keyed: bool, step, flush, out_name, out_schema, side_outputs=False,
              source=None, partitions=None):
    """Shared runner of the bro_conn pattern jobs over the on-time stream."""
    known = _known(spark, data_dir, source, partitions)
    run_dir, checkpoint, tables = job_folders(spark, job, run_dir)

    def handle(batch, batch_id):
        rows = _timed_batch(batch, tables, batch_id, ["sys_log_type", "type"], extra=["sys_log_type", "type"],
                            text=side_outputs)
        if side_outputs:
            bad = rows.where(F.col("status").isin(BAD_JSON, BAD_TIME))
            tables.emit("bad", batch_id, bad.select(*BAD.fieldNames()))
        tagged, sealed = _tag(rows.where(F.col("status") == OK), tables, batch_id, known)
        conn = route_where(tagged, F.col("sys_log_type"), CONN)
        if keyed:
            conn = conn.where(F.col("type").isNotNull())
        if side_outputs:
            conn = materialize(conn)
        late = late_for_pattern(F.col("event_ts"), F.col("watermark"))
        if side_outputs:
            tables.emit("late", batch_id, conn.where(late).select(*ROUTED.fieldNames()))
        pool = materialize(tables.load("pool", batch_id, POOL)
                           .unionByName(conn.where(~late).select(*POOL.fieldNames())))
        results, carry = step(pool, sealed)
        tables.emit(out_name, batch_id, results)
        tables.save("pool", batch_id, carry.select(*POOL.fieldNames()))
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    last = tables.last_committed()
    if last is not None:
        tables.emit(out_name, last + 1, flush(tables.load("pool", last + 1, POOL)))
    return tables, _output(tables, out_name, out_schema)


def _pairs_step(keys):
    def step(pool, sealed):
        paired = _pairs(pool, keys)
        final, carry = _split(paired, F.col("next.ts") <= sealed)
        return _pair_rows(final), carry

    def flush(pool):
        return _pair_rows(_pairs(pool, keys).where(F.col("next").isNotNull()))
    return step, flush


def stream_log_pairs_by_type(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None, partitions: DataFrame | None = None) -> DataFrame:
    """Within each connection type, every on-time bro_conn record paired with the next one."""
    step, flush = _pairs_step(["type"])
    _, out = _conn_job(spark, data_dir, "stream_log_pairs_by_type", run_dir, True, step, flush, "pairs", PAIRS,
                       source=source, partitions=partitions)
    return out


def conn_log_pattern_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None, partitions: DataFrame | None = None) -> DataFrame:
    """The log pattern job: flag bad records (raw text kept), divert late bro_conn records
    unchanged, and pair every on-time bro_conn record with the next one in event time."""
    step, flush = _pairs_step([])
    _, out = _conn_job(spark, data_dir, "conn_log_pattern_job", run_dir, False, step, flush, "pairs", PAIRS,
                       side_outputs=True, source=source, partitions=partitions)
    return out.drop("type")


def stream_conn_log_gaps(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None, partitions: DataFrame | None = None) -> DataFrame:
    """bro_conn records not followed within 60 s by another on-time record of their type,
    reported once the watermark passes (or when the input ends)."""
    limit = F.expr(f"INTERVAL {GAP_SECONDS} SECONDS")

    def gaps(paired):
        expired = F.col("next").isNull() | (F.col("next.ts") >= F.col("event_ts") + limit)
        return paired.where(expired).select("type", "partition", "offset", "event_ts",
                                            (F.col("event_ts") + limit).alias("timeout_at"))

    def step(pool, sealed):
        paired = _pairs(pool, ["type"])
        resolved, carry = _split(paired, (F.col("next.ts") <= sealed) | (F.col("event_ts") + limit <= sealed))
        return gaps(resolved), carry

    def flush(pool):
        return gaps(_pairs(pool, ["type"]))

    _, out = _conn_job(spark, data_dir, "stream_conn_log_gaps", run_dir, True, step, flush, "gaps", GAPS,
                       source=source, partitions=partitions)
    return out
