"""Streaming jobs over shop events, replayed from storage or read live.

The watermark of a row is the largest event time among earlier rows minus 10 seconds; it
advances after every row. Each micro-batch computes it with the blocked running maximum,
starting from the largest event time carried from the previous batch. A row with
``event_ts`` above the watermark after a batch (``W``) can still be reordered by later rows;
one at or below ``W`` cannot, because every later on-time row has a larger event time. The
pattern jobs therefore emit a result once everything it depends on is at or below ``W`` and
carry the rest to the next batch; when the bounded input ends the rest is flushed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from eventide.operators import patterns as P
from eventide.operators import scans
from eventide.operators.decode import OK, decode_shop_events
from eventide.operators.watermarks import MILLIS, late_for_pattern, late_for_window, sequence_watermark
from eventide.operators.windows import amount_stats, with_window
from eventide.plans.shop import (COUNT_WINDOW_SECONDS, EVENT_ORDER, EVENT_PAYLOAD, MEAN_WINDOW_SECONDS,
                                 ORDER, PAY, PAY_LIMIT_SECONDS, SHOP_DELAY_MS)
from eventide.session import materialize
from eventide.streaming.runner import BatchTables, job_folders, replay, run_batches, run_to_parquet

MAX_SCHEMA = StructType([StructField("max_us", LongType())])
USER_ROWS = StructType([StructField("arrival_no", LongType()), StructField("userid", StringType()),
                        StructField("behave", StringType()), StructField("event_ts", TimestampType())])
MATCH_SCHEMA = StructType([StructField("userid", StringType()), StructField("order_arrival_no", LongType()),
                           StructField("order_ts", TimestampType()), StructField("pay_arrival_no", LongType()),
                           StructField("pay_ts", TimestampType())])
UNPAID_SCHEMA = StructType([StructField("userid", StringType()), StructField("order_arrival_no", LongType()),
                            StructField("order_ts", TimestampType()), StructField("timeout_at", TimestampType())])


def shop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, data_dir, "shop_events")

def _input(spark: SparkSession, data_dir: str, source: DataFrame | None) -> DataFrame:
    """The job's input stream: ``source`` when given (for example a live topic subscription
    in the same schema), else the stored table replayed in bounded batches."""
    return source if source is not None else shop_stream(spark, data_dir)



# -- carried watermark ---------------------------------------------------------------------

def _carried_max(tables: BatchTables, batch_id: int) -> int | None:
    rows = tables.load("max", batch_id, MAX_SCHEMA).collect()
    return rows[0]["max_us"] if rows else None


def _tag(batch: DataFrame, tables: BatchTables, batch_id: int):
    """Decode a batch and add each row's watermark; returns (rows, new carried max in us). The raw
    payload, which can be long, is left out but for its hash."""
    carried = _carried_max(tables, batch_id)
    decoded = decode_shop_events(batch).withColumn("payload_hash", F.sha2("payload", 256)).drop("payload", "received_at")
    rows = sequence_watermark(decoded, ["arrival_no"], "event_ts", SHOP_DELAY_MS,
                              initial_max_us=carried)
    rows = materialize(rows)
    batch_max = rows.agg(F.max(F.unix_micros("event_ts")).alias("m")).collect()[0]["m"]
    new_max = max([v for v in (carried, batch_max) if v is not None], default=None)
    return rows, new_max


def _with_payload(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Fetch the raw payload of some rows of the batch."""
    return materialize(rows).join(batch.select("arrival_no", "payload"), "arrival_no")


def _save_max(tables: BatchTables, batch_id: int, new_max: int | None) -> None:
    tables.save("max", batch_id, tables.spark.createDataFrame([(new_max,)], MAX_SCHEMA))


def _unsealed(sealed):
    """Rows whose place in event-time order later rows can still change."""
    return F.coalesce(F.col("event_ts") > sealed, F.lit(True))


def _sealed_before(new_max: int | None):
    """Watermark after the batch, as a Column literal (NULL before any timed row)."""
    if new_max is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(new_max - SHOP_DELAY_MS * MILLIS)))


# -- replay and late rows ------------------------------------------------------------------

REPLAY_COLUMNS = ["arrival_no", "status", "userid", "behave", "event_ts", "pay"]


def replay_shop_history(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Replay stored shop events as a stream in bounded batches into a decoded table."""
    run_dir, checkpoint, _ = job_folders(spark, "replay_shop_history", run_dir)
    decoded = decode_shop_events(_input(spark, data_dir, source)).select(*REPLAY_COLUMNS)
    run_to_parquet(decoded, f"{run_dir}/decoded", checkpoint)
    return spark.read.parquet(f"{run_dir}/decoded")


def stream_late_shop_rows(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Divert rows late against the 10-second watermark, unchanged, to their own table."""
    run_dir, checkpoint, tables = job_folders(spark, "stream_late_shop_rows", run_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, new_max = _tag(batch, tables, batch_id)
        late = rows.where((F.col("status") == OK) & late_for_pattern(F.col("event_ts"), F.col("watermark")))
        tables.emit("late", batch_id, _with_payload(late.select("arrival_no"), batch))
        _save_max(tables, batch_id, new_max)
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    return tables.output("late", StructType([StructField("arrival_no", LongType()),
                                             StructField("payload", StringType())])).drop("batch_id")


SEEN = StructType([StructField("payload_hash", StringType()), StructField("event_ts", TimestampType())])
UNIQUE = StructType([StructField("arrival_no", LongType()), StructField("event_ts", TimestampType()),
                     StructField("payload", StringType())])


def stream_unique_shop_events(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Pass each on-time event on once, though producers send it again: of equal payloads, the first
    to arrive. Rows without a valid time go to the ``quarantine`` table.

    Copies have the same event time. So once the watermark has passed an event its copies are late,
    and the hashes that must be kept are those of the last few seconds of event time."""
    run_dir, checkpoint, tables = job_folders(spark, "stream_unique_shop_events", run_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, new_max = _tag(batch, tables, batch_id)
        tables.emit("quarantine", batch_id, _with_payload(rows.where(F.col("status") != OK).select("arrival_no", "status"), batch))
        on_time = rows.where((F.col("status") == OK) & ~late_for_pattern(F.col("event_ts"), F.col("watermark")))
        first = on_time.groupBy("payload_hash").agg(F.min(F.struct("arrival_no", "event_ts")).alias("event")).select("payload_hash", "event.*")
        seen = tables.load("seen", batch_id, SEEN)
        fresh = materialize(first.join(seen, "payload_hash", "left_anti"))
        tables.emit("unique", batch_id, _with_payload(fresh.select("arrival_no", "event_ts"), batch))
        tables.save("seen", batch_id, seen.unionByName(fresh.select(*SEEN.fieldNames())).where(_unsealed(_sealed_before(new_max))))
        _save_max(tables, batch_id, new_max)
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    return tables.output("unique", UNIQUE).drop("batch_id")


# -- windows emitted once --------------------------------------------------------------------

def _window_job(spark, data_dir, job, size_seconds, keys, value_col, run_dir, source=None):
    """Tumbling windows under the per-row watermark, each emitted once after it closes."""
    run_dir, checkpoint, tables = job_folders(spark, job, run_dir)
    key_fields = [StructField(k, StringType()) for k in keys]
    open_schema = StructType([*key_fields, StructField("window_start", TimestampType()),
                              StructField("window_end", TimestampType()),
                              StructField("s", LongType()), StructField("c", LongType())])

    def finish(windows: DataFrame) -> DataFrame:
        if value_col:
            return windows.select(*keys, "window_start", "window_end", F.col("s").alias("pay_sum"),
                                  F.col("c").alias("pay_count"), (F.col("s") / F.col("c")).alias("pay_mean"))
        return windows.select(*keys, "window_start", "window_end", F.col("c").alias("events"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, new_max = _tag(batch, tables, batch_id)
        rows = with_window(rows.where(F.col("status") == OK), "event_ts", size_seconds)
        kept = rows.where(~late_for_window(F.col("window_end"), F.col("watermark")))
        for k in keys:
            kept = kept.where(F.col(k).isNotNull())
        if value_col:
            kept = kept.where(F.col(value_col).isNotNull())
            partial = kept.groupBy(*keys, "window_start", "window_end").agg(
                F.sum(value_col).cast("long").alias("s"), F.count(F.lit(1)).alias("c"))
        else:
            partial = kept.groupBy(*keys, "window_start", "window_end").agg(
                F.lit(0).cast("long").alias("s"), F.count(F.lit(1)).alias("c"))
        merged = (tables.load("open", batch_id, open_schema).unionByName(partial)
                  .groupBy(*keys, "window_start", "window_end")
                  .agg(F.sum("s").cast("long").alias("s"), F.sum("c").cast("long").alias("c")))
        merged = materialize(merged)
        closed = late_for_window(F.col("window_end"), _sealed_before(new_max))
        tables.emit("windows", batch_id, finish(merged.where(closed)))
        tables.save("open", batch_id, merged.where(~closed))
        _save_max(tables, batch_id, new_max)
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    last = tables.last_committed()
    if last is not None:
        tables.emit("windows", last + 1, finish(tables.load("open", last + 1, open_schema)))
    out = finish(spark.createDataFrame([], open_schema)).schema
    return tables.output("windows", out).drop("batch_id")


def stream_user_window_mean(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Final sum, count and mean of amounts per user and closed 2-second window."""
    return _window_job(spark, data_dir, "stream_user_window_mean", MEAN_WINDOW_SECONDS, ["userid"], "pay", run_dir,
                       source)


def stream_shop_window_count(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Final event count per closed 1-second window."""
    return _window_job(spark, data_dir, "stream_shop_window_count", COUNT_WINDOW_SECONDS, [], None, run_dir, source)


# -- per-event running means -------------------------------------------------------------------

RUNNING_SCHEMA = StructType([StructField("arrival_no", LongType()), StructField("userid", StringType()),
                             StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
                             StructField("pay_sum", LongType()), StructField("pay_count", LongType()),
                             StructField("pay_mean", DoubleType())])


def order_running_mean_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """After every kept event, the running sum, count and mean of amounts of its user and
    2-second window; rows late for their window are dropped."""
    run_dir, checkpoint, tables = job_folders(spark, "order_running_mean_job", run_dir)
    totals_schema = StructType([StructField("userid", StringType()), StructField("window_start", TimestampType()),
                                StructField("window_end", TimestampType()),
                                StructField("s0", LongType()), StructField("c0", LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, new_max = _tag(batch, tables, batch_id)
        rows = with_window(rows.where(F.col("status") == OK), "event_ts", MEAN_WINDOW_SECONDS)
        kept = rows.where(~late_for_window(F.col("window_end"), F.col("watermark"))
                          & F.col("userid").isNotNull() & F.col("pay").isNotNull())
        w = (Window.partitionBy("userid", "window_start").orderBy("arrival_no")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        running = (kept.withColumn("s1", F.sum("pay").over(w)).withColumn("c1", F.count("pay").over(w))
                       .join(tables.load("totals", batch_id, totals_schema), ["userid", "window_start", "window_end"], "left")
                       .withColumn("pay_sum", (F.coalesce("s0", F.lit(0)) + F.col("s1")).cast("long"))
                       .withColumn("pay_count", (F.coalesce("c0", F.lit(0)) + F.col("c1")).cast("long"))
                       .withColumn("pay_mean", (F.col("pay_sum") / F.col("pay_count")).cast("double")))
        running = materialize(running.select(*RUNNING_SCHEMA.fieldNames()))
        tables.emit("running", batch_id, running)
        totals = (running.groupBy("userid", "window_start", "window_end")
                         .agg(F.max("pay_count").alias("c0"), F.max_by("pay_sum", "pay_count").alias("s0")))
        carried = tables.load("totals", batch_id, totals_schema)
        merged = (carried.join(totals.select("userid", "window_start"), ["userid", "window_start"], "left_anti")
                         .unionByName(totals.select(*totals_schema.fieldNames())))
        still_open = ~late_for_window(F.col("window_end"), _sealed_before(new_max))
        tables.save("totals", batch_id, merged.where(still_open))
        _save_max(tables, batch_id, new_max)
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    return tables.output("running", RUNNING_SCHEMA).drop("batch_id")


# -- pairs and patterns ----------------------------------------------------------------------------

PAIR_ROWS = StructType([StructField("arrival_no", LongType()), StructField("event_ts", TimestampType())])
PAIR_SCHEMA = StructType([StructField("pair_no", LongType()), StructField("start_arrival_no", LongType()),
                          StructField("start_ts", TimestampType()), StructField("next_arrival_no", LongType()),
                          StructField("next_ts", TimestampType())])
COUNT_SCHEMA = StructType([StructField("pairs", LongType())])


def _number_pairs(rows: DataFrame, offset: int) -> DataFrame:
    """Rows numbered in (event_ts, arrival_no) order; rows 2k-1, 2k form pair offset + k."""
    blocked = materialize(scans.with_blocks(materialize(rows), F.unix_micros("event_ts")))
    numbered = scans.row_number(blocked, [], EVENT_ORDER, "_rn")
    ev = F.struct(F.col("_rn"), F.col("arrival_no"), F.col("event_ts"))
    pairs = (numbered.withColumn("pair_no", (F.floor((F.col("_rn") + 1) / 2) + offset).cast("long"))
                     .groupBy("pair_no").agg(F.min(ev).alias("a"), F.max(ev).alias("b"), F.count(F.lit(1)).alias("n")))
    return pairs.where(F.col("n") == 2).select(
        "pair_no", F.col("a.arrival_no").alias("start_arrival_no"), F.col("a.event_ts").alias("start_ts"),
        F.col("b.arrival_no").alias("next_arrival_no"), F.col("b.event_ts").alias("next_ts"))


def order_pairs_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Non-overlapping consecutive pairs of on-time events in event-time order."""
    run_dir, checkpoint, tables = job_folders(spark, "order_pairs_job", run_dir)

    def pairs_so_far(batch_id):
        rows = tables.load("count", batch_id, COUNT_SCHEMA).collect()
        return rows[0]["pairs"] if rows else 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, new_max = _tag(batch, tables, batch_id)
        on_time = rows.where((F.col("status") == OK) & ~late_for_pattern(F.col("event_ts"), F.col("watermark")))
        pool = materialize(tables.load("pool", batch_id, PAIR_ROWS).unionByName(on_time.select("arrival_no", "event_ts")))
        sealed_mark = _sealed_before(new_max)
        sealed = pool.where(F.col("event_ts") <= sealed_mark)
        n_sealed = sealed.count()
        done = pairs_so_far(batch_id)
        # Written even when empty, to replace what an earlier end-of-input flush left here.
        pairs = materialize(_number_pairs(sealed, done).where(F.lit(n_sealed >= 2)))
        tables.emit("pairs", batch_id, pairs)
        if n_sealed >= 2:
            used = pairs.select(F.col("start_arrival_no").alias("arrival_no")).unionByName(
                pairs.select(F.col("next_arrival_no").alias("arrival_no")))
            rest = pool.join(used, "arrival_no", "left_anti")
        else:
            rest = pool
        tables.save("pool", batch_id, rest)
        tables.save("count", batch_id, spark.createDataFrame([(done + n_sealed // 2,)], COUNT_SCHEMA))
        _save_max(tables, batch_id, new_max)
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    last = tables.last_committed()
    if last is not None:
        rest = tables.load("pool", last + 1, PAIR_ROWS)
        tables.emit("pairs", last + 1, _number_pairs(rest, pairs_so_far(last + 1)))
    return tables.output("pairs", PAIR_SCHEMA).drop("batch_id")


def _is(value: str):
    return F.coalesce(F.col("behave") == F.lit(value), F.lit(False))


def _pattern_job(spark, data_dir, job, run_dir, step, flush, out_schema, source=None):
    """Shared runner of the per-user pattern jobs: ``step(pool, sealed_mark)`` returns
    (results, rows to carry); ``flush(pool)`` returns the results at the end of input."""
    run_dir, checkpoint, tables = job_folders(spark, job, run_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, new_max = _tag(batch, tables, batch_id)
        on_time = rows.where((F.col("status") == OK) & F.col("userid").isNotNull()
                             & ~late_for_pattern(F.col("event_ts"), F.col("watermark")))
        pool = materialize(tables.load("pool", batch_id, USER_ROWS)
                           .unionByName(on_time.select(*USER_ROWS.fieldNames())))
        results, carry = step(pool, _sealed_before(new_max))
        tables.emit("results", batch_id, results)
        tables.save("pool", batch_id, carry.select(*USER_ROWS.fieldNames()))
        _save_max(tables, batch_id, new_max)
        tables.commit(batch_id)

    run_batches(_input(spark, data_dir, source), handle, checkpoint)
    last = tables.last_committed()
    if last is not None:
        tables.emit("results", last + 1, flush(tables.load("pool", last + 1, USER_ROWS)))
    return tables.output("results", out_schema).drop("batch_id")


def _with_next_pay(pool: DataFrame) -> DataFrame:
    return materialize(P.followed_by(pool, ["userid"], EVENT_ORDER, _is(ORDER), _is(PAY), EVENT_PAYLOAD))


def _matches(orders: DataFrame) -> DataFrame:
    return orders.select("userid", F.col("arrival_no").alias("order_arrival_no"), F.col("event_ts").alias("order_ts"),
                         F.col("next.arrival_no").alias("pay_arrival_no"), F.col("next.ts").alias("pay_ts"))


def stream_order_then_pay(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Each on-time order paired with the user's first later on-time pay, emitted once the
    watermark passes the pay."""
    def step(pool, sealed):
        orders = _with_next_pay(pool)
        final = orders.where(F.col("next").isNotNull() & (F.col("next.ts") <= sealed))
        done = final.select("arrival_no")
        carry = pool.join(done, "arrival_no", "left_anti").where(_unsealed(sealed) | _is(ORDER))
        return _matches(final), carry

    def flush(pool):
        return _matches(_with_next_pay(pool).where(F.col("next").isNotNull()))

    return _pattern_job(spark, data_dir, "stream_order_then_pay", run_dir, step, flush, MATCH_SCHEMA, source)


def stream_unpaid_orders(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Each on-time order with no pay strictly within 10 minutes, reported once the watermark
    passes its deadline (or at the end of input)."""
    limit = F.expr(f"INTERVAL {PAY_LIMIT_SECONDS} SECONDS")

    def unpaid(orders):
        paid = F.col("next").isNotNull() & (F.col("next.ts") < F.col("event_ts") + limit)
        return orders.where(~paid).select("userid", F.col("arrival_no").alias("order_arrival_no"),
                                          F.col("event_ts").alias("order_ts"),
                                          (F.col("event_ts") + limit).alias("timeout_at"))

    def step(pool, sealed):
        orders = _with_next_pay(pool)
        resolved = orders.where((F.col("next").isNotNull() & (F.col("next.ts") <= sealed))
                                | (F.col("event_ts") + limit <= sealed))
        done = resolved.select("arrival_no")
        carry = pool.join(done, "arrival_no", "left_anti").where(_unsealed(sealed) | _is(ORDER))
        return unpaid(resolved), carry

    def flush(pool):
        return unpaid(_with_next_pay(pool))

    return _pattern_job(spark, data_dir, "stream_unpaid_orders", run_dir, step, flush, UNPAID_SCHEMA, source)


def stream_order_then_pay_disjoint(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Non-overlapping order-then-pay matches per user on the on-time stream."""
    def matches(pool):
        m = P.followed_by_disjoint(pool, ["userid"], EVENT_ORDER, _is(ORDER), _is(PAY), EVENT_PAYLOAD, exclusive=True)
        return materialize(m.select("userid", F.col("start.arrival_no").alias("order_arrival_no"),
                                    F.col("start.ts").alias("order_ts"), F.col("next.arrival_no").alias("pay_arrival_no"),
                                    F.col("next.ts").alias("pay_ts")))

    def step(pool, sealed):
        relevant = pool.where(_is(ORDER) | _is(PAY))
        m = matches(relevant)
        final = m.where(F.col("pay_ts") <= sealed)
        # Everything up to a user's last final pay is settled: the scan restarts there, closed.
        settled = final.groupBy("userid").agg(F.max(F.struct(F.col("pay_ts"), F.col("pay_arrival_no"))).alias("_last"))
        carry = (relevant.join(settled, "userid", "left")
                         .where(F.col("_last").isNull()
                                | (F.struct(F.col("event_ts"), F.col("arrival_no")) > F.col("_last")))
                         .drop("_last"))
        return final, carry

    return _pattern_job(spark, data_dir, "stream_order_then_pay_disjoint", run_dir, step, matches, MATCH_SCHEMA, source)


# -- early results ------------------------------------------------------------------------------

EARLY = StructType([StructField("userid", StringType()), StructField("window_start", TimestampType()),
                    StructField("window_end", TimestampType()), StructField("pay_sum", LongType()),
                    StructField("pay_count", LongType()), StructField("pay_mean", DoubleType()),
                    StructField("batch_id", LongType())])


def stream_window_mean_updates(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Updated per-user 2-second window means after every micro-batch, while windows are still
    open: Spark's own watermarked window aggregation in update mode (10-second delay), with
    each batch's changed windows written under its batch id."""
    run_dir, checkpoint, tables = job_folders(spark, "stream_window_mean_updates", run_dir)
    rows = decode_shop_events(_input(spark, data_dir, source))
    rows = rows.where((F.col("status") == OK) & F.col("userid").isNotNull() & F.col("pay").isNotNull())
    windows = (rows.withWatermark("event_ts", f"{SHOP_DELAY_MS // 1000} seconds")
                   .groupBy("userid", F.window("event_ts", f"{MEAN_WINDOW_SECONDS} seconds"))
                   .agg(*amount_stats("pay")))

    def handle(batch, batch_id):
        tables.emit("updates", batch_id, batch.select("userid", F.col("window.start").alias("window_start"),
                                                      F.col("window.end").alias("window_end"),
                                                      "pay_sum", "pay_count", "pay_mean"))

    run_batches(windows, handle, checkpoint, output_mode="update")
    return tables.output("updates", EARLY)
