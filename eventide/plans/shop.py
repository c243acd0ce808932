"""Batch jobs over shop events (``shop_events``): decoding, windows, running means, late
rows and the order-then-pay patterns.

Event time is ``orderid`` (epoch milliseconds). Pattern jobs order each user's events by
``(event_ts, arrival_no)``; ``arrival_no`` is unique, so the order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import date_at_offset, day_end_ms, day_start_ms
from eventide.operators import patterns as P
from eventide.operators.decode import OK, decode_shop_events
from eventide.operators.watermarks import late_for_pattern, late_for_window, sequence_watermark
from eventide.operators.windows import amount_stats, running_stats, tumbling, with_window
from eventide.session import materialize, new_run_dir
from eventide.sources.tables import read_table

SHOP_DELAY_MS = 10_000     # 10 s of tolerated disorder
MEAN_WINDOW_SECONDS = 2
COUNT_WINDOW_SECONDS = 1
PAY_LIMIT_SECONDS = 600    # an order must be paid strictly within 10 minutes
CHINA_OFFSET_HOURS = 8
ORDER, PAY = "order", "pay"
EVENT_ORDER = ["event_ts", "arrival_no"]
EVENT_PAYLOAD = {"arrival_no": "arrival_no", "ts": "event_ts"}


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_shop_events(read_table(spark, data_dir, "shop_events"))


def narrow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events without the raw payload, which can be long."""
    return events(spark, data_dir).drop("received_at", "payload")


def timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return narrow_events(spark, data_dir).where(F.col("status") == OK)


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed events that carry a user: the input of the per-user patterns."""
    return timed(spark, data_dir).where(F.col("userid").isNotNull())


def with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the 10-second watermark it met in arrival order (largest earlier
    event time minus 10 s; rows without a time do not move it)."""
    return sequence_watermark(narrow_events(spark, data_dir), ["arrival_no"], "event_ts", SHOP_DELAY_MS)


def decode_shop_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir).select("arrival_no", "received_at", "status", "userid", "behave",
                                          "event_ts", "pay")


def _amounts(df: DataFrame) -> DataFrame:
    return df.where((F.col("status") == OK) & F.col("userid").isNotNull() & F.col("pay").isNotNull())


def user_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of amounts per user and 2-second window over all stored events."""
    return tumbling(_amounts(events(spark, data_dir)), "event_ts", MEAN_WINDOW_SECONDS, ["userid"],
                    amount_stats("pay"))


def user_running_mean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event running mean per user and 2-second window in arrival order, no late drops."""
    rows = with_window(_amounts(events(spark, data_dir)), "event_ts", MEAN_WINDOW_SECONDS)
    return running_stats(rows, ["userid"], "arrival_no", "pay").select(
        "arrival_no", "userid", "window_start", "window_end", "pay_sum", "pay_count", "pay_mean")


def order_running_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running-mean job's output over the stored events: one row per kept event, rows
    late for their 2-second window (10-second watermark) dropped."""
    rows = with_window(with_watermark(spark, data_dir), "event_ts", MEAN_WINDOW_SECONDS)
    kept = _amounts(rows).where(~late_for_window(F.col("window_end"), F.col("watermark")))
    return running_stats(kept, ["userid"], "arrival_no", "pay").select(
        "arrival_no", "userid", "window_start", "window_end", "pay_sum", "pay_count", "pay_mean")


def shop_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 1-second window over all users."""
    return tumbling(timed(spark, data_dir), "event_ts", COUNT_WINDOW_SECONDS, [],
                    [F.count(F.lit(1)).alias("events")])


def late_shop_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events the order patterns drop as late (event time at or behind the watermark); written
    unchanged to their own table."""
    rows = with_watermark(spark, data_dir).where(F.col("status") == OK)
    late = rows.where(late_for_pattern(F.col("event_ts"), F.col("watermark")))
    payloads = read_table(spark, data_dir, "shop_events").select("arrival_no", "payload")
    late = payloads.join(materialize(late.select("arrival_no", "event_ts", "watermark")), "arrival_no")
    out_dir = out_dir or new_run_dir(spark, "late_shop_rows") + "/late"
    late.select("arrival_no", "payload", "event_ts", "watermark").write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def late_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events a 2-second window with a 10-second watermark would drop as late."""
    rows = with_window(with_watermark(spark, data_dir).where(F.col("status") == OK), "event_ts",
                       MEAN_WINDOW_SECONDS)
    return (rows.where(late_for_window(F.col("window_end"), F.col("watermark")))
                .select("arrival_no", "event_ts", "window_start", "watermark"))


def order_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping consecutive pairs of on-time events in event-time order."""
    rows = with_watermark(spark, data_dir).where(F.col("status") == OK)
    on_time = rows.where(~late_for_pattern(F.col("event_ts"), F.col("watermark")))
    pairs = P.consecutive_pairs(on_time, EVENT_ORDER, EVENT_PAYLOAD)
    return pairs.select("pair_no", F.col("start.arrival_no").alias("start_arrival_no"),
                        F.col("start.ts").alias("start_ts"), F.col("next.arrival_no").alias("next_arrival_no"),
                        F.col("next.ts").alias("next_ts"))


def _is(value: str):
    return F.coalesce(F.col("behave") == F.lit(value), F.lit(False))


def _match_columns(df: DataFrame, start: str | None = None) -> DataFrame:
    if start:
        order_cols = [F.col(f"{start}.arrival_no").alias("order_arrival_no"), F.col(f"{start}.ts").alias("order_ts")]
    else:
        order_cols = [F.col("arrival_no").alias("order_arrival_no"), F.col("event_ts").alias("order_ts")]
    return df.select("userid", *order_cols, F.col("next.arrival_no").alias("pay_arrival_no"),
                     F.col("next.ts").alias("pay_ts"))


def orders_with_next_pay(df: DataFrame) -> DataFrame:
    """Order events with ``next``: the user's first later pay (NULL when none)."""
    return P.followed_by(df, ["userid"], EVENT_ORDER, _is(ORDER), _is(PAY), EVENT_PAYLOAD)


def order_then_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order paired with the user's first later pay; several orders may share a pay."""
    matched = orders_with_next_pay(user_events(spark, data_dir)).where(F.col("next").isNotNull())
    return _match_columns(matched)


def order_then_pay_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-then-pay matches without overlap: each pay closes the user's open order."""
    matches = P.followed_by_disjoint(user_events(spark, data_dir), ["userid"], EVENT_ORDER,
                                     _is(ORDER), _is(PAY), EVENT_PAYLOAD, exclusive=True)
    return _match_columns(matches, start="start")


def order_then_pay_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose very next event of the same user is a pay."""
    matched = P.adjacent(user_events(spark, data_dir), ["userid"], EVENT_ORDER, _is(ORDER), _is(PAY),
                         EVENT_PAYLOAD)
    return _match_columns(matched)


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders not followed by a pay strictly within 10 minutes, stamped when they expired."""
    orders = orders_with_next_pay(user_events(spark, data_dir))
    expired = P.timeouts(orders, "event_ts", F.col("next.ts"), PAY_LIMIT_SECONDS)
    return expired.select("userid", F.col("arrival_no").alias("order_arrival_no"),
                          F.col("event_ts").alias("order_ts"), "timeout_at")


def order_pay_delay_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: orders matched to a later pay, and the mean and largest delay in seconds."""
    matched = orders_with_next_pay(user_events(spark, data_dir)).where(F.col("next").isNotNull())
    delay = (F.unix_micros(F.col("next.ts")) - F.unix_micros(F.col("event_ts"))) / 1_000_000
    return (matched.withColumn("delay_s", delay.cast("double"))
                   .groupBy("userid").agg(F.count(F.lit(1)).alias("matched"),
                                          F.avg("delay_s").alias("mean_delay_s"),
                                          F.max("delay_s").alias("max_delay_s")))


def daily_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day at UTC+8: orders, orders later paid, and the day's bounds in epoch ms."""
    orders = orders_with_next_pay(user_events(spark, data_dir))
    daily = (orders.withColumn("day", date_at_offset(F.col("event_ts"), CHINA_OFFSET_HOURS))
                   .groupBy("day").agg(F.count(F.lit(1)).alias("orders"),
                                       F.count(F.col("next")).alias("paid")))
    return daily.select("day", day_start_ms(F.col("day"), CHINA_OFFSET_HOURS).alias("day_start_ms"),
                        day_end_ms(F.col("day"), CHINA_OFFSET_HOURS).alias("day_end_ms"),
                        "orders", "paid", (F.col("paid") / F.col("orders")).alias("paid_share"))


# Reference SQL (DuckDB, over a view ``shop_events``) for what the shop jobs return.

# Decoded events: exact JSON types; event time from an integer or a digit-string orderid.
DECODED_EVENTS_SQL = """
with parsed as (
  select arrival_no, received_at, payload,
         case when json_valid(payload) then json_type(payload) = 'OBJECT' else false end as is_obj
  from shop_events
), typed as (
  select arrival_no, received_at, payload, is_obj,
    case when is_obj and json_type(payload, '$.userid') = 'VARCHAR'
         then json_extract_string(payload, '$.userid') end as userid,
    case when is_obj and json_type(payload, '$.behave') = 'VARCHAR'
         then json_extract_string(payload, '$.behave') end as behave,
    case when is_obj and json_type(payload, '$.orderid') in ('BIGINT', 'UBIGINT')
           then try_cast(json_extract_string(payload, '$.orderid') as bigint)
         when is_obj and json_type(payload, '$.orderid') = 'VARCHAR'
              and regexp_full_match(json_extract_string(payload, '$.orderid'), '[0-9]+')
           then try_cast(json_extract_string(payload, '$.orderid') as bigint) end as ms,
    case when is_obj and json_type(payload, '$.pay') in ('BIGINT', 'UBIGINT')
         then try_cast(json_extract_string(payload, '$.pay') as bigint) end as pay
  from parsed
)
select arrival_no, received_at, payload,
       case when not is_obj then 'bad_json' when ms is null then 'bad_time' else 'ok' end as status,
       userid, behave, make_timestamp(ms * 1000) as event_ts, ms, pay
from typed
"""

DECODE_SHOP_EVENTS_SQL = f"""
select arrival_no, received_at, status, userid, behave, event_ts, pay from ({DECODED_EVENTS_SQL})
"""

# Events per epoch-aligned 1-second window.
SHOP_WINDOW_COUNT_SQL = f"""
select make_timestamp(w * 1000000) as window_start, make_timestamp((w + 1) * 1000000) as window_end,
       count(*) as events
from (select cast(floor(ms / 1000.0) as bigint) as w from ({DECODED_EVENTS_SQL}) where status = 'ok')
group by w
"""

# Sum, count and mean of amounts per user and 2-second window.
USER_WINDOW_MEAN_SQL = f"""
select userid, make_timestamp(w * 2000000) as window_start, make_timestamp((w + 1) * 2000000) as window_end,
       sum(pay) as pay_sum, count(*) as pay_count, sum(pay) / count(*) as pay_mean
from (select userid, pay, cast(floor(ms / 2000.0) as bigint) as w from ({DECODED_EVENTS_SQL})
      where status = 'ok' and userid is not null and pay is not null)
group by userid, w
"""

# Timed events with their watermark: the largest earlier event time minus 10 seconds, and
# the 2-second window each falls in.
WATERMARKED_SQL = f"""
select *, make_timestamp(wm_ms * 1000) as watermark, (ms // 2000) * 2000 as win_ms,
       wm_ms is not null and ms <= wm_ms as late,
       wm_ms is not null and (ms // 2000) * 2000 + 1999 <= wm_ms as late_2s,
       wm_ms is not null and (ms // 1000) * 1000 + 999 <= wm_ms as late_1s
from (select *, max(ms) over (order by arrival_no rows between unbounded preceding and 1 preceding) - 10000 as wm_ms
      from ({DECODED_EVENTS_SQL}) where status = 'ok')
"""

LATE_SHOP_ROWS_SQL = f"select arrival_no, payload, event_ts, watermark from ({WATERMARKED_SQL}) where late"

STREAM_LATE_SHOP_ROWS_SQL = f"select arrival_no, payload from ({WATERMARKED_SQL}) where late"

STREAM_UNIQUE_SHOP_EVENTS_SQL = f"""
select arrival_no, event_ts, payload from ({WATERMARKED_SQL}) where not late
qualify row_number() over (partition by payload order by arrival_no) = 1
"""

LATE_WINDOW_ROWS_SQL = f"""
select arrival_no, event_ts, make_timestamp(win_ms * 1000) as window_start, watermark
from ({WATERMARKED_SQL}) where late_2s
"""

STREAM_SHOP_WINDOW_COUNT_SQL = f"""
select make_timestamp(w * 1000000) as window_start, make_timestamp((w + 1) * 1000000) as window_end,
       count(*) as events
from (select ms // 1000 as w from ({WATERMARKED_SQL}) where not late_1s)
group by w
"""

STREAM_USER_WINDOW_MEAN_SQL = f"""
select userid, make_timestamp(win_ms * 1000) as window_start, make_timestamp((win_ms + 2000) * 1000) as window_end,
       sum(pay) as pay_sum, count(*) as pay_count, sum(pay) / count(*) as pay_mean
from ({WATERMARKED_SQL}) where not late_2s and userid is not null and pay is not null
group by userid, win_ms
"""

ORDER_RUNNING_MEAN_SQL = f"""
select arrival_no, userid, make_timestamp(win_ms * 1000) as window_start,
       make_timestamp((win_ms + 2000) * 1000) as window_end,
       sum(pay) over w as pay_sum, count(*) over w as pay_count, sum(pay) over w / count(*) over w as pay_mean
from ({WATERMARKED_SQL}) where not late_2s and userid is not null and pay is not null
window w as (partition by userid, win_ms order by arrival_no rows between unbounded preceding and current row)
"""

ORDER_PAIRS_SQL = f"""
select (rn + 1) // 2 as pair_no, min(arrival_no) filter (where rn % 2 = 1) as start_arrival_no,
       min(event_ts) filter (where rn % 2 = 1) as start_ts, min(arrival_no) filter (where rn % 2 = 0) as next_arrival_no,
       min(event_ts) filter (where rn % 2 = 0) as next_ts
from (select arrival_no, event_ts, row_number() over (order by ms, arrival_no) as rn
      from ({WATERMARKED_SQL}) where not late)
group by (rn + 1) // 2 having count(*) = 2
"""


def order_first_pay_sql(events_sql: str) -> str:
    """Each order with the user's first later pay, by (event time, arrival), as a self-join
    over the given timed events."""
    return f"""
with ev as (select arrival_no, userid, behave, ms, event_ts from ({events_sql}) where userid is not null)
select o.userid, o.arrival_no as order_arrival_no, o.event_ts as order_ts, o.ms as order_ms,
       arg_min(p.arrival_no, cast(p.ms as hugeint) * 1000000000 + p.arrival_no) as pay_arrival_no,
       min(cast(p.ms as hugeint) * 1000000000 + p.arrival_no) as pay_key
from ev o left join ev p
  on p.userid = o.userid and p.behave = 'pay'
 and (p.ms > o.ms or (p.ms = o.ms and p.arrival_no > o.arrival_no))
where o.behave = 'order'
group by o.userid, o.arrival_no, o.event_ts, o.ms
"""


ORDER_FIRST_PAY_SQL = order_first_pay_sql(f"select * from ({DECODED_EVENTS_SQL}) where status = 'ok'")
ON_TIME_FIRST_PAY_SQL = order_first_pay_sql(f"select * from ({WATERMARKED_SQL}) where not late")

ORDER_THEN_PAY_SQL = f"""
select userid, order_arrival_no, order_ts, pay_arrival_no,
       make_timestamp(cast(pay_key // 1000000000 as bigint) * 1000) as pay_ts
from ({ORDER_FIRST_PAY_SQL}) where pay_arrival_no is not null
"""

UNPAID_ORDERS_SQL = f"""
select userid, order_arrival_no, order_ts, order_ts + interval 10 minute as timeout_at
from ({ORDER_FIRST_PAY_SQL})
where pay_arrival_no is null or cast(pay_key // 1000000000 as bigint) - order_ms >= 600000
"""

STREAM_ORDER_THEN_PAY_SQL = ORDER_THEN_PAY_SQL.replace(ORDER_FIRST_PAY_SQL, ON_TIME_FIRST_PAY_SQL)
STREAM_UNPAID_ORDERS_SQL = UNPAID_ORDERS_SQL.replace(ORDER_FIRST_PAY_SQL, ON_TIME_FIRST_PAY_SQL)

# Orders whose very next event of the same user is a pay (a window, not a self-join).
ORDER_THEN_PAY_ADJACENT_SQL = f"""
select userid, arrival_no as order_arrival_no, event_ts as order_ts, next_arrival_no as pay_arrival_no,
       next_ts as pay_ts
from (select userid, arrival_no, event_ts, behave,
             lead(arrival_no) over w as next_arrival_no, lead(event_ts) over w as next_ts,
             lead(behave) over w as next_behave
      from ({DECODED_EVENTS_SQL}) where status = 'ok' and userid is not null
      window w as (partition by userid order by ms, arrival_no))
where behave = 'order' and next_behave = 'pay'
"""

ORDER_PAY_DELAY_BY_USER_SQL = f"""
select userid, count(*) as matched, avg(delay_s) as mean_delay_s, max(delay_s) as max_delay_s
from (select userid, (cast(pay_key // 1000000000 as bigint) - order_ms) / 1000.0 as delay_s
      from ({ORDER_FIRST_PAY_SQL}) where pay_arrival_no is not null)
group by userid
"""

DAILY_ORDER_CONVERSION_SQL = f"""
select date '1970-01-01' + cast(dn as integer) as day, dn * 86400000 - 28800000 as day_start_ms,
       dn * 86400000 - 28800000 + 86399999 as day_end_ms, count(*) as orders,
       count(pay_arrival_no) as paid, count(pay_arrival_no) / count(*) as paid_share
from (select (order_ms + 28800000) // 86400000 as dn, pay_arrival_no from ({ORDER_FIRST_PAY_SQL}))
group by dn
"""

REPLAY_SHOP_HISTORY_SQL = f"select arrival_no, status, userid, behave, event_ts, pay from ({DECODED_EVENTS_SQL})"

USER_RUNNING_MEAN_HISTORY_SQL = f"""
select arrival_no, userid, make_timestamp(win_ms * 1000) as window_start,
       make_timestamp((win_ms + 2000) * 1000) as window_end,
       sum(pay) over w as pay_sum, count(*) over w as pay_count, sum(pay) over w / count(*) over w as pay_mean
from (select *, (ms // 2000) * 2000 as win_ms from ({DECODED_EVENTS_SQL})
      where status = 'ok' and userid is not null and pay is not null)
window w as (partition by userid, win_ms order by arrival_no rows between unbounded preceding and current row)
"""


def disjoint_matches_sql(events_sql: str) -> str:
    """Non-overlapping order-then-pay matches as a row-by-row walk of each user's order and
    pay events (a recursive query holding the open order)."""
    return f"""
with recursive ev as (
  select userid, arrival_no, event_ts, behave,
         row_number() over (partition by userid order by ms, arrival_no) as rn
  from ({events_sql}) where userid is not null and behave in ('order', 'pay')
), walk as (
  select userid, rn,
         case when behave = 'order' then arrival_no end as open_no,
         case when behave = 'order' then event_ts end as open_ts,
         cast(null as bigint) as order_no, cast(null as timestamp) as order_ts,
         cast(null as bigint) as pay_no, cast(null as timestamp) as pay_ts
  from ev where rn = 1
  union all
  select e.userid, e.rn,
         case when e.behave = 'order' then coalesce(w.open_no, e.arrival_no) end,
         case when e.behave = 'order' then coalesce(w.open_ts, e.event_ts) end,
         case when e.behave = 'pay' then w.open_no end,
         case when e.behave = 'pay' then w.open_ts end,
         case when e.behave = 'pay' and w.open_no is not null then e.arrival_no end,
         case when e.behave = 'pay' and w.open_no is not null then e.event_ts end
  from walk w join ev e on e.userid = w.userid and e.rn = w.rn + 1
)
select userid, order_no as order_arrival_no, order_ts, pay_no as pay_arrival_no, pay_ts
from walk where pay_no is not null
"""


ORDER_THEN_PAY_DISJOINT_SQL = disjoint_matches_sql(f"select * from ({DECODED_EVENTS_SQL}) where status = 'ok'")
STREAM_ORDER_THEN_PAY_DISJOINT_SQL = disjoint_matches_sql(f"select * from ({WATERMARKED_SQL}) where not late")


FUNNEL_STEPS = ["view", "cart", "order", "pay"]


def order_funnel_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event hour, how many distinct users viewed, carted, ordered and paid. Each
    (hour, step, user) is kept once before counting, so the counts need no distinct aggregate."""
    rows = (user_events(spark, data_dir).where(F.col("behave").isin(*FUNNEL_STEPS))
            .select(F.date_trunc("hour", "event_ts").alias("hour_start"), "behave", "userid").distinct())
    counts = rows.groupBy("hour_start").agg(
        *[F.count(F.when(F.col("behave") == step, 1)).alias(f"{step}_users") for step in FUNNEL_STEPS])
    return counts


ORDER_FUNNEL_BY_HOUR_SQL = f"""
select date_trunc('hour', event_ts) as hour_start,
       count(distinct userid) filter (where behave = 'view') as view_users,
       count(distinct userid) filter (where behave = 'cart') as cart_users,
       count(distinct userid) filter (where behave = 'order') as order_users,
       count(distinct userid) filter (where behave = 'pay') as pay_users
from ({DECODED_EVENTS_SQL})
where status = 'ok' and userid is not null and behave in ('view', 'cart', 'order', 'pay')
group by date_trunc('hour', event_ts)
"""
