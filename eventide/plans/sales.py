"""Batch jobs on sales and customers over shop events: visits, net sales, purchase steps,
retention, and the amounts that a stream's windows lost to lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import date_at_offset
from eventide.operators import patterns as P
from eventide.operators.decode import OK
from eventide.operators.islands import islands
from eventide.operators.watermarks import late_for_window
from eventide.operators.windows import with_window
from eventide.plans.shop import (CHINA_OFFSET_HOURS, DECODED_EVENTS_SQL, EVENT_ORDER, MEAN_WINDOW_SECONDS, ORDER, PAY,
                                 WATERMARKED_SQL, events, timed, user_events, with_watermark)

REFUND = "refund"
VISIT_GAP_SECONDS = 1800


def once_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed events, those with the same payload text once (where it first arrived): producers
    send an event again when they get no answer."""
    rows = events(spark, data_dir).where(F.col("status") == OK)
    first = F.min(F.struct("arrival_no", "userid", "behave", "event_ts", "pay"))
    return rows.groupBy(F.sha2("payload", 256)).agg(first.alias("event")).select("event.*")


def user_visits(spark: SparkSession, data_dir: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Each user's events grouped into visits, which end when the user does nothing for more than
    ``gap_seconds``; with orders, payments and the amount paid."""
    rows = once_each(spark, data_dir).where(F.col("userid").isNotNull())
    at = F.unix_micros("event_ts")
    visits = islands(rows, ["userid"], at, at + gap_seconds * 1_000_000, "arrival_no", "visit")
    paid = F.coalesce(F.sum(F.when(F.col("behave") == PAY, F.col("pay"))), F.lit(0))
    return visits.groupBy("userid", "visit").agg(
        F.min("event_ts").alias("visit_start"), F.max("event_ts").alias("visit_end"), F.count("*").alias("events"),
        F.count_if(F.col("behave") == ORDER).alias("orders"), F.count_if(F.col("behave") == PAY).alias("payments"),
        paid.cast("long").alias("paid")).drop("visit")


def daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, refunds, net sales and buyers per calendar day at UTC+8, each event counted once."""
    rows = once_each(spark, data_dir).where(F.col("behave").isin(PAY, REFUND) & F.col("pay").isNotNull())
    day = date_at_offset(F.col("event_ts"), CHINA_OFFSET_HOURS).alias("day")
    is_pay = F.col("behave") == PAY
    # Per user first, so that buyers need no distinct count of all users of a day in one place.
    users = rows.groupBy(day, "userid").agg(
        F.count_if(is_pay).alias("payments"), F.sum(F.when(is_pay, F.col("pay"))).alias("paid"),
        F.count_if(~is_pay).alias("refunds"), F.sum(F.when(~is_pay, F.col("pay"))).alias("refunded"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    days = users.groupBy("day").agg(*map(total, ("payments", "paid", "refunds", "refunded")),
                                    F.count_if(F.col("userid").isNotNull() & (F.col("payments") > 0)).alias("buyers"))
    return days.select("day", "payments", "paid", "refunds", "refunded", (F.col("paid") + F.col("refunded")).alias("net"), "buyers")


def purchase_step_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, an order or payment with the payment or refund that follows it. Pairs don't overlap,
    and a payment can be either step."""
    step = lambda *kinds: F.coalesce(F.col("behave").isin(*kinds), F.lit(False))
    pairs = P.followed_by_disjoint(user_events(spark, data_dir), ["userid"], EVENT_ORDER, step(ORDER, PAY), step(PAY, REFUND),
                                   {"arrival_no": "arrival_no", "behave": "behave", "ts": "event_ts"})
    return pairs.select("userid", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("start", "next")
                                    for c in ("arrival_no", "behave", "ts")])


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2-second user windows that lost amounts to lateness: what the stream reported, what came
    too late, and the corrected sum, count and mean."""
    rows = with_watermark(spark, data_dir).where("userid IS NOT NULL AND event_ts IS NOT NULL AND pay IS NOT NULL")
    rows = with_window(rows, "event_ts", MEAN_WINDOW_SECONDS)
    late = late_for_window(F.col("window_end"), F.col("watermark"))
    windows = rows.groupBy("userid", "window_start", "window_end").agg(
        F.coalesce(F.sum(F.when(~late, F.col("pay"))), F.lit(0)).alias("streamed_sum"), F.count_if(~late).alias("streamed_count"),
        F.count_if(late).alias("late_count"), F.sum("pay").alias("corrected_sum"), F.count("*").alias("corrected_count"))
    return windows.where("late_count > 0").withColumn("corrected_mean", F.col("corrected_sum") / F.col("corrected_count"))


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the buyers of each first day of payment (at UTC+8), how many paid again on each later day."""
    paid = timed(spark, data_dir).where(F.col("userid").isNotNull() & (F.col("behave") == PAY))
    days = paid.select("userid", date_at_offset(F.col("event_ts"), CHINA_OFFSET_HOURS).alias("day")).distinct()
    first = days.groupBy("userid").agg(F.min("day").alias("first_day"))
    later = days.join(first, "userid").groupBy("first_day", F.datediff("day", "first_day").alias("days_after")).agg(
        F.count("*").alias("returned"))
    buyers = later.where("days_after = 0").select("first_day", F.col("returned").alias("buyers"))
    return later.join(buyers, "first_day").select("first_day", "days_after", "buyers", "returned")


# Reference SQL (DuckDB, over a view ``shop_events``) for what these jobs return.

ONCE_EACH_SQL = f"""
select * from ({DECODED_EVENTS_SQL}) where status = 'ok'
qualify row_number() over (partition by payload order by arrival_no) = 1
"""

USER_VISITS_SQL = f"""
with ev as (select * from ({ONCE_EACH_SQL}) where userid is not null),
gaps as (select *, coalesce(ms - lag(ms) over w > {VISIT_GAP_SECONDS * 1000}, true) as begins from ev
         window w as (partition by userid order by ms, arrival_no)),
visits as (select *, sum(begins::int) over (partition by userid order by ms, arrival_no) as visit from gaps)
select userid, min(event_ts) as visit_start, max(event_ts) as visit_end, count(*) as events,
       count(*) filter (where behave = 'order') as orders, count(*) filter (where behave = 'pay') as payments,
       coalesce(sum(pay) filter (where behave = 'pay'), 0) as paid
from visits group by userid, visit
"""

DAILY_NET_SALES_SQL = f"""
select date '1970-01-01' + cast((ms + 28800000) // 86400000 as integer) as day,
       count(*) filter (where behave = 'pay') as payments, coalesce(sum(pay) filter (where behave = 'pay'), 0) as paid,
       count(*) filter (where behave = 'refund') as refunds, coalesce(sum(pay) filter (where behave = 'refund'), 0) as refunded,
       sum(pay) as net, count(distinct userid) filter (where behave = 'pay') as buyers
from ({ONCE_EACH_SQL}) where behave in ('pay', 'refund') and pay is not null
group by 1
"""

LATE_WINDOW_CORRECTIONS_SQL = f"""
select userid, make_timestamp(win_ms * 1000) as window_start, make_timestamp((win_ms + 2000) * 1000) as window_end,
       coalesce(sum(pay) filter (where not late_2s), 0) as streamed_sum, count(*) filter (where not late_2s) as streamed_count,
       count(*) filter (where late_2s) as late_count, sum(pay) as corrected_sum, count(*) as corrected_count,
       sum(pay) / count(*) as corrected_mean
from ({WATERMARKED_SQL}) where userid is not null and pay is not null
group by userid, win_ms having count(*) filter (where late_2s) > 0
"""

BUYER_RETENTION_SQL = f"""
with days as (select distinct userid, cast((ms + 28800000) // 86400000 as integer) as day from ({DECODED_EVENTS_SQL})
              where status = 'ok' and userid is not null and behave = 'pay'),
firsts as (select *, min(day) over (partition by userid) as f from days)
select date '1970-01-01' + f as first_day, day - f as days_after,
       (select count(distinct userid) from firsts g where g.f = firsts.f) as buyers, count(*) as returned
from firsts group by f, day
"""
