"""Jobs over metered usage periods (``usage_periods``): slicing, day bounds and usage totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import date_at_offset, day_end_ms, day_start_ms
from eventide.operators import ranges as R
from eventide.operators import scans
from eventide.operators.islands import islands
from eventide.session import materialize
from eventide.sources.tables import read_table

CHINA_OFFSET_HOURS = 8
SLICE_COLUMNS = ["period_id", "slice_no", "slice_start", "slice_end"]


def periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_periods")


def slice_periods_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices of 1,800 elapsed seconds."""
    return R.slice_elapsed(periods(spark, data_dir), "start_at", "end_at", "second", 1800).select(SLICE_COLUMNS)


def slice_periods_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices of 15 elapsed minutes."""
    return R.slice_elapsed(periods(spark, data_dir), "start_at", "end_at", "minute", 15).select(SLICE_COLUMNS)


def slice_periods_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices of 2 elapsed hours, unaffected by daylight saving."""
    return R.slice_elapsed(periods(spark, data_dir), "start_at", "end_at", "hour", 2).select(SLICE_COLUMNS)


def slice_periods_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly calendar slices in the account's zone, each boundary a month after the last."""
    return R.slice_calendar(periods(spark, data_dir), "start_at", "end_at", "zone", "month", 1).select(SLICE_COLUMNS)


def date_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-day calendar slices in the account's zone, with local wall-time labels."""
    sliced = R.slice_calendar(periods(spark, data_dir), "start_at", "end_at", "zone", "day", 2, labels=True)
    return sliced.select(*SLICE_COLUMNS, "start_label", "end_label")


def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC+8 calendar day on which periods start: the day's first and last millisecond."""
    starts = periods(spark, data_dir).where(F.col("start_at").isNotNull())
    days = (starts.withColumn("day", date_at_offset(F.col("start_at"), CHINA_OFFSET_HOURS))
                  .groupBy("day").agg(F.count(F.lit(1)).alias("periods")))
    return days.select("day", day_start_ms(F.col("day"), CHINA_OFFSET_HOURS).alias("start_ms"),
                       day_end_ms(F.col("day"), CHINA_OFFSET_HOURS).alias("end_ms"), "periods")


def usage_seconds_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used seconds per account and local calendar day."""
    split = R.local_periods(periods(spark, data_dir), "start_at", "end_at", "zone", "day")
    return (split.groupBy("account", F.col("period").alias("day")).agg((F.sum(F.round(F.col("seconds") * 1_000_000).cast("long")) / 1_000_000).alias("seconds"))
                 .where(F.col("seconds") > 0))


def usage_seconds_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used seconds per account and local calendar month (dated by its first day)."""
    split = R.local_periods(periods(spark, data_dir), "start_at", "end_at", "zone", "month")
    return (split.groupBy("account", F.col("period").alias("month")).agg((F.sum(F.round(F.col("seconds") * 1_000_000).cast("long")) / 1_000_000).alias("seconds"))
                 .where(F.col("seconds") > 0))


# Reference SQL (DuckDB, over a view ``usage_periods``) for the elapsed-time slices and day
# bounds. Slices are exact microsecond offsets from the start, the last clipped to the end.

def elapsed_slices_sql(step_us: int) -> str:
    return f"""
select period_id, cast(i + 1 as integer) as slice_no,
       start_at + to_microseconds(i * {step_us}) as slice_start,
       least(start_at + to_microseconds((i + 1) * {step_us}), end_at) as slice_end
from (select period_id, start_at, end_at,
             unnest(range(0, (epoch_us(end_at) - epoch_us(start_at) + {step_us} - 1) // {step_us})) as i
      from usage_periods
      where start_at is not null and end_at is not null and end_at > start_at)
"""


SLICE_SECONDS_SQL = elapsed_slices_sql(1_800_000_000)
SLICE_MINUTES_SQL = elapsed_slices_sql(900_000_000)
SLICE_HOURS_SQL = elapsed_slices_sql(7_200_000_000)

# Calendar days at UTC+8 on which periods start, with the day's first and last millisecond.
DAY_BOUNDS_SQL = """
select date '1970-01-01' + cast(dn as integer) as day,
       dn * 86400000 - 28800000 as start_ms,
       dn * 86400000 - 28800000 + 86399999 as end_ms,
       count(*) as periods
from (select (epoch_us(start_at) + 28800000000) // 86400000000 as dn
      from usage_periods where start_at is not null)
group by dn
"""


def usage_overlap_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the seconds during which two or more of its usage periods are active at
    once (double metering), and the largest number active together.

    A sweep line: every valid period gives +1 at its start and -1 at its end (ends first at
    equal times, as periods are half-open). The running sum in time order is the number of
    active periods on the interval up to the account's next event. Both the running sum and
    the next event come from blocked scans, so an account with a large share of the periods
    is still spread over many tasks.
    """
    valid = R.valid_ranges(periods(spark, data_dir), "start_at", "end_at")
    events = (valid.select("account", "period_id", F.col("start_at").alias("t"), F.lit(1).alias("delta"))
                   .unionByName(valid.select("account", "period_id", F.col("end_at").alias("t"),
                                             F.lit(-1).alias("delta"))))
    order = ["t", "delta", "period_id"]
    blocked = materialize(scans.with_blocks(materialize(events), F.unix_micros("t")))
    counted = scans.running_count(blocked, ["account"], order, F.col("delta") == 1, "_starts", include_self=True)
    counted = scans.running_count(counted, ["account"], order, F.col("delta") == -1, "_ends", include_self=True)
    counted = materialize(counted.withColumn("active", F.col("_starts") - F.col("_ends")).drop("_starts", "_ends"))
    nxt = scans.next_match(counted, ["account"], order, F.lit(True), {"t": "t"}, "next")
    length = (F.unix_micros(F.col("next.t")) - F.unix_micros(F.col("t"))) / 1_000_000
    overlap = F.when((F.col("active") >= 2) & F.col("next").isNotNull(), length).otherwise(F.lit(0.0))
    return (nxt.groupBy("account").agg(F.sum(overlap).cast("double").alias("overlap_seconds"),
                                       F.max("active").cast("long").alias("peak_periods"))
               .where(F.col("overlap_seconds") > 0))


USAGE_OVERLAP_BY_ACCOUNT_SQL = """
with ev as (
  select account, period_id, start_at as t, 1 as delta from usage_periods
  where start_at is not null and end_at is not null and end_at > start_at
  union all
  select account, period_id, end_at as t, -1 as delta from usage_periods
  where start_at is not null and end_at is not null and end_at > start_at
), swept as (
  select account, t, sum(delta) over w as active, lead(t) over w as next_t
  from ev window w as (partition by account order by t, delta, period_id rows between unbounded preceding and current row)
)
select account,
       sum(case when active >= 2 and next_t is not null then (epoch_us(next_t) - epoch_us(t)) / 1000000.0 else 0 end)
         as overlap_seconds,
       max(active) as peak_periods
from swept group by account
having sum(case when active >= 2 and next_t is not null then (epoch_us(next_t) - epoch_us(t)) / 1000000.0 else 0 end) > 0
"""


def continuous_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's overlapping or touching periods merged into stretches, with their number and
    length, so that no time is counted twice."""
    valid = R.valid_ranges(periods(spark, data_dir), "start_at", "end_at").select("account", "period_id", "start_at", "end_at")
    merged = islands(valid, ["account"], F.unix_micros("start_at"), F.unix_micros("end_at"), "period_id", "stretch")
    stretches = merged.groupBy("account", "stretch").agg(
        F.min("start_at").alias("stretch_start"), F.max("end_at").alias("stretch_end"), F.count("*").alias("periods"))
    length = (F.unix_micros("stretch_end") - F.unix_micros("stretch_start")) / 1_000_000
    return stretches.drop("stretch").withColumn("seconds", length)


# A stretch starts where no other period of the account covers or touches the start from before.
CONTINUOUS_USAGE_SQL = """
with valid as (select * from usage_periods where start_at is not null and end_at > start_at),
firsts as (
  select distinct account, start_at from valid a where not exists (
    select 1 from valid b where b.account = a.account and b.start_at < a.start_at and b.end_at >= a.start_at)
)
select f.account, f.start_at as stretch_start, max(v.end_at) as stretch_end, count(*) as periods,
       (epoch_us(max(v.end_at)) - epoch_us(f.start_at)) / 1000000.0 as seconds
from valid v asof join firsts f on v.account = f.account and v.start_at >= f.start_at
group by f.account, f.start_at
"""
