"""Tumbling windows and per-event running means (events from the order fixture)."""

from pyspark.sql import functions as F

from eventide.operators.windows import amount_stats, running_stats, tumbling, with_window

# userid, event time in epoch ms, amount; arrival order is the row order.
ORDERS = [("1", 1627291884000, 2), ("1", 1627291884001, 3), ("1", 1627291885001, 4), ("1", 1627291886001, 5)]


def frame(spark):
    rows = [(i + 1, u, ms, pay) for i, (u, ms, pay) in enumerate(ORDERS)]
    return (spark.createDataFrame(rows, "arrival_no long, userid string, ms long, pay long")
                 .withColumn("event_ts", F.timestamp_millis("ms")))


def test_running_and_final_means(spark):
    rows = running_stats(with_window(frame(spark), "event_ts", 2), ["userid"], "arrival_no", "pay")
    assert [r.pay_mean for r in rows.orderBy("arrival_no").collect()] == [2.0, 2.5, 3.0, 5.0]
    final = tumbling(frame(spark), "event_ts", 2, ["userid"], amount_stats("pay"))
    assert sorted(r.pay_mean for r in final.collect()) == [3.0, 5.0]


def test_one_second_counts(spark):
    counts = tumbling(frame(spark), "event_ts", 1, [], [F.count(F.lit(1)).alias("events")])
    assert [r.events for r in counts.orderBy("window_start").collect()] == [2, 1, 1]
