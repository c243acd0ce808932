"""Streaming text jobs: a running token total and running token counts kept in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.operators.text import token_count, verbatim_token_rows
from eventide.streaming.runner import job_folders, replay, run_batches

TOTAL = StructType([StructField("tokens", LongType())])
COUNTS = StructType([StructField("word", StringType()), StructField("count", LongType())])


def lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, data_dir, "text_lines")

def _input(spark: SparkSession, data_dir: str, source: DataFrame | None) -> DataFrame:
    """The job's input stream: ``source`` when given (for example a live topic subscription
    in the same schema), else the stored table replayed in bounded batches."""
    return source if source is not None else lines_stream(spark, data_dir)



def token_total(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Running count of space-split tokens over the streamed lines; Spark's state store holds
    the total, and every batch writes the updated value. Returns the final value."""
    run_dir, checkpoint, tables = job_folders(spark, "token_total", run_dir)
    running = _input(spark, data_dir, source).agg(F.sum(token_count(F.col("value"))).cast("long").alias("tokens"))

    def handle(batch, batch_id):
        tables.emit("total", batch_id, batch.select(F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens")))

    run_batches(running, handle, checkpoint, output_mode="complete")
    written = tables.output("total", StructType([*TOTAL.fields, StructField("batch_id", LongType())]))
    latest = Window.orderBy(F.col("batch_id").desc())
    result = written.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select("tokens")
    return result.unionByName(spark.createDataFrame([(0,)], TOTAL)).agg(F.max("tokens").alias("tokens"))


def stream_verbatim_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Running counts of space-split tokens, upserted after every batch into a table keyed by
    word: the batch's changed counts replace their rows (copy-on-write), so no word is ever
    stored twice. Returns the table after the last batch."""
    run_dir, checkpoint, tables = job_folders(spark, "stream_verbatim_word_count", run_dir)
    counts = (verbatim_token_rows(_input(spark, data_dir, source), "value")
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def handle(changed, batch_id):
        current = tables.load("table", batch_id, COUNTS)
        merged = current.join(changed.select("word"), current["word"].eqNullSafe(changed["word"]), "left_anti")
        tables.save("table", batch_id, merged.unionByName(changed.select("word", "count")))
        tables.commit(batch_id)

    run_batches(counts, handle, checkpoint, output_mode="update")
    last = tables.last_committed()
    if last is None:
        return spark.createDataFrame([], COUNTS)
    return tables.load("table", last + 1, COUNTS)
