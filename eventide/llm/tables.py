"""The tables these operators read, with explicit schemas, and small helpers they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.sources.tables import table_path

DOCUMENTS_SCHEMA = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
    StructField("n_chars", LongType()),
])

BENCHMARK_SCHEMA = StructType([StructField("item_id", LongType()), StructField("text", StringType())])

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(table_path(data_dir, "benchmark"))


def word_count(text: Column | str) -> Column:
    """Number of words of a text (0 for NULL)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


BATCH_ROWS = 1_000


def hand_over_few(spark: SparkSession) -> None:
    """Let Spark hand texts to Python a thousand rows at a time from now on, not ten thousand: all
    rows of a batch are in memory at once, and texts can be long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored narrow table for broadcasting if it has at most ``rows`` rows; a larger
    one is returned as it is, and joins with it are shuffled."""
    return F.broadcast(df) if df.count() <= rows else df
