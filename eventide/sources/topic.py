"""The sensor-log topic: a Kafka subscription, or stored records in the topic's source schema.

A record is identified by ``(topic, partition, offset)``. A replayed delivery can repeat a
record exactly; :func:`distinct_records` keeps one copy. Producer retries that repeat a value
at a new offset are separate records and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import NETLOG_SCHEMA, read_table
from eventide.session import prepare

RECORD_KEY = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", group_id: str | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one Kafka topic as a stream in the source schema (needs the Kafka
    connector on the classpath). Offsets are tracked by the query's checkpoint."""
    prepare(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_topic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored topic records (``netlog_records``) in the source schema, as a batch."""
    return read_table(spark, data_dir, "netlog_records")


def stream_topic_files(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Stored topic records read as a stream of files in bounded batches."""
    prepare(spark)
    return (spark.readStream.schema(NETLOG_SCHEMA)
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(folder))


def as_text(df: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``: key and value decoded from UTF-8, unchanged."""
    return (df.withColumn("key_text", F.col("key").cast("string"))
              .withColumn("value_text", F.col("value").cast("string")))


def distinct_records(df: DataFrame, key=None) -> DataFrame:
    """One row per record key. Copies of a record are equal in every column, so any one is
    kept. Project the needed columns first: the shuffle then moves only those."""
    return df.dropDuplicates(key or [c for c in RECORD_KEY if c in df.columns])
