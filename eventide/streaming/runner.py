"""Running streaming queries to completion, and the per-batch state and output tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from eventide.session import is_folder, is_missing_path, new_run_dir, prepare, work_root
from eventide.sources.tables import SCHEMAS

BATCH = "batch_id"


# Default size of a replayed micro-batch: large enough that per-batch work is amortised over
# a long history, small enough to stay a bounded slice of it.
REPLAY_BATCH_BYTES = 8 * 1024 ** 3


# The column that rows arrive by. Jobs that follow a watermark need their files in this order.
ARRIVAL = {"shop_events": "arrival_no", "netlog_records": "timestamp"}


def in_arrival_order(spark: SparkSession, path: str, table: str) -> str:
    """``path``, or the folder of a copy whose files can be replayed in arrival order.

    A file stream takes files by their modification time. If that is not the order in which their
    rows arrived, or if files overlap, the rows are written again, cut into ranges of arrival. A run
    that is resumed finds the same copy as long as the files are the same."""
    arrival = ARRIVAL[table]
    rows = spark.read.schema(SCHEMAS[table]).parquet(path)
    files = rows.groupBy(F.col("_metadata.file_path")).agg(
        F.min(arrival).alias("low"), F.max(arrival).alias("high"),
        F.max("_metadata.file_modification_time").alias("written")).orderBy("low", "high").collect()
    if all(a["high"] < b["low"] and a["written"] < b["written"] for a, b in zip(files, files[1:])):
        return path
    name = hashlib.sha256(repr(sorted((f["file_path"], f["written"]) for f in files)).encode()).hexdigest()[:32]
    copy = f"{work_root(spark)}/arrival_order/{name}"
    if not is_folder(spark, copy):
        rows.repartitionByRange(len(files), arrival).write.parquet(copy)
    folder = spark._jvm.org.apache.hadoop.fs.Path(copy)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = lambda: sorted((f.getPath().getName(), f) for f in system.listStatus(folder) if f.getPath().getName().startswith("part-"))
    sorted_times = lambda: all(a[1].getModificationTime() < b[1].getModificationTime() for a, b in zip(parts(), parts()[1:]))
    if not sorted_times():
        latest = max(f.getModificationTime() for _, f in parts())
        for i, (_, part) in enumerate(parts()):
            system.setTimes(part.getPath(), latest + i, -1)
    if not sorted_times():
        raise RuntimeError(f"{path} is not stored in arrival order, and {copy} lies where file times can't be set")
    return copy


def replay(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None,
           max_bytes_per_trigger: int | None = REPLAY_BATCH_BYTES) -> DataFrame:
    """Stored table files read as a stream in bounded batches (whole files per batch, up to
    ``max_bytes_per_trigger`` or ``max_files_per_trigger``), with the table's explicit schema.
    Run with ``availableNow`` to stop once the files present at the start are consumed."""
    prepare(spark)
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        # A table folder of part files: every part file is replayed.
        folder, pattern = in_arrival_order(spark, path, table) if table in ARRIVAL else path, "*.parquet"
    else:
        # A single table file among others: a file stream needs its folder and a name filter.
        folder, pattern = data_dir, f"{table}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern)
    # Spark accepts one of the two limits: an explicit file count wins over the byte default.
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes_per_trigger)))
    return reader.parquet(folder)


def run_to_parquet(stream: DataFrame, path: str, checkpoint: str, partition_by=()) -> None:
    """Append a stream to a Parquet table until the available input is consumed; the file
    sink and the checkpoint make the output exactly-once across restarts."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def run_batches(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Feed every micro-batch to ``handler(batch_df, batch_id)`` until the available input
    is consumed."""
    (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
           .outputMode(output_mode).trigger(availableNow=True).start().awaitTermination())


class BatchTables:
    """Outputs and carried state of a ``foreachBatch`` job, one folder per batch id.

    ``emit`` and ``save`` overwrite the folder of their batch, so re-running a batch replaces
    what a failed attempt wrote. ``commit`` marks a batch complete; ``load`` reads the state
    of the latest committed batch before the current one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, kind: str, name: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/{name}/{BATCH}={batch_id}"

    def emit(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path("out", name, batch_id))

    def save(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path("state", name, batch_id))

    def commit(self, batch_id: int) -> None:
        self.spark.range(1).select(F.lit(batch_id).alias("done")).write.mode("overwrite").parquet(
            self._path("state", "_commits", batch_id))

    def last_committed(self, before: int | None = None) -> int | None:
        try:
            commits = self.spark.read.parquet(f"{self.root}/state/_commits")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None
        if before is not None:
            commits = commits.where(F.col(BATCH) < before)
        row = commits.agg(F.max(BATCH).alias("b")).collect()[0]
        return row["b"]

    def load(self, name: str, before: int, schema: StructType) -> DataFrame:
        """State ``name`` as saved by the latest batch committed before ``before`` (empty if none)."""
        last = self.last_committed(before)
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path("state", name, last))

    def output(self, name: str, schema: StructType) -> DataFrame:
        """All rows emitted under ``name`` (the batch id column removed)."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/out/{name}")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], schema)


def job_folders(spark: SparkSession, job: str, run_dir: str | None = None):
    """(run folder, checkpoint folder, BatchTables) for one run of a streaming job; pass an
    existing ``run_dir`` to resume that run."""
    run_dir = run_dir or new_run_dir(spark, job)
    return run_dir, f"{run_dir}/checkpoint", BatchTables(spark, f"{run_dir}/tables")
