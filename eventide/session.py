"""Session settings the jobs rely on, and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import SparkSession

# Settings every job needs for exact results: instants are read and labelled in UTC, and
# JSON objects with a repeated key keep the last value, as standard JSON readers do.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    On a cluster, leave ``master`` unset and let ``spark-submit`` supply it; the
    adaptive execution settings coalesce small shuffles and split skewed partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return prepare(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only when it is unset in a local session
    (as in tests) does this create a private folder and register it as the checkpoint dir;
    on a cluster a machine-local folder would not be shared, so it must be set.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        root = spark.conf.get("spark.checkpoint.dir")
    return root.rstrip("/")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it lies."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(found) and system.getFileStatus(found).isDirectory()


def is_missing_path(error) -> bool:
    """Whether an analysis error only says that a table has not been written yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of a job (never reused or cleared)."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


_WRITTEN = weakref.WeakSet()
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_materialized(df) -> bool:
    """Whether ``df`` is a table returned by :func:`materialize` (nothing left to compute)."""
    return df in _WRITTEN


def materialize(df):
    """Write a DataFrame once as a Parquet table in the shared checkpoint folder and read it
    back, cutting its lineage.

    Used where a narrow intermediate result (decoded, de-duplicated rows) feeds several
    branches of a plan, so the expensive upstream work (JSON parsing, the de-duplication
    shuffle) runs once. The table lives in the cluster's checkpoint folder, so it survives
    the loss of the executors that computed it. A plain table (rather than ``checkpoint()``)
    also keeps the optimizer from re-deriving filters from the plan that produced it.

    Nothing reads the shuffle files of the write again, so Spark deletes them when it ends
    rather than whenever the driver next collects garbage.
    """
    if is_materialized(df):
        return df
    spark = df.sparkSession
    path = f"{work_root(spark)}/materialized/{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    written = spark.read.schema(df.schema).parquet(path)
    _WRITTEN.add(written)
    return written
