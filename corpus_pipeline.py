"""Turn a table of raw documents into balanced shards of training text.

Every stage reads what the one before it kept, and is written as a Parquet table, so a stage that
fails or loses executors never repeats the work of earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import drop_leaks
from eventide.llm.jaccard import keep_one_of_each
from eventide.llm.mixing import mix_documents
from eventide.llm.quality import keep_regular
from eventide.llm.sharding import SHARDS, balanced_shards, text_size
from eventide.llm.tables import read_benchmark, read_documents
from eventide.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike their language and source."""
    return keep_regular(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80% of its five-word phrases."""
    return keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return drop_leaks(docs, read_benchmark(spark, sf_dir))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents in the target proportions of domains, languages and sources."""
    return mix_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number every document's shard and its place there; shards are about equal in bytes."""
    return balanced_shards(docs, SHARDS, text_size("text"), [F.col("doc_id"), F.xxhash64("text")])


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("benchmark_leaks", benchmark_leaks),
    ("mixing", mixing),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents under ``sf_dir`` after all stages, with their shard and slot."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
