"""Text inputs: plain text files (one row per line) and the stored ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import prepare


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of the text file at ``path``, or of all files in that
    folder. Only a line feed ends a line."""
    prepare(spark)
    return spark.read.text(path, lineSep="\n")
