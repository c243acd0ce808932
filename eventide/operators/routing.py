"""Routing of records by a field value, and writing one folder per route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Folder names: every route value gets its own folder, distinct from the unrouted one
# (the prefix keeps the empty-string route apart from a missing route).
ROUTE_DIR = "route_dir"
UNROUTED = "unrouted"


def route_where(df: DataFrame, route: Column, value: str) -> DataFrame:
    """Keep rows whose route equals ``value`` exactly (case, spaces and Unicode count)."""
    return df.where(F.coalesce(route == F.lit(value), F.lit(False)))


def route_folder(route: Column) -> Column:
    return F.when(route.isNull(), F.lit(UNROUTED)).otherwise(F.concat(F.lit("r_"), route))


def write_by_route(df: DataFrame, route_col: str, path: str) -> None:
    """Write rows into one folder per route value and one for rows without a route, in a
    single pass (``partitionBy``), keeping the exact route text in the files.

    Rows are not shuffled by route first: one route may carry half of all records, and
    every task writes its own rows into the route folders instead."""
    (df.withColumn(ROUTE_DIR, route_folder(F.col(route_col)))
       .write.mode("errorifexists").partitionBy(ROUTE_DIR).parquet(path))
