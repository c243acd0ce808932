"""Calendar arithmetic in a per-row IANA time zone.

Instants are moved to the zone's local wall time, calendar steps are taken on the wall time
(zone-free ``timestamp_ntz`` arithmetic, which clamps the day of month), and the result is
resolved back to an instant. Resolution follows java.time: a wall time inside a daylight-saving
gap moves forward by the gap, and in an overlap the earlier offset applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_valid_zone(df: DataFrame, zone_col: str, out_col: str, default: str = "UTC") -> DataFrame:
    """Add ``out_col``: the row's zone when the JVM knows it as a region or offset id, else
    ``default`` (also for NULL).

    The check runs once per distinct zone name: the distinct names form a table bounded by
    the number of time-zone ids, which is joined back by broadcast.
    """
    known = (df.select(F.col(zone_col).alias("_zone_name")).where(F.col("_zone_name").isNotNull())
               .distinct()
               .select("_zone_name",
                       F.expr("try_reflect('java.time.ZoneId', 'of', _zone_name)").alias("_zone_id"))
               .where(F.col("_zone_id").isNotNull()))
    joined = df.join(F.broadcast(known), df[zone_col].eqNullSafe(known["_zone_name"]), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_zone_id"), F.lit(default))).drop("_zone_name", "_zone_id")


def to_wall(ts: Column, zone: Column) -> Column:
    """The local wall time of an instant in a zone, as ``timestamp_ntz``."""
    return F.from_utc_timestamp(ts, zone).cast("timestamp_ntz")


def from_wall(wall: Column, zone: Column) -> Column:
    """Resolve a local wall time in a zone to an instant (gap: forward; overlap: earlier)."""
    return F.to_utc_timestamp(wall.cast("timestamp"), zone)
