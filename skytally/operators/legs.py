"""Flight legs: each aircraft's observations, over all receivers, split at long silences.

An aircraft that never pauses would put its whole history into one task.  So the history is
cut into hours first: every hour of an aircraft becomes a few partial legs, and only those
are put in order and joined where no silence parts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import haversine_nm, local_date

KEY = ["hex", "callsign"]


def _silent(earlier: Column, later: Column, minutes: int) -> Column:
    """Whether more than `minutes` lie between two times; true without an earlier one."""
    gap = F.unix_micros(later) - F.unix_micros(earlier)
    return F.coalesce(gap > minutes * 60_000_000, F.lit(True))


def _between(a: Column, b: Column) -> Column:
    return haversine_nm(a["lat"], a["lon"], b["lat"], b["lon"])


def partial_legs(accepted: DataFrame, minutes: int = 30) -> DataFrame:
    """Legs within one hour of an aircraft: end points, observations, receivers, greatest altitude and path length."""
    point = F.struct("observed_at", "doc_id", "seq", "lat", "lon")
    hour = F.date_trunc("hour", "observed_at")
    seen = accepted.select(*KEY, hour.alias("_hour"), point.alias("point"), "receiver_id", "altitude")
    in_order = Window.partitionBy(*KEY, "_hour").orderBy("point")
    seen = seen.withColumn("_before", F.lag("point").over(in_order))
    fresh = _silent(F.col("_before.observed_at"), F.col("point.observed_at"), minutes)
    seen = seen.withColumn("_fresh", fresh).withColumn("_part", F.count_if("_fresh").over(in_order))
    step = F.when(~F.col("_fresh"), _between(F.col("_before"), F.col("point"))).otherwise(0.0)
    return seen.groupBy(*KEY, "_hour", "_part").agg(
        F.min("point").alias("start"), F.max("point").alias("end"), F.count("*").alias("observations"),
        F.collect_set("receiver_id").alias("receivers"), F.max("altitude").alias("max_altitude"), F.sum(step).alias("flown_nm"),
    ).drop("_hour", "_part")


def flight_legs(accepted: DataFrame, tz: str, minutes: int = 30) -> DataFrame:
    """One row per leg of each (hex, callsign), numbered in time order; a silence above `minutes` ends a leg, midnight does not."""
    in_order = Window.partitionBy(*KEY).orderBy("start")
    parts = partial_legs(accepted, minutes).withColumn("_before", F.lag("end").over(in_order))
    parts = parts.withColumn("_fresh", _silent(F.col("_before.observed_at"), F.col("start.observed_at"), minutes))
    parts = parts.withColumn("leg_no", F.count_if("_fresh").over(in_order).cast("int"))
    bridge = F.when(~F.col("_fresh"), _between(F.col("_before"), F.col("start"))).otherwise(0.0)
    legs = parts.groupBy(*KEY, "leg_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("observations").alias("observations"),
        F.size(F.array_distinct(F.flatten(F.collect_list("receivers")))).cast("long").alias("receivers"),
        F.max("max_altitude").alias("max_altitude"), F.sum(F.col("flown_nm") + bridge).alias("flown_nm"),
    )
    return legs.select(
        F.col("hex").alias("icao_hex"), "callsign", "leg_no", local_date(F.col("start.observed_at"), tz).alias("date"),
        F.col("start.observed_at").alias("first_seen"), F.col("end.observed_at").alias("last_seen"),
        F.col("start.lat").alias("start_lat"), F.col("start.lon").alias("start_lon"),
        F.col("end.lat").alias("end_lat"), F.col("end.lon").alias("end_lon"),
        "observations", "receivers", "max_altitude", "flown_nm",
    )
