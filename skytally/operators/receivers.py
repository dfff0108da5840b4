"""Feed and coverage reports per receiver: delivery health, reach, range by bearing, volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import bearing_deg, local_date
from skytally.functions.sizing import broadcast_if_small
from skytally.sources import snapshots as snap


def feed_health_daily(docs: DataFrame, tz: str, lateness: str = "10 minutes") -> DataFrame:
    """Per receiver and local day of the document clock: deliveries, repeats, invalid, late, aircraft."""
    every = snap.with_parsed_body(snap.with_repeat_flag(docs)).withColumn(
        "date", local_date("observed_at", tz)
    )
    distinct_doc = ~F.col("is_repeat")
    late = (
        distinct_doc
        & ~F.col("clock_from_file")
        & (F.col("file_time") > F.col("observed_at") + F.expr(f"INTERVAL {lateness}"))
    )
    good = distinct_doc & F.col("valid")
    return (
        every.groupBy("receiver_id", "date")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("is_repeat")).alias("repeats"),
            F.count_if(distinct_doc & ~F.col("valid")).alias("invalid"),
            F.count_if(late).alias("late"),
            F.sum(F.when(good, F.col("n_aircraft")).otherwise(0)).cast("bigint").alias("aircraft"),
            F.count_if(good).alias("_valid_docs"),
        )
        .withColumn(
            "avg_aircraft",
            F.when(F.col("_valid_docs") > 0, F.col("aircraft") / F.col("_valid_docs")),
        )
        .drop("_valid_docs")
    )


def receiver_range_daily(accepted: DataFrame) -> DataFrame:
    """Per receiver and local day: observations, distinct aircraft and callsigns, largest range."""
    return accepted.groupBy("receiver_id", "date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("hex").alias("aircraft"),
        F.countDistinct("callsign").alias("callsigns"),
        F.max("distance_nm").alias("max_distance_nm"),
    )


def receiver_range_by_bearing(accepted: DataFrame, receivers: DataFrame, sector_deg: int = 10) -> DataFrame:
    """Per receiver and bearing sector: the farthest accepted observation and the count."""
    rx = receivers.select(
        "receiver_id", F.col("lat").alias("rx_lat"), F.col("lon").alias("rx_lon")
    )
    located = accepted.where(F.col("distance_nm").isNotNull()).join(broadcast_if_small(rx), "receiver_id")
    bearing = F.when(F.col("distance_nm") == 0, F.lit(0.0)).otherwise(
        bearing_deg("rx_lat", "rx_lon", "lat", "lon")
    )
    return (
        located.withColumn(
            "sector", (F.floor(bearing / sector_deg) * sector_deg).cast("int")
        )
        .groupBy("receiver_id", "sector")
        .agg(F.max("distance_nm").alias("max_distance_nm"), F.count(F.lit(1)).alias("observations"))
    )


def receiver_hourly_volume(documents: DataFrame) -> DataFrame:
    """Per receiver and UTC hour of valid documents: snapshots, aircraft entries, accepted ones."""
    valid = documents.where(F.col("valid"))
    return valid.groupBy("receiver_id", F.date_trunc("hour", "observed_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("n_aircraft").cast("bigint").alias("entries"),
        F.sum(snap.accepted_count(F.col("aircraft"))).cast("bigint").alias("accepted"),
    )


def receiver_outages(documents: DataFrame, minutes: int = 10) -> DataFrame:
    """Silences of a receiver between two valid snapshots that are longer than `minutes`.

    Within a stretch of time as long as the threshold there can be none, so only
    the first and last snapshot of each stretch are compared.
    """
    stretch = F.floor(F.unix_seconds("observed_at") / (minutes * 60))
    ends = documents.where("valid").groupBy("receiver_id", stretch.alias("stretch")).agg(
        F.min("observed_at").alias("outage_end"), F.max("observed_at").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("receiver_id").orderBy("stretch"))
    gaps = ends.withColumn("outage_start", before).withColumn("seconds", F.unix_seconds("outage_end") - F.unix_seconds("outage_start"))
    return gaps.where(F.col("seconds") > minutes * 60).select("receiver_id", "outage_start", "outage_end", "seconds")
