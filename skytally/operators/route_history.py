"""What was known about each callsign's route on each day.

Replies are reduced to the last one per callsign and local day before the shuffle, so what
follows is bounded by the calendar, however often a callsign was looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import local_date

ROUTE = ["success", "origin_iata", "destination_iata"]
HISTORY_SCHEMA = "callsign STRING, since DATE, reply_id BIGINT, fetched_at TIMESTAMP, success BOOLEAN, origin_iata STRING, destination_iata STRING"


def daily_routes(parsed: DataFrame, tz: str) -> DataFrame:
    """The last reply of each callsign (upper case) and local day; `since` is the day."""
    reply = F.struct("fetched_at", "reply_id", *ROUTE)
    last = parsed.where("callsign is not null and fetched_at is not null").groupBy(
        F.upper("callsign").alias("callsign"), local_date("fetched_at", tz).alias("since")).agg(F.max(reply).alias("r"))
    return last.select("callsign", "since", "r.reply_id", "r.fetched_at", *(f"r.{c}" for c in ROUTE))


def with_change(days: DataFrame) -> DataFrame:
    """`days` with `changed`: whether the route differs from that of the callsign's day before."""
    route = F.struct(*ROUTE)
    before = F.lag(route).over(Window.partitionBy("callsign").orderBy("since"))
    return days.withColumn("changed", before.isNull() | ~before.eqNullSafe(route))


def route_periods(days: DataFrame) -> DataFrame:
    """One row per callsign and period of an unchanged route, with its first day and the day it ends (null: still known)."""
    ends = F.lead("since").over(Window.partitionBy("callsign").orderBy("since"))
    return with_change(days).where("changed").drop("changed").withColumn("until", ends)


def routes_as_known(sightings: DataFrame, days: DataFrame) -> DataFrame:
    """Each flight (callsign, date) with the last reply up to its day, and whether the route is another one by now."""
    reply = F.struct("fetched_at", "reply_id", *ROUTE)
    nothing = F.lit(None).cast(days.select(reply.alias("r")).schema["r"].dataType)
    flights = sightings.select(F.upper("callsign").alias("key"), "date", "callsign", F.lit(True).alias("flight"), nothing.alias("r"))
    replies = days.select(
        F.col("callsign").alias("key"), F.col("since").alias("date"), F.lit(None).cast("string").alias("callsign"),
        F.lit(False).alias("flight"), reply.alias("r"))
    so_far = Window.partitionBy("key").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = flights.unionByName(replies).withColumn("known", F.max("r").over(so_far)).withColumn("latest", F.max("r").over(Window.partitionBy("key")))
    same = F.col("known.origin_iata").eqNullSafe(F.col("latest.origin_iata")) & F.col("known.destination_iata").eqNullSafe(F.col("latest.destination_iata"))
    return both.where("flight").select(
        "callsign", "date", "known.reply_id", "known.fetched_at", *(f"known.{c}" for c in ROUTE), (~same).alias("changed_since"))
