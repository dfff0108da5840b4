"""Tracks on a common clock: where each aircraft was at every whole minute of its flight legs.

Only the first and the last observation of a minute can lie next to a whole minute, so each
minute of an aircraft is reduced to these two before the shuffle. Neighbouring minutes are
then joined within one hour; the start of the next hour is dealt to both hours. No task
holds an aircraft's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.legs import KEY

MINUTE, HOUR = 60, 3600


def _longitude(lon: Column) -> Column:
    """A longitude brought into [-180, 180)."""
    return F.when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)


def minute_ends(accepted: DataFrame) -> DataFrame:
    """First and last observation of each (hex, callsign) and minute; of one second, the smallest (doc_id, seq) counts."""
    t = F.unix_timestamp("observed_at")
    place = (F.col("lat"), F.col("lon"), F.col("altitude").cast("double").alias("altitude"))
    first = F.struct(t.alias("t"), "doc_id", "seq", *place)
    last = F.struct(t.alias("t"), (-F.col("doc_id")).alias("doc"), (-F.col("seq")).alias("seq"), *place)
    return accepted.select(*KEY, (t - F.pmod(t, F.lit(MINUTE))).alias("minute"), first.alias("first"), last.alias("last")).groupBy(
        *KEY, "minute").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def minute_tracks(accepted: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per (hex, callsign) and whole minute within a leg; a silence above `minutes` (at most 59) ends a leg.

    An observation exactly on the minute gives its own position, else it lies on the straight
    line between the observations around it, over the date line where that is shorter.
    Altitude is null unless both have one. span_seconds tells how far apart the two are.
    """
    if not 0 < minutes < 60:
        raise ValueError("minutes must lie between 1 and 59")
    hour = F.col("minute") - F.pmod("minute", F.lit(HOUR))
    # An hour also sees the start of the next one, as far as a leg can reach over.
    follows = F.col("minute") - hour <= minutes * MINUTE
    ends = minute_ends(accepted).withColumn("_hour", F.explode(F.when(follows, F.array(hour, hour - HOUR)).otherwise(F.array(hour))))
    in_order = Window.partitionBy(*KEY, "_hour").orderBy("minute")
    ends = ends.withColumn("next", F.lead("first").over(in_order)).where(F.col("_hour") == hour)

    span = F.col("next.t") - F.col("last.t")
    exact = F.col("first.t") == F.col("minute")
    start = F.when(exact, F.col("minute")).otherwise(F.col("minute") + MINUTE)
    # The last whole minute before the next observation, unless a silence lies between.
    until = F.when(span <= minutes * MINUTE, F.col("next.t") - 1 - F.pmod(F.col("next.t") - 1, F.lit(MINUTE)))
    until = F.greatest(until, F.col("minute"))
    ends = ends.where(start <= until).withColumn("at", F.explode(F.sequence(start, until, F.lit(MINUTE).cast("long"))))

    own = F.col("at") == F.col("minute")
    part = (F.col("at") - F.col("last.t")) / span
    east = F.col("next.lon") - F.col("last.lon")
    east = F.when(east > 180, east - 360).when(east <= -180, east + 360).otherwise(east)

    def place(name: str, way: Column) -> Column:
        return F.when(own, F.col(f"first.{name}")).otherwise(F.col(f"last.{name}") + way * part)

    return ends.select(
        F.col("hex").alias("icao_hex"), "callsign", F.timestamp_seconds("at").alias("minute"),
        place("lat", F.col("next.lat") - F.col("last.lat")).alias("lat"), _longitude(place("lon", east)).alias("lon"),
        place("altitude", F.col("next.altitude") - F.col("last.altitude")).alias("altitude"),
        F.when(own, 0).otherwise(span).cast("long").alias("span_seconds"),
    )
