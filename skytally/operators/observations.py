"""Observations: one row per aircraft element of a valid snapshot document.

`parse_observations` is the root of every downstream flow; alerts and route
refresh see all observations, the sightings roll-up only the accepted ones
(a callsign and a usable position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import airline_of, haversine_nm, local_date, strip_ws
from skytally.functions.ordering import ranked
from skytally.functions.sizing import broadcast_if_small

OBSERVATION_COLUMNS = [
    "doc_id", "seq", "receiver_id", "observed_at", "date", "hex", "callsign", "aircraft_type",
    "squawk", "altitude", "on_ground", "lat", "lon", "track", "gs",
]

ACCEPTED_COLUMNS = [
    "doc_id", "seq", "receiver_id", "observed_at", "date", "hex", "callsign", "airline",
    "aircraft_type", "squawk", "altitude", "on_ground", "lat", "lon", "track", "gs", "distance_nm",
]

# Receivers are broadcast to the documents while there are at most this many.
RECEIVER_BROADCAST_ROWS = 1_000_000


def explode_aircraft(documents: DataFrame, *carry: str) -> DataFrame:
    """One row per element of the aircraft array of valid documents (`seq` = position)."""
    return documents.where(F.col("valid")).select(
        "doc_id", "receiver_id", "observed_at", *carry, F.posexplode("aircraft").alias("seq", "a")
    )


def normalize(exploded: DataFrame, tz: str = "Europe/Berlin", raw: bool = False) -> DataFrame:
    """Normalised observation columns from an exploded aircraft element `a`.

    hex, callsign (stripped flight) and aircraft_type become '' when absent;
    squawk stays NULL; altitude is the integer value of a numeric alt_baro and
    on_ground marks the text 'ground'.  With `raw`, the untouched flight, t and
    alt_baro are kept as raw_flight, raw_type, raw_alt.
    """
    a = F.col("a")
    alt = a["alt_baro"]
    cols = [
        F.col("seq").cast("int").alias("seq"),
        F.coalesce(a["hex"], F.lit("")).alias("hex"),
        F.coalesce(strip_ws(a["flight"]), F.lit("")).alias("callsign"),
        F.coalesce(a["t"], F.lit("")).alias("aircraft_type"),
        a["squawk"].alias("squawk"),
        F.expr("try_cast(try_cast(a.alt_baro AS DOUBLE) AS INT)").alias("altitude"),
        F.coalesce(alt == "ground", F.lit(False)).alias("on_ground"),
        a["lat"].alias("lat"),
        a["lon"].alias("lon"),
        a["track"].alias("track"),
        a["gs"].alias("gs"),
    ]
    if raw:
        cols += [a["flight"].alias("raw_flight"), a["t"].alias("raw_type"), alt.alias("raw_alt")]
    keep = [c for c in exploded.columns if c not in ("a", "seq")]
    out = exploded.select(*keep, *cols)
    return out.withColumn("date", local_date("observed_at", tz))


def parse_observations(documents: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Observations of valid documents (`documents` as from `sources.snapshots.documents`)."""
    return normalize(explode_aircraft(documents), tz).select(*OBSERVATION_COLUMNS)


def positioned(obs: DataFrame) -> DataFrame:
    """Keep observations with a callsign and non-NULL, non-zero latitude and longitude."""
    return obs.where(
        (F.col("callsign") != "")
        & F.col("lat").isNotNull()
        & (F.col("lat") != 0)
        & F.col("lon").isNotNull()
        & (F.col("lon") != 0)
    )


def with_receiver_position(documents: DataFrame, receivers: DataFrame) -> DataFrame:
    """Attach rx_lat/rx_lon (NULL when unknown or 0) to each document.

    Joined at document grain, before the explode, so the join touches one row
    per snapshot rather than one per aircraft.
    """
    rx = receivers.select(
        "receiver_id",
        F.when(F.col("lat") != 0, F.col("lat")).alias("rx_lat"),
        F.when(F.col("lon") != 0, F.col("lon")).alias("rx_lon"),
    )
    rx = rx.where(F.col("rx_lat").isNotNull() & F.col("rx_lon").isNotNull())
    return documents.join(broadcast_if_small(rx, RECEIVER_BROADCAST_ROWS), "receiver_id", "left")


def ranged_observations(documents: DataFrame, receivers: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """All observations with their range from the receiver in nautical miles (distance_nm)."""
    located = with_receiver_position(documents, receivers)
    return with_range(explode_aircraft(located, "rx_lat", "rx_lon"), tz)


def with_range(exploded: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Observations of exploded aircraft with their range from rx_lat/rx_lon in nautical miles (distance_nm)."""
    return normalize(exploded, tz).withColumn("distance_nm", haversine_nm("rx_lat", "rx_lon", "lat", "lon"))


def accepted_observations(
    documents: DataFrame, receivers: DataFrame, tz: str = "Europe/Berlin"
) -> DataFrame:
    """Positioned observations with airline and range from their receiver (nautical miles)."""
    return accepted(ranged_observations(documents, receivers, tz))


def accepted(ranged: DataFrame) -> DataFrame:
    """The positioned ones of ranged observations, with their airline."""
    return positioned(ranged).select(
        "doc_id", "seq", "receiver_id", "observed_at", "date", "hex", "callsign",
        airline_of(F.col("callsign")).alias("airline"),
        "aircraft_type", "squawk", "altitude", "on_ground", "lat", "lon", "track", "gs", "distance_nm",
    )


def observation_ranges(accepted: DataFrame) -> DataFrame:
    return accepted.select("doc_id", "seq", "receiver_id", "distance_nm")


def callsign_airlines(obs: DataFrame) -> DataFrame:
    """Distinct non-empty callsigns with their airline designator and observation count."""
    return (
        obs.where(F.col("callsign") != "")
        .groupBy("callsign")
        .agg(F.count(F.lit(1)).alias("n_observations"))
        .select("callsign", airline_of(F.col("callsign")).alias("airline"), "n_observations")
    )


EMERGENCY_CODES = ("7500", "7600", "7700")


def emergency_squawks(obs: DataFrame) -> DataFrame:
    """Aircraft squawking an emergency code, per local day, with first/last time seen doing so."""
    code = strip_ws(F.col("squawk"))
    return (
        obs.withColumn("code", code)
        .where(F.col("code").isin(*EMERGENCY_CODES))
        .groupBy("date", "hex", "callsign", "code")
        .agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
            F.count(F.lit(1)).alias("n_observations"),
            F.countDistinct("receiver_id").alias("receivers"),
        )
    )


def top_callsigns(obs: DataFrame, n: int = 10) -> DataFrame:
    """The n callsigns with most observations (rank, callsign, est).

    Counts are exact: a partial (map-side) hash aggregation keeps one counter
    per distinct callsign per task and spills when memory runs short, so the
    memory bound holds without a sketch and est equals the true count.
    """
    counts = obs.where(F.col("callsign") != "").groupBy("callsign").agg(
        F.count(F.lit(1)).alias("est")
    )
    top = counts.orderBy(F.desc("est"), F.asc("callsign")).limit(n)
    return ranked(top, [F.desc("est"), F.asc("callsign")], "rank").select("rank", "callsign", "est")


def approx_distinct_aircraft_daily(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hex per local day (HyperLogLog++, relative error `rsd`).

    Below 100 distinct values the count is exact: the sketch is only used for
    dates whose estimate is at least 100; others are counted exactly from the
    (few) distinct hex values of that date.
    """
    # Stored once: the estimate and the exact counts read the same rows.
    keyed = obs.where(F.col("hex") != "").select("date", "hex").checkpoint()
    est = keyed.groupBy("date").agg(F.approx_count_distinct("hex", rsd).alias("est"))
    small_dates = est.where(F.col("est") < 200).select("date")
    exact = (
        keyed.join(F.broadcast(small_dates), "date", "left_semi")
        .groupBy("date")
        .agg(F.countDistinct("hex").alias("exact"))
    )
    return est.join(exact, "date", "left").select(
        "date", F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("aircraft")
    )


def approx_altitude_percentiles(accepted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per aircraft type (stripped, upper-cased): exact count, approximate p50 and p95 altitude."""
    t = F.upper(strip_ws(F.col("aircraft_type")))
    return (
        accepted.where(F.col("altitude").isNotNull())
        .withColumn("aircraft_type", t)
        .where(F.col("aircraft_type") != "")
        .groupBy("aircraft_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("altitude", [0.5, 0.95], accuracy).alias("_p"),
        )
        .select(
            "aircraft_type", "n",
            F.col("_p")[0].cast("int").alias("p50"), F.col("_p")[1].cast("int").alias("p95"),
        )
    )
