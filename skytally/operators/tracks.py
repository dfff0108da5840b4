"""Position log, its two-hour expiry, per-callsign tracks and the live snapshot view.

The position log holds one row per accepted observation and is partitioned
by hour, so expiring old points drops whole partitions plus one boundary
filter.  Tracks keep at most `limit` points per callsign; the per-callsign
limit is planned as a window group limit, which trims each map task's rows
before the shuffle, so a hot aircraft does not move all its points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.ordering import ranked_within

POSITION_COLUMNS = [
    "callsign", "icao_hex", "lat", "lon", "altitude", "on_ground", "track", "ground_speed",
    "timestamp", "seq", "pos",
]

POINT = "struct<lat:double,lon:double,alt:int,track:double,gs:double,time:timestamp>"


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def position_log(accepted: DataFrame) -> DataFrame:
    """One position row per accepted observation; nothing is merged or deduplicated."""
    return accepted.select(
        "callsign",
        F.col("hex").alias("icao_hex"),
        "lat", "lon",
        F.when(~F.col("on_ground"), F.col("altitude")).alias("altitude"),
        "on_ground", "track",
        F.col("gs").alias("ground_speed"),
        F.col("observed_at").alias("timestamp"),
        F.col("doc_id").alias("seq"),
        F.col("seq").alias("pos"),
    )


def with_hour(positions: DataFrame) -> DataFrame:
    """Add the UTC `hour` partition column used by the stored position table."""
    return positions.withColumn("hour", F.date_trunc("hour", "timestamp"))


def recent_positions(positions: DataFrame, as_of, hours: int = 2) -> DataFrame:
    """Points with as_of - hours <= timestamp <= as_of (a point on the cut-off stays)."""
    asof = _ts(as_of)
    lo = asof - F.make_dt_interval(hours=F.lit(hours))
    return positions.where((F.col("timestamp") >= lo) & (F.col("timestamp") <= asof))


def track_points(recent: DataFrame, limit: int = 50, newest: bool = False) -> DataFrame:
    """Per callsign, the first (or last, with `newest`) `limit` points by (timestamp, seq, pos)."""
    order = ["timestamp", "seq", "pos"]
    sort = [F.desc(c) for c in order] if newest else [F.asc(c) for c in order]
    kept = ranked_within(recent, ["callsign"], sort, "_k").where(F.col("_k") <= limit)
    numbered = ranked_within(kept, ["callsign"], [F.asc(c) for c in order], "point_no")
    return numbered.select(
        "callsign", "point_no", "lat", "lon", F.col("altitude").alias("alt"), "track",
        F.col("ground_speed").alias("gs"), F.col("timestamp").alias("time"),
    )


def track_arrays(points: DataFrame) -> DataFrame:
    """(callsign, track): each callsign's points as an ordered array (at most `limit` long)."""
    return points.groupBy("callsign").agg(
        F.array_sort(
            F.collect_list(F.struct("point_no", "lat", "lon", "alt", "track", "gs", "time"))
        ).alias("_pts")
    ).select(
        "callsign",
        F.transform(
            "_pts",
            lambda p: F.struct(
                p["lat"].alias("lat"), p["lon"].alias("lon"), p["alt"].alias("alt"),
                p["track"].alias("track"), p["gs"].alias("gs"), p["time"].alias("time"),
            ),
        ).alias("track"),
    )


def latest_documents(documents: DataFrame, as_of) -> DataFrame:
    """Per receiver, the valid document with the greatest (observed_at, doc_id) not after as_of."""
    asof = _ts(as_of)
    # Whole documents go through the aggregation, one per receiver and task, so they are parsed once.
    columns = ["doc_id", "receiver_id", "observed_at", "valid", "aircraft"]
    return (
        documents.where(F.col("valid") & (F.col("observed_at") <= asof))
        .groupBy("receiver_id")
        .agg(F.max_by(F.struct(*columns), F.struct("observed_at", "doc_id")).alias("_latest"))
        .select("_latest.*")
    )


def attach_tracks(latest_obs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each aircraft of the latest snapshots with its callsign's track (NULL when none)."""
    t = tracks.where(F.col("callsign") != "")
    return latest_obs.select("doc_id", "seq", "receiver_id", "hex", "callsign").join(
        t, "callsign", "left"
    ).select("doc_id", "seq", "receiver_id", "hex", "callsign", "track")


def enhanced_snapshot(latest_obs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each receiver's latest snapshot re-emitted as JSON, aircraft in original order.

    Every aircraft with a recent track gets a `track_history` array; aircraft
    without one carry no such field.  Only the normalised fields pass through.
    A snapshot holds at most a few hundred aircraft, so collecting one
    document's elements is bounded.
    """
    history = tracks.where(F.col("callsign") != "").withColumnRenamed("track", "track_history")
    with_track = latest_obs.join(history, "callsign", "left")
    element = F.struct(
        "seq", "hex", F.col("callsign").alias("flight"), F.col("aircraft_type").alias("t"),
        "squawk", F.col("altitude").alias("alt_baro"), "lat", "lon", "track", "gs", "track_history",
    )
    return (
        with_track.groupBy("doc_id", "receiver_id", "observed_at")
        .agg(F.array_sort(F.collect_list(element)).alias("aircraft"))
        .select(
            "doc_id", "receiver_id", "observed_at",
            F.to_json(
                F.struct(
                    F.unix_timestamp("observed_at").cast("double").alias("now"),
                    F.transform("aircraft", lambda a: a.dropFields("seq")).alias("aircraft"),
                )
            ).alias("json"),
        )
    )
