"""Close encounters: pairs of aircraft of one snapshot that are near each other in the air.

The aircraft of a snapshot are put in order of latitude, and each is compared only with those
that follow within the distance that counts as close.  A snapshot's aircraft stay together, so
each is moved once, however many neighbours it has.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import EARTH_RADIUS_NM, haversine_nm, local_date

AIRCRAFT = ["hex", "altitude", "lat", "lon"]
_AIRCRAFT_TYPE = "STRUCT<hex: STRING, altitude: INT, lat: DOUBLE, lon: DOUBLE>"


def _near_pairs_fn(miles: float, feet: int):
    """Pairs of each snapshot's aircraft that may be close; a slight excess is left to the exact test.

    Built by a factory so the function ships to executors by value.
    """
    angle = miles / EARTH_RADIUS_NM
    band = math.degrees(angle) * 1.001
    most = math.sin(min(angle, math.pi) / 2) ** 2 * 1.001

    def near_pairs(batches):
        for batch in batches:
            lists = batch.column("aircraft")
            aircraft = lists.flatten()
            snapshot = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            lat, lon, altitude = (aircraft.field(c).to_numpy(zero_copy_only=False) for c in ("lat", "lon", "altitude"))
            order = np.lexsort((lat, snapshot))
            snapshot, lat, lon, altitude = snapshot[order], lat[order], np.radians(lon[order]), altitude[order].astype("int64")
            phi = np.radians(lat)
            first, step = np.arange(len(order)), 0
            while len(first):
                step += 1
                first = first[first + step < len(order)]
                # Who is out of reach of one aircraft is followed only by others out of reach.
                first = first[(snapshot[first] == snapshot[first + step]) & (lat[first + step] - lat[first] <= band)]
                other = first + step
                part = np.sin((phi[other] - phi[first]) / 2) ** 2
                part += np.cos(phi[first]) * np.cos(phi[other]) * np.sin((lon[other] - lon[first]) / 2) ** 2
                near = (part <= most) & (np.abs(altitude[other] - altitude[first]) < feet)
                if near.any():
                    rows = pa.array(snapshot[first[near]])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("receiver_id").take(rows), batch.column("observed_at").take(rows),
                         aircraft.take(pa.array(order[first[near]])), aircraft.take(pa.array(order[other[near]]))],
                        names=["receiver_id", "observed_at", "x", "y"])

    return near_pairs


def close_encounters(accepted: DataFrame, tz: str, miles: float = 5.0, feet: int = 1000) -> DataFrame:
    """Per pair of aircraft and local day, how often and how closely they met: below `miles` nautical miles and `feet` feet apart.

    Aircraft without an address or altitude take no part.
    """
    entries = accepted.where((F.col("hex") != "") & F.col("altitude").isNotNull())
    snapshots = entries.groupBy("doc_id", "receiver_id", "observed_at").agg(F.collect_list(F.struct(*AIRCRAFT)).alias("aircraft"))
    pairs = snapshots.drop("doc_id").mapInArrow(
        _near_pairs_fn(miles, feet), f"receiver_id BIGINT, observed_at TIMESTAMP, x {_AIRCRAFT_TYPE}, y {_AIRCRAFT_TYPE}")
    ordered = F.col("x.hex") < F.col("y.hex")
    pairs = pairs.where("x.hex != y.hex").select(
        "receiver_id", "observed_at", F.when(ordered, F.col("x")).otherwise(F.col("y")).alias("a"),
        F.when(ordered, F.col("y")).otherwise(F.col("x")).alias("b"))
    pairs = pairs.select("receiver_id", "observed_at", *(F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in AIRCRAFT))
    apart = F.abs(F.col("altitude_a") - F.col("altitude_b"))
    pairs = pairs.withColumn("distance", haversine_nm("lat_a", "lon_a", "lat_b", "lon_b")).where((F.col("distance") < miles) & (apart < feet))
    return pairs.groupBy("hex_a", "hex_b", local_date("observed_at", tz).alias("date")).agg(
        F.count("*").alias("pairs"), F.countDistinct("receiver_id").alias("receivers"),
        F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at"),
        F.min("distance").alias("min_distance_nm"), F.min(apart).alias("min_vertical_ft"),
    )
