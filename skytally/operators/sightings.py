"""Daily sightings: one row per (callsign, local date), the "flight" reports count.

The roll-up is written as one associative, idempotent aggregation over a
"partial" layout, so the same code builds sightings from observations, folds a
new batch into stored sightings (merge), and survives replays:

* first: min of struct(first_seen, first_seq, first_pos, icao_hex, airline, aircraft_type)
* last:  max of struct(last_seen, last_seq, last_pos, squawk)
* alt_lo/alt_hi/dist_hi: min/max over present values, with gap flags kept
  separately, so blanking (NULL when some reading lacked a value) is applied
  only when the final columns are produced.

Observations are ordered by (observed_at, doc_id, seq).  The aggregation runs
partially on the map side, so a hot callsign (one aircraft can be a tenth of
all traffic) is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.schemas import SIGHTING_COLUMNS

KEY = ["callsign", "date"]

# Stored layout of partial sightings (see module docstring).
PARTIAL_SCHEMA = (
    "date DATE, callsign STRING, "
    "first STRUCT<first_seen: TIMESTAMP, first_seq: BIGINT, first_pos: INT, icao_hex: STRING, "
    "airline: STRING, aircraft_type: STRING>, "
    "last STRUCT<last_seen: TIMESTAMP, last_seq: BIGINT, last_pos: INT, squawk: STRING>, "
    "alt_lo INT, alt_hi INT, dist_hi DOUBLE, ever_on_ground BOOLEAN, altitude_gap BOOLEAN, "
    "distance_gap BOOLEAN"
)

PARTIAL_COLUMNS = [
    "date", "callsign", "first", "last", "alt_lo", "alt_hi", "dist_hi",
    "ever_on_ground", "altitude_gap", "distance_gap",
]


def observation_partials(accepted: DataFrame) -> DataFrame:
    """Each accepted observation as a one-row partial sighting."""
    alt = F.when(~F.col("on_ground"), F.col("altitude"))
    return accepted.select(
        "date",
        "callsign",
        F.struct(
            F.col("observed_at").alias("first_seen"),
            F.col("doc_id").alias("first_seq"),
            F.col("seq").alias("first_pos"),
            F.col("hex").alias("icao_hex"),
            F.col("airline"),
            F.col("aircraft_type"),
        ).alias("first"),
        F.struct(
            F.col("observed_at").alias("last_seen"),
            F.col("doc_id").alias("last_seq"),
            F.col("seq").alias("last_pos"),
            F.col("squawk"),
        ).alias("last"),
        alt.alias("alt_lo"),
        alt.alias("alt_hi"),
        F.col("distance_nm").alias("dist_hi"),
        F.col("on_ground").alias("ever_on_ground"),
        (F.col("altitude").isNull() & ~F.col("on_ground")).alias("altitude_gap"),
        F.col("distance_nm").isNull().alias("distance_gap"),
    )


def combine(partials: DataFrame) -> DataFrame:
    """Fold partial sightings per (callsign, date); associative and idempotent."""
    return partials.groupBy(*KEY).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("alt_lo").alias("alt_lo"),
        F.max("alt_hi").alias("alt_hi"),
        F.max("dist_hi").alias("dist_hi"),
        F.bool_or("ever_on_ground").alias("ever_on_ground"),
        F.bool_or("altitude_gap").alias("altitude_gap"),
        F.bool_or("distance_gap").alias("distance_gap"),
    ).select(*PARTIAL_COLUMNS)


def finalize(partials: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Sighting columns from folded partials.

    Unless `skip_nulls`, min/max altitude are NULL when some non-ground
    reading lacked an altitude, and distance is NULL when some reading lacked
    a range.
    """
    blank_alt = F.lit(False) if skip_nulls else F.col("altitude_gap")
    blank_dist = F.lit(False) if skip_nulls else F.col("distance_gap")
    return partials.select(
        "date",
        "callsign",
        F.col("first.icao_hex").alias("icao_hex"),
        F.col("first.airline").alias("airline"),
        F.col("first.aircraft_type").alias("aircraft_type"),
        F.col("first.first_seen").alias("first_seen"),
        F.col("last.last_seen").alias("last_seen"),
        F.when(~blank_alt, F.col("alt_lo")).alias("min_altitude"),
        F.when(~blank_alt, F.col("alt_hi")).alias("max_altitude"),
        F.when(~blank_dist, F.col("dist_hi")).alias("distance_nm"),
        F.col("last.squawk").alias("squawk"),
        "ever_on_ground",
        "altitude_gap",
        "distance_gap",
        F.col("first.first_seq").alias("first_seq"),
        F.col("last.last_seq").alias("last_seq"),
    ).select(*SIGHTING_COLUMNS)


def sighting_partials(accepted: DataFrame) -> DataFrame:
    """Folded partial sightings of accepted observations (the stored layout)."""
    return combine(observation_partials(accepted))


def build_sightings(accepted: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Roll accepted observations up into one sighting per (callsign, local date)."""
    return finalize(sighting_partials(accepted), skip_nulls)


def merge_partials(stored: DataFrame, delta_accepted: DataFrame) -> DataFrame:
    """Stored partials of the dates the delta touches, after folding the delta in.

    Only the touched dates are read from `stored` (the date filter prunes
    partitions of a date-partitioned table); the result replaces exactly those
    dates.  Folding the same delta twice gives the same rows.
    """
    delta = sighting_partials(delta_accepted)
    touched = delta.select("date").distinct()
    # Dates are calendar days, so the touched set is bounded by the calendar.
    old = stored.join(F.broadcast(touched), "date", "left_semi").select(*PARTIAL_COLUMNS)
    return combine(old.unionByName(delta))


def merged_sightings(stored: DataFrame, delta_accepted: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """The whole sightings table after folding a delta into stored partials."""
    merged = merge_partials(stored, delta_accepted)
    untouched = stored.join(F.broadcast(merged.select("date").distinct()), "date", "left_anti")
    return finalize(untouched.select(*PARTIAL_COLUMNS).unionByName(merged), skip_nulls)


def callsign_hex_conflicts(accepted: DataFrame) -> DataFrame:
    """Callsign-days seen under more than one aircraft address."""
    return (
        accepted.groupBy("callsign", "date")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.collect_set("hex").alias("_hexes"),
        )
        .where(F.size("_hexes") > 1)
        .select(
            "callsign",
            "date",
            F.size("_hexes").cast("bigint").alias("n_hexes"),
            F.array_join(F.array_sort("_hexes"), ",").alias("hexes"),
            "observations",
        )
    )


def sighting_quality_daily(sightings: DataFrame) -> DataFrame:
    """Per date: sightings, and how many carry gaps or lack airline, type or squawk."""

    return sightings.groupBy("date").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_if(F.col("altitude_gap")).alias("altitude_gaps"),
        F.count_if(F.col("distance_gap")).alias("distance_gaps"),
        F.count_if(F.col("ever_on_ground")).alias("on_ground"),
        F.count_if(F.col("airline").isNull()).alias("no_airline"),
        F.count_if(F.coalesce(F.col("aircraft_type"), F.lit("")) == "").alias("no_type"),
        F.count_if(F.col("squawk").isNull()).alias("no_squawk"),
    )


def aircraft_activity(sightings: DataFrame) -> DataFrame:
    """Per aircraft address: flights, days, callsigns, first and last seen."""
    return sightings.groupBy("icao_hex").agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct("date").alias("days"),
        F.countDistinct("callsign").alias("callsigns"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
