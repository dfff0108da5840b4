"""Read stored sightings of every layout: older files lack distance_nm or squawk.

The reader passes the current schema; Parquet files written before a column
existed return NULL for it, so old and new files read side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SIGHTINGS_SCHEMA = (
    "date DATE, callsign STRING, icao_hex STRING, airline STRING, aircraft_type STRING, "
    "first_seen TIMESTAMP, last_seen TIMESTAMP, min_altitude INT, max_altitude INT, "
    "distance_nm DOUBLE, squawk STRING"
)


def read_sightings(spark: SparkSession, *paths: str) -> DataFrame:
    """Sightings from files of any layout under `paths`, in the current column set."""
    return spark.read.schema(SIGHTINGS_SCHEMA).parquet(*paths)
