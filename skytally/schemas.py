"""Declared schemas for every input table and for the snapshot JSON.

Nothing is ever inferred: every reader passes one of these schemas.
"""

from pyspark.sql import types as T

# One aircraft element of a receiver snapshot.  alt_baro is read as text
# because receivers send either a number or the string "ground".
AIRCRAFT = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("hex", "flight", "t", "squawk", "alt_baro")]
    + [T.StructField(name, T.DoubleType()) for name in ("lat", "lon", "track", "gs")]
)

CORRUPT_FIELD = "_corrupt"

# A receiver snapshot document: {"now": epoch seconds, "aircraft": [...]}.
SNAPSHOT = T.StructType(
    [
        T.StructField("now", T.DoubleType()),
        T.StructField("aircraft", T.ArrayType(AIRCRAFT)),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

# One airport of a route service reply.
AIRPORT = T.StructType(
    [
        T.StructField("iata_code", T.StringType()),
        T.StructField("icao_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_iso_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# A route service reply body.
ROUTE_REPLY = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType(
                [
                    T.StructField(
                        "flightroute",
                        T.StructType(
                            [
                                T.StructField("origin", AIRPORT),
                                T.StructField("destination", AIRPORT),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

ROUTE_FIELDS = [
    f"{side}_{field}"
    for side in ("origin", "destination")
    for field in ("iata", "icao", "name", "country", "lat", "lon")
]

TABLES = {
    "receivers": "receiver_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE, added_at TIMESTAMP",
    "snapshot_docs": "doc_id BIGINT, receiver_id BIGINT, path STRING, file_time TIMESTAMP, body STRING",
    "route_replies": "reply_id BIGINT, callsign STRING, status INT, body STRING, fetched_at TIMESTAMP",
    "route_cache": (
        "callsign STRING, "
        "origin_iata STRING, origin_icao STRING, origin_name STRING, origin_country STRING, "
        "origin_lat DOUBLE, origin_lon DOUBLE, "
        "destination_iata STRING, destination_icao STRING, destination_name STRING, "
        "destination_country STRING, destination_lat DOUBLE, destination_lon DOUBLE, "
        "last_updated TIMESTAMP, api_success BOOLEAN"
    ),
    "alert_rules": (
        "id BIGINT, name STRING, type STRING, value STRING, enabled BOOLEAN, created_at TIMESTAMP"
    ),
    "rule_changes": (
        "change_seq BIGINT, op STRING, id BIGINT, name STRING, type STRING, value STRING, "
        "enabled BOOLEAN, changed_at TIMESTAMP"
    ),
    "rule_matches": "match_id BIGINT, rule_id BIGINT, icao_hex STRING, matched_at TIMESTAMP",
    "alert_history": (
        "rule_id BIGINT, icao_hex STRING, callsign STRING, aircraft_type STRING, squawk STRING, "
        "altitude INT, lat DOUBLE, lon DOUBLE, triggered_at TIMESTAMP, sent_push BOOLEAN, "
        "on_ground BOOLEAN"
    ),
}

# Column order of the stored sightings table (a "flight" is one callsign on one local day).
SIGHTING_COLUMNS = [
    "date", "callsign", "icao_hex", "airline", "aircraft_type", "first_seen", "last_seen",
    "min_altitude", "max_altitude", "distance_nm", "squawk", "ever_on_ground", "altitude_gap",
    "distance_gap", "first_seq", "last_seq",
]
