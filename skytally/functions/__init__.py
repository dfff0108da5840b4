"""Column expressions shared by the operators (all JVM-side built-ins)."""

from skytally.functions.columns import (
    EARTH_RADIUS_NM,
    airline_of,
    bearing_deg,
    haversine_nm,
    local_date,
    local_time,
    strip_ws,
)

__all__ = [
    "EARTH_RADIUS_NM", "airline_of", "bearing_deg", "haversine_nm", "local_date", "local_time", "strip_ws",
]
