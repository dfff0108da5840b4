"""Scalar column expressions.

Everything here is a composition of built-in Spark functions, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in nautical miles used for great-circle ranges.
EARTH_RADIUS_NM = 3440.065

# Characters removed as outer whitespace: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (not only spaces, unlike `trim`)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def airline_of(callsign) -> Column:
    """Airline designator: the first three characters, stripped; NULL below 3 characters.

    No lookup and no case change, so 'N123AB' gives 'N12' and 'AB 12' gives 'AB'.
    """
    c = _col(callsign)
    return F.when(F.length(c) >= 3, strip_ws(F.substring(c, 1, 3)))


def haversine_nm(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in nautical miles (haversine, atan2 form)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = F.radians(_col(lat2) - _col(lat1))
    dlon = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Clamp rounding overshoot; `least` would turn a NULL input into 1.0.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_NM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial great-circle bearing from point 1 to point 2, degrees in [0, 360)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlon = F.radians(_col(lon2) - _col(lon1))
    y = F.sin(dlon) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlon)
    deg = F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))
    return F.when(deg >= 360.0, F.lit(0.0)).otherwise(deg)


def local_time(ts, tz: str) -> Column:
    """Wall-clock time of an instant in zone `tz` (session time zone is UTC)."""
    return F.from_utc_timestamp(_col(ts), tz)


def local_date(ts, tz: str) -> Column:
    """Calendar date of an instant in zone `tz`."""
    return F.to_date(local_time(ts, tz))


def utc_instant(local_ts, tz: str) -> Column:
    """Inverse of `local_time`: the instant of a wall-clock time in `tz`."""
    return F.to_utc_timestamp(_col(local_ts), tz)


def dash_if_blank(c) -> Column:
    """Display text: the value, or '-' when NULL or empty."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit("-")).otherwise(c)
