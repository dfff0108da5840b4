"""The day's flight table with routes, its drill-downs, airports and the display board.

Lists are numbered newest first, minute by minute, so no task holds a whole
day or a whole airline.  Routes come from the route cache by exact callsign: the cache's
current row applies to every day (no as-of join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import dash_if_blank, local_time
from skytally.functions.ordering import numbered_by_time, ranked
from skytally.operators import traffic as TR


def _newest_first(flights: DataFrame, key: str) -> DataFrame:
    return numbered_by_time(flights, [key], "first_seen", ["callsign"])


ROUTE_DISPLAY = ["origin_iata", "origin_name", "destination_iata", "destination_name"]


def _routes(cache: DataFrame) -> DataFrame:
    return cache.select("callsign", *ROUTE_DISPLAY)


def day_flights_with_routes(s: DataFrame, cache: DataFrame, day) -> DataFrame:
    """The day's sightings left-joined to their cached route."""
    return TR.on_day(s, day).join(_routes(cache), "callsign", "left")


def flights_for_day(s: DataFrame, cache: DataFrame, day) -> DataFrame:
    """All flights of a day with route, numbered newest first."""
    return _newest_first(day_flights_with_routes(s, cache, day), "date").select(
        "row_no", "callsign", "icao_hex", "airline", "aircraft_type", "first_seen", "last_seen",
        "max_altitude", "distance_nm", "squawk", "origin_iata", "destination_iata", "origin_name",
        "destination_name",
    )


def _drill_down(s: DataFrame, cache: DataFrame, day, key: str, top: DataFrame) -> DataFrame:
    # `top` holds at most n keys, so broadcasting it is bounded.
    picked = TR.on_day(s, day).join(F.broadcast(top.select(key)), key, "left_semi")
    with_route = picked.join(_routes(cache), "callsign", "left")
    return _newest_first(with_route, key)


def flights_by_type(s: DataFrame, cache: DataFrame, day, n: int = 10) -> DataFrame:
    """For each of the day's top-n aircraft types, its flights with route, newest first."""
    top = TR.top_types(s, day, n)
    return _drill_down(s, cache, day, "aircraft_type", top).select(
        "aircraft_type", "row_no", "callsign", "first_seen", "distance_nm", "airline", *ROUTE_DISPLAY
    )


def flights_by_airline(s: DataFrame, cache: DataFrame, day, n: int = 10) -> DataFrame:
    """For each of the day's top-n airlines, its flights with route, newest first."""
    top = TR.top_airlines(s, day, n)
    return _drill_down(s, cache, day, "airline", top).select(
        "airline", "row_no", "callsign", "aircraft_type", "first_seen", "distance_nm", *ROUTE_DISPLAY
    )


def airport_movements(s: DataFrame, cache: DataFrame, day) -> DataFrame:
    """Every non-null origin and destination of the day's cached routes, one row each."""
    joined = TR.on_day(s, day).join(_routes(cache), "callsign")
    moves = joined.select(
        "callsign",
        F.inline(
            F.array(
                F.struct(F.lit("origin").alias("role"), F.col("origin_iata").alias("code"),
                         F.col("origin_name").alias("name")),
                F.struct(F.lit("destination").alias("role"), F.col("destination_iata").alias("code"),
                         F.col("destination_name").alias("name")),
            )
        ),
    )
    return moves.where(F.col("code").isNotNull())


def top_airports(s: DataFrame, cache: DataFrame, day, n: int = 10) -> DataFrame:
    """The day's busiest airports by movements, counted per (code, name)."""
    counts = airport_movements(s, cache, day).groupBy("code", "name").agg(
        F.count(F.lit(1)).alias("movements")
    )
    order = [F.desc("movements"), F.asc("code"), F.asc_nulls_first("name")]
    return ranked(counts.orderBy(*order).limit(n), order).select("rank", "code", "name", "movements")


def flights_by_airport(s: DataFrame, cache: DataFrame, day, n: int = 10) -> DataFrame:
    """For each top airport code, the day's flights from or to it; a round trip is listed once.

    The OR of origin and destination becomes an equi-join: each flight is
    exploded into its distinct codes and semi-joined to the (at most n) codes.
    """
    codes = top_airports(s, cache, day, n).select("code").distinct()
    flights = TR.on_day(s, day).join(_routes(cache), "callsign")
    per_code = flights.withColumn(
        "code", F.explode(F.array_distinct(F.array("origin_iata", "destination_iata")))
    ).join(F.broadcast(codes), "code", "left_semi")
    return _newest_first(per_code, "code").select(
        "code", "row_no", "callsign", "aircraft_type", "first_seen", "distance_nm", "airline",
        *ROUTE_DISPLAY,
    )


def route_pairs_top(s: DataFrame, cache: DataFrame, day, n: int = 10) -> DataFrame:
    """The day's most frequent (origin, destination) pairs among flights with a cached route."""
    pairs = (
        TR.on_day(s, day)
        .join(_routes(cache), "callsign")
        .where(F.col("origin_iata").isNotNull() & F.col("destination_iata").isNotNull())
        .groupBy("origin_iata", "destination_iata")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    order = [F.desc("flights"), F.asc("origin_iata"), F.asc("destination_iata")]
    return ranked(pairs.orderBy(*order).limit(n), order).select(
        "rank", "origin_iata", "destination_iata", "flights"
    )


BOARD_CELLS = [
    "callsign", "airline_text", "type_text", "route", "first_time", "last_time", "altitude",
    "distance", "squawk_text",
]


def flight_board(flights: DataFrame, tz: str) -> DataFrame:
    """Display form of `flights_for_day`: route arrow, local HH:mm, rounded range, dashes."""
    o, d = F.col("origin_iata"), F.col("destination_iata")
    has_route = o.isNotNull() & (o != "") & d.isNotNull() & (d != "")
    alt, dist = F.col("max_altitude"), F.col("distance_nm")
    return flights.select(
        "callsign",
        "row_no",
        dash_if_blank("airline").alias("airline_text"),
        dash_if_blank("aircraft_type").alias("type_text"),
        F.when(has_route, F.concat(o, F.lit(" → "), d)).otherwise(F.lit("-")).alias("route"),
        F.date_format(local_time("first_seen", tz), "HH:mm").alias("first_time"),
        F.date_format(local_time("last_seen", tz), "HH:mm").alias("last_time"),
        F.when(alt.isNull() | (alt == 0), F.lit("-")).otherwise(alt.cast("string")).alias("altitude"),
        F.when(dist.isNull() | (dist == 0), F.lit("-"))
        .otherwise(F.round(dist, 1).cast("decimal(20,1)").cast("string"))
        .alias("distance"),
        dash_if_blank("squawk").alias("squawk_text"),
    )


def search_flights(board: DataFrame, text: str) -> DataFrame:
    """Board rows where any displayed cell contains `text`, ignoring case; '' keeps all."""
    if not text:
        return board
    needle = F.lit(text.lower())
    hit = F.exists(F.array(*[F.col(c) for c in BOARD_CELLS]), lambda c: F.contains(F.lower(c), needle))
    return board.where(hit)


def airport_daily_trend(s: DataFrame, cache: DataFrame) -> DataFrame:
    """Movements per airport code and local day over the whole history (origin and destination).

    The trend behind the single-day airport ranking; route columns come from
    the current cache row of each callsign, as in the day's report.
    """
    joined = s.select("date", "callsign").join(
        cache.select("callsign", "origin_iata", "destination_iata"), "callsign"
    )
    moves = joined.select(
        "date",
        F.inline(
            F.array(
                F.struct(F.lit("origin").alias("role"), F.col("origin_iata").alias("code")),
                F.struct(F.lit("destination").alias("role"), F.col("destination_iata").alias("code")),
            )
        ),
    ).where(F.col("code").isNotNull())
    return moves.groupBy("code", "date").agg(
        F.count(F.lit(1)).alias("movements"),
        F.count_if(F.col("role") == "origin").alias("departures"),
        F.count_if(F.col("role") == "destination").alias("arrivals"),
    )
