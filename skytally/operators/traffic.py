"""Traffic reports over sightings: tops, rarities, summaries, hourly and rolling series.

All functions take the sightings table (see `operators.sightings`).  Day
filters on `date` prune partitions of a stored, date-partitioned table, and
when sightings are computed on the fly Catalyst pushes them below the roll-up.
Times of day are local (`tz`); instants (`as_of`) are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import local_date, local_time
from skytally.functions.ordering import ranked


def ts(value) -> Column:
    """A timestamp literal from 'yyyy-MM-dd HH:mm:ss' text (UTC) or a datetime."""
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def day_lit(value) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def today(as_of, tz: str) -> Column:
    """Local date of `as_of`."""
    return local_date(ts(as_of), tz)


def _top(df: DataFrame, key: str, n: int, out: str = "flights") -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    order = [F.desc(out), F.asc(key)]
    return ranked(counts.orderBy(*order).limit(n), order).select("rank", key, out)


def _rare(df: DataFrame, key: str, max_count: int, n: int) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("flights"))
    order = [F.asc("flights"), F.asc(key)]
    rare = counts.where(F.col("flights") <= max_count).orderBy(*order).limit(n)
    return ranked(rare, order).select("rank", key, "flights")


def with_airline(s: DataFrame) -> DataFrame:
    return s.where(F.col("airline").isNotNull())


def with_type(s: DataFrame) -> DataFrame:
    return s.where(F.col("aircraft_type").isNotNull() & (F.col("aircraft_type") != ""))


def on_day(s: DataFrame, day) -> DataFrame:
    return s.where(F.col("date") == day_lit(day))


def top_airlines(s: DataFrame, day, n: int = 10) -> DataFrame:
    """The day's n most frequent airlines (count desc, airline asc)."""
    return _top(with_airline(on_day(s, day)), "airline", n)


def top_types(s: DataFrame, day, n: int = 10) -> DataFrame:
    """The day's n most frequent aircraft types (as stored, case-sensitive)."""
    return _top(with_type(on_day(s, day)), "aircraft_type", n)


def rare_airlines(s: DataFrame, max_count: int = 3, n: int = 5) -> DataFrame:
    """All-time airlines seen at most `max_count` times, fewest first."""
    return _rare(with_airline(s), "airline", max_count, n)


def rare_types(s: DataFrame, max_count: int = 3, n: int = 5) -> DataFrame:
    """All-time rarest aircraft types with the callsigns that flew them.

    The callsign lists are built only for the n selected types (a semi-join to
    at most n keys), so common types never build a list.
    """
    typed = with_type(s)
    rare = _rare(typed, "aircraft_type", max_count, n)
    lists = (
        typed.join(F.broadcast(rare.select("aircraft_type")), "aircraft_type", "left_semi")
        .groupBy("aircraft_type")
        .agg(F.array_join(F.array_sort(F.collect_list("callsign")), ", ").alias("callsigns"))
    )
    return rare.join(lists, "aircraft_type").select("rank", "aircraft_type", "flights", "callsigns")


def day_summary(s: DataFrame, day) -> DataFrame:
    """Flights of the day and the largest range (one decimal, 0.0 when none)."""
    d = on_day(s, day)
    return d.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.coalesce(F.round(F.max("distance_nm"), 1), F.lit(0.0)).alias("max_distance_nm"),
    ).select(day_lit(day).alias("day"), "total_flights", "max_distance_nm")


def overall_summary(s: DataFrame) -> DataFrame:
    """Total flights, days with traffic, average per day, first and last date."""
    return s.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.countDistinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        "total_flights",
        "days",
        F.coalesce(F.round(F.try_divide(F.col("total_flights"), F.col("days")), 1), F.lit(0.0))
        .cast("double")
        .alias("avg_per_day"),
        "first_date",
        "last_date",
    )


def available_dates(s: DataFrame) -> DataFrame:
    """Dates with sightings, newest first (rank 1 = newest)."""
    per_day = s.groupBy("date").agg(F.count(F.lit(1)).alias("n_flights"))
    return ranked(per_day, [F.desc("date")]).select("rank", "date", "n_flights")


def flights_per_day(s: DataFrame, as_of, tz: str, days: int = 14) -> DataFrame:
    """Flights per date from `days` days before the local date of as_of (empty days omitted)."""
    return (
        s.where(F.col("date") >= F.date_sub(today(as_of, tz), days))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def _hours(spark) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))


def hourly_baseline(s: DataFrame, as_of, tz: str) -> DataFrame:
    """Average flights per local hour of first_seen over past days that had traffic in it."""
    past = s.where(F.col("date") < today(as_of, tz)).withColumn(
        "hour", F.hour(local_time("first_seen", tz))
    )
    per_hour = past.groupBy("hour").agg(
        F.round(F.count(F.lit(1)) / F.countDistinct("date"), 1).alias("avg_flights")
    )
    return (
        _hours(s.sparkSession)
        .join(F.broadcast(per_hour), "hour", "left")
        .select("hour", F.coalesce(F.col("avg_flights"), F.lit(0.0)).alias("avg_flights"))
    )


def hourly_profile(s: DataFrame, day, as_of, tz: str) -> DataFrame:
    """Actual flights per local hour of `day` beside the baseline at `as_of`."""
    actual = (
        on_day(s, day)
        .groupBy(F.hour(local_time("first_seen", tz)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    base = hourly_baseline(s, as_of, tz)
    return base.join(F.broadcast(actual), "hour", "left").select(
        "hour",
        F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
        F.col("avg_flights").alias("expected"),
    )


def traffic_vs_baseline(s: DataFrame, day, as_of, tz: str) -> DataFrame:
    """Hourly actual vs expected with difference, ratio and an above-baseline flag."""
    p = hourly_profile(s, day, as_of, tz)
    return p.select(
        "hour",
        "actual",
        "expected",
        (F.col("actual") - F.col("expected")).alias("difference"),
        F.when(F.col("expected") != 0, F.col("actual") / F.col("expected")).alias("ratio"),
        (F.col("actual") > F.col("expected")).alias("above"),
    )


def _rolling(s: DataFrame, key: str, as_of, tz: str, n: int) -> DataFrame:
    """Hourly counts over the 24 local clock hours ending with the hour of as_of, top-n keys.

    The window is the last 24 hours as instants; sightings in the part-hour
    before the axis count for the ranking only.  The axis and the buckets are
    local wall-clock hour starts.
    """
    asof = ts(as_of)
    window = s.where(F.col("first_seen") >= asof - F.expr("INTERVAL 24 HOURS")).withColumn(
        "hour_start", F.date_trunc("hour", local_time("first_seen", tz))
    )
    window = window.select(key, "hour_start")
    counts = window.groupBy(key, "hour_start").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(key).agg(F.sum("n").alias("total"))
    order = [F.desc("total"), F.asc(key)]
    top = ranked(totals.orderBy(*order).limit(n), order)
    last_hour = F.date_trunc("hour", local_time(asof, tz))
    # The grid is at most n keys x 24 axis hours, generated per top key.
    grid = top.select(
        "rank", key,
        F.explode(
            F.sequence(last_hour - F.expr("INTERVAL 23 HOURS"), last_hour, F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_start"),
    )
    return grid.join(counts, [key, "hour_start"], "left").select(
        "rank", key, "hour_start", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("flights")
    )


def rolling_airlines(s: DataFrame, as_of, tz: str, n: int = 7) -> DataFrame:
    return _rolling(with_airline(s), "airline", as_of, tz, n)


def rolling_types(s: DataFrame, as_of, tz: str, n: int = 7) -> DataFrame:
    return _rolling(with_type(s), "aircraft_type", as_of, tz, n)


def type_mix_by_airline(s: DataFrame) -> DataFrame:
    """Flights per (airline, type) and their share of the airline's typed flights."""
    from pyspark.sql import Window

    mix = with_type(with_airline(s)).groupBy("airline", "aircraft_type").agg(
        F.count(F.lit(1)).alias("flights")
    )
    return mix.withColumn(
        "share", F.col("flights") / F.sum("flights").over(Window.partitionBy("airline"))
    )


def airline_daily_trend(s: DataFrame) -> DataFrame:
    """Flights per (airline, date) and their share of all flights of that date."""
    per_pair = with_airline(s).groupBy("airline", "date").agg(F.count(F.lit(1)).alias("flights"))
    per_day = s.groupBy("date").agg(F.count(F.lit(1)).alias("_day_total"))
    return per_pair.join(per_day, "date").select(
        "airline", "date", "flights", (F.col("flights") / F.col("_day_total")).alias("share")
    )


def live_aircraft(s: DataFrame, as_of, tz: str, minutes: int = 5, limit: int = 100) -> DataFrame:
    """Sightings of the local day of as_of seen in the last `minutes`, newest first."""
    asof = ts(as_of)
    recent = s.where(
        (F.col("date") == today(as_of, tz))
        & (F.col("last_seen") > asof - F.make_dt_interval(mins=F.lit(minutes)))
    )
    order = [F.desc("last_seen"), F.asc("callsign")]
    return ranked(recent.orderBy(*order).limit(limit), order).select(
        "rank", "callsign", "icao_hex", "airline", "aircraft_type", "last_seen",
        F.col("max_altitude").alias("altitude"), "distance_nm", "squawk",
    )


def flight_durations(s: DataFrame) -> DataFrame:
    """Per airline and local day, how long its flights stayed in sight: extremes, mean and quartiles (never interpolated)."""
    seconds = F.unix_seconds("last_seen") - F.unix_seconds("first_seen")
    quartile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY seconds)").cast("bigint")
    return s.where("airline is not null").withColumn("seconds", seconds).groupBy("airline", "date").agg(
        F.count("*").alias("flights"), F.min("seconds").alias("min_seconds"),
        quartile(0.25).alias("p25_seconds"), quartile(0.5).alias("p50_seconds"), quartile(0.75).alias("p75_seconds"),
        F.max("seconds").alias("max_seconds"), F.avg("seconds").alias("avg_seconds"),
    )
