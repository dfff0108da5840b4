"""The scheduled traffic report: every report dataset of one day, written in one run.

Sightings are computed once and written as a date-partitioned table; every
dataset then reads that table (day datasets prune to one partition), rather
than re-deriving sightings from raw snapshots per dataset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.ordering import ranked_within
from skytally.operators import flights as FL
from skytally.operators import routes as RT
from skytally.operators import traffic as TR
from skytally.plans import store
from skytally.plans.inputs import Inputs
from skytally.plans.settings import DEFAULT_AS_OF, DEFAULT_DAY, DEFAULT_TZ
from skytally.sources.legacy import read_sightings


def report_datasets(s: DataFrame, cache: DataFrame, day, as_of, tz: str) -> dict[str, DataFrame]:
    """Every dataset of the day's report, by name."""
    return {
        "day_summary": TR.day_summary(s, day),
        "overall_summary": TR.overall_summary(s),
        "available_dates": TR.available_dates(s),
        "flights_per_day": TR.flights_per_day(s, as_of, tz),
        "top_airlines": TR.top_airlines(s, day),
        "top_types": TR.top_types(s, day),
        "top_airports": FL.top_airports(s, cache, day),
        "rare_airlines": TR.rare_airlines(s),
        "rare_types": TR.rare_types(s),
        "hourly_profile": TR.hourly_profile(s, day, as_of, tz),
        "rolling_airlines": TR.rolling_airlines(s, as_of, tz),
        "rolling_types": TR.rolling_types(s, as_of, tz),
        "flights_for_day": FL.flights_for_day(s, cache, day),
        "flights_by_type": FL.flights_by_type(s, cache, day),
        "flights_by_airline": FL.flights_by_airline(s, cache, day),
        "flights_by_airport": FL.flights_by_airport(s, cache, day),
        "cached_route_count": RT.cached_route_count(cache),
    }


def write_report(spark: SparkSession, sightings: DataFrame, cache: DataFrame, out: str, day, as_of, tz: str) -> DataFrame:
    """Write the sightings table and every report dataset under `out`; return (dataset, rows, path)."""
    sightings.write.mode("overwrite").partitionBy("date").parquet(f"{out}/sightings")
    stored = read_sightings(spark, f"{out}/sightings")
    rows = []
    for name, df in report_datasets(stored, cache, day, as_of, tz).items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "dataset STRING, rows BIGINT, path STRING").orderBy("dataset")


ARCHIVE_SCHEMA = "date DATE, section STRING, rank INT, label STRING, name STRING, flights BIGINT"


def day_reports(s: DataFrame, cache: DataFrame, n: int = 10) -> DataFrame:
    """Every day's number of flights and its top airlines, aircraft types and airports, in one pass over the sightings."""
    entry = lambda section, label, name: F.struct(F.lit(section).alias("section"), label.alias("label"), name.alias("name"))
    nothing = F.lit(None).cast("string")
    own = F.array(entry("total", nothing, nothing), *(entry(c, F.col(c), nothing) for c in ("airline", "aircraft_type")))
    places = F.array(*(entry("airport", F.col(f"{end}_iata"), F.col(f"{end}_name")) for end in ("origin", "destination")))
    entries = s.select("date", F.inline(own)).unionByName(s.join(cache.select("callsign", *FL.ROUTE_DISPLAY), "callsign").select("date", F.inline(places)))
    listed = (F.col("section") == "total") | (F.col("label").isNotNull() & ((F.col("section") != "aircraft_type") | (F.col("label") != "")))
    counts = entries.where(listed).groupBy("date", "section", "label", "name").agg(F.count("*").alias("flights"))
    order = [F.desc("flights"), F.asc("label"), F.asc_nulls_first("name")]
    top = ranked_within(counts, ["date", "section"], order, "rank").where(F.col("rank") <= n)
    return top.select("date", "section", "rank", "label", "name", "flights")


def publish_reports(spark: SparkSession, sightings: DataFrame, cache: DataFrame, table: str, days=None, n: int = 10) -> None:
    """Write the report of every day, or only of `days`, as their newest version in `table`."""
    if days is not None:
        sightings = sightings.where(F.col("date").isin([dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days]))
    store.write_batch(day_reports(sightings, cache, n), table, store.last_batch(spark, table) + 1, ("date",))


def report_archive(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, n: int = 10, out: str | None = None) -> DataFrame:
    """Publish the report of every day on record from stored sightings.

    Sightings that `folder` does not hold are stored first, by date.
    """
    i = Inputs(spark, folder, tz)
    out = out or store.run_folder(spark, "report_archive")
    if not i.has_sightings():
        i.store_sightings(f"{out}/sightings")
    publish_reports(spark, i.sightings(), i.table("route_cache"), f"{out}/reports", n=n)
    return store.read_days(spark, f"{out}/reports", ARCHIVE_SCHEMA)


def daily_report(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, as_of: str = DEFAULT_AS_OF,
                 tz: str = DEFAULT_TZ, out: str | None = None) -> DataFrame:
    """Produce and write the day's report datasets; returns one row per dataset written."""
    i = Inputs(spark, folder, tz)
    target = out or store.run_folder(spark, "daily_report")
    return write_report(spark, i.sightings(), i.table("route_cache"), target, day, as_of, tz)
