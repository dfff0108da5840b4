"""Streaming jobs over a data folder, run once over everything available.

Each function streams the folder's delivered documents (`snapshot_docs*.parquet`)
through a job with `availableNow`, writing into a fresh run folder under the
shared root (`spark.checkpoint.dir`), and returns the resulting table read back.
The same jobs run continuously with `once=False`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import store
from skytally.plans.inputs import Inputs
from skytally.plans.settings import DEFAULT_TZ
from skytally.streaming import jobs as J
from skytally.streaming.sources import delivery_stream


def _run(spark: SparkSession, folder: str, job: str, steps, tz: str = DEFAULT_TZ, with_alerts: bool = False,
         with_routes: bool = False) -> J.Tables:
    i = Inputs(spark, folder, tz)
    t = J.Tables(store.run_folder(spark, job), job)
    ref = J.Reference(receivers=i.table("receivers"), tz=tz)
    if with_alerts:
        # Re-read at every batch, so rule edits apply from the next batch on.
        ref.rules = lambda: Inputs(spark, folder, tz).table("alert_rules")
        ref.history = i.table("alert_history")
    if with_routes:
        ref.route_cache = i.table("route_cache")
        ref.route_replies = i.table("route_replies")
    J.run_collector(spark, delivery_stream(spark, folder), t, ref, steps)
    return t


def stream_observations(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Normalised observations of streamed documents, each document once."""
    t = _run(spark, folder, "stream_observations", ("observations",), tz)
    return J.read_observations_store(spark, t)


def stream_sightings(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily sightings kept current by the stream (late files merge into their own day)."""
    t = _run(spark, folder, "stream_sightings", ("sightings",), tz)
    return J.read_sightings_store(spark, t)


def stream_positions(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The rolling two-hour position log maintained by the stream."""
    t = _run(spark, folder, "stream_positions", ("positions",), tz)
    return J.read_positions_store(spark, t, hours=2)


def stream_live_aircraft(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The live view at the newest document clock, from the streamed sightings."""
    t = _run(spark, folder, "stream_live_aircraft", ("sightings",), tz)
    return J.live_view(spark, t, tz)


def stream_emergency_squawks(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The per-day emergency squawk list kept current by the stream."""
    t = _run(spark, folder, "stream_emergency_squawks", ("emergencies",), tz)
    return J.read_emergencies(spark, t)


def stream_route_refresh(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The route cache after refreshing each micro-batch's stale callsigns at its batch time."""
    t = _run(spark, folder, "stream_route_refresh", ("routes",), tz, with_routes=True)
    ref = J.Reference(receivers=None, route_cache=Inputs(spark, folder).table("route_cache"))
    return J.read_route_cache(spark, t, ref)


def collect_snapshots(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The collector: alerts, route refresh, sightings, positions per batch; returns the sightings."""
    t = _run(spark, folder, "collect_snapshots", J.STEPS_ALL, tz, with_alerts=True, with_routes=True)
    return J.read_sightings_store(spark, t)


def stream_alerts(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, minutes: int = 30) -> DataFrame:
    """Alerts fired as documents arrive, each judged by the rules of its time and its key's last alert."""
    t = J.Tables(store.run_folder(spark, "stream_alerts"), "stream_alerts")
    ref = J.Reference(receivers=None, rules=lambda: Inputs(spark, folder, tz).table("alert_rules"), tz=tz, cooldown_minutes=minutes)
    J.run_collector(spark, delivery_stream(spark, folder), t, ref, ("fired",))
    return J.read_fired(spark, t)
