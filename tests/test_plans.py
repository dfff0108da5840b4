"""Physical plans: no per-row Python, filters reach the scan, limits are pushed below shuffles."""

from __future__ import annotations

import os
import tempfile

from skytally.operators import traffic as TR
from skytally.plans import queries as Q
from skytally.plans.inputs import Inputs
from skytally.sources.legacy import read_sightings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_reports_run_without_python(spark, sf0001):
    for job in (Q.build_sightings, Q.top_airlines, Q.hourly_profile, Q.flights_for_day, Q.match_rules,
                Q.feed_health_daily, Q.refresh_route_cache):
        plan = _plan(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_snapshots_are_parsed_once(spark, sf0001):
    plan = _plan(Q.build_sightings(spark, sf0001))
    # One parser each for the body, the list of its elements and a single element.
    assert plan.count("from_json") == 3


def test_day_filter_prunes_stored_sightings(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="sightings-"), "s")
    Inputs(spark, sf0001).sightings().write.partitionBy("date").parquet(out)
    plan = _plan(TR.top_airlines(read_sightings(spark, out), "2026-03-31"))
    assert "PartitionFilters: [isnotnull(date" in plan and "2026-03-31" in plan.split("PartitionFilters")[1]


def test_track_limit_runs_before_the_shuffle(spark, sf0001):
    plan = _plan(Q.track_points(spark, sf0001))
    assert plan.count("WindowGroupLimit") == 2


def test_rules_are_found_by_hash(spark, sf0001):
    plan = _plan(Q.match_rules(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_flight_lists_are_not_numbered_in_one_task(spark, sf0001):
    for job in (Q.flights_for_day, Q.flight_board):
        assert "SinglePartition" not in _plan(job(spark, sf0001)), job.__name__


def test_sightings_aggregate_partially_before_shuffle(spark, sf0001):
    plan = _plan(Q.build_sightings(spark, sf0001))
    assert "partial_min(first" in plan
