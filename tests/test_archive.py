"""Reports from stored sightings: no snapshots are needed, and every day equals its own report."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from skytally.plans import queries as Q
from skytally.plans import report as R
from skytally.plans import store
from skytally.plans.inputs import Inputs
from skytally.sources.tables import read_table


def test_archive_equals_the_single_days(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="reports-")
    Inputs(spark, sf0001).store_sightings(f"{folder}/sightings/Europe-Berlin")
    read_table(spark, sf0001, "route_cache").write.parquet(f"{folder}/route_cache.parquet")
    out = os.path.join(folder, "out")
    archive = R.report_archive(spark, folder, out=out).collect()
    assert sum(r.flights for r in archive if r.section == "total") == Q.build_sightings(spark, sf0001).count()
    day = max(r.date for r in archive)
    for section, query in (("airline", Q.top_airlines), ("aircraft_type", Q.top_types), ("airport", Q.top_airports)):
        found = [(r.rank, r.label, *([r.name] if section == "airport" else []), r.flights) for r in archive if (r.date, r.section) == (day, section)]
        assert sorted(found) == [tuple(r) for r in query(spark, folder, str(day)).collect()]
    # One day alone is published again, with one sighting less; all others stay.
    fewer = Inputs(spark, folder).sightings().where((F.col("date") != day) | (F.col("callsign") != F.lit(_a_callsign(spark, folder, day))))
    R.publish_reports(spark, fewer, read_table(spark, folder, "route_cache"), f"{out}/reports", days=[str(day)])
    again = store.read_days(spark, f"{out}/reports", R.ARCHIVE_SCHEMA).collect()
    total = lambda rows: {r.date: r.flights for r in rows if r.section == "total"}
    assert total(again) == total(archive) | {day: total(archive)[day] - 1}


def _a_callsign(spark, folder, day):
    return Inputs(spark, folder).sightings().where(F.col("date") == day).agg(F.min("callsign")).first()[0]
