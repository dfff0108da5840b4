"""Daily roll-up semantics, and merge equal to a roll-up of everything at once."""

from __future__ import annotations

import datetime as dt

from skytally.operators import observations as O
from skytally.operators import sightings as S
from skytally.sources import snapshots as snap
from tests.builders import aircraft, docs_df, receivers_df, snapshot, ts


def _accepted(spark, docs, tz="UTC"):
    return O.accepted_observations(snap.documents(docs), receivers_df(spark), tz)


def _series(spark, elements):
    rows = [(i + 1, 1, f"p/{i}.json", ts(i), snapshot(ts(i), [a])) for i, a in enumerate(elements)]
    return docs_df(spark, rows)


def test_altitude_gap_blanks_min_and_max(spark):
    docs = _series(spark, [aircraft(alt=1000), aircraft(alt=None), aircraft(alt=3000)])
    (row,) = S.build_sightings(_accepted(spark, docs)).collect()
    assert row.min_altitude is None and row.max_altitude is None and row.altitude_gap
    (row,) = S.build_sightings(_accepted(spark, docs), skip_nulls=True).collect()
    assert (row.min_altitude, row.max_altitude) == (1000, 3000)


def test_ground_is_not_a_gap(spark):
    docs = _series(spark, [aircraft(alt="ground"), aircraft(alt=2000), aircraft(alt=500)])
    (row,) = S.build_sightings(_accepted(spark, docs)).collect()
    assert (row.min_altitude, row.max_altitude) == (500, 2000)
    assert row.ever_on_ground and not row.altitude_gap


def test_first_and_last_values(spark):
    docs = _series(spark, [aircraft(t=None, squawk="7700"), aircraft(t="A320", squawk=None)])
    (row,) = S.build_sightings(_accepted(spark, docs)).collect()
    assert row.aircraft_type == "" and row.squawk is None
    assert (row.first_seq, row.last_seq) == (1, 2)


def test_local_midnight_splits_a_flight(spark):
    t1, t2 = dt.datetime(2026, 1, 15, 22, 59), dt.datetime(2026, 1, 15, 23, 1)
    rows = [(1, 1, "p/1.json", t1, snapshot(t1, [aircraft()])), (2, 1, "p/2.json", t2, snapshot(t2, [aircraft()]))]
    got = S.build_sightings(_accepted(spark, docs_df(spark, rows), "Europe/Berlin")).collect()
    assert sorted(str(r.date) for r in got) == ["2026-01-15", "2026-01-16"]


def test_merge_equals_build_for_any_split(spark, sf0001):
    from skytally.sources.tables import read_table

    docs = read_table(spark, sf0001, "snapshot_docs")
    rx = read_table(spark, sf0001, "receivers")

    def acc(d):
        return O.accepted_observations(snap.documents(d), rx, "Europe/Berlin")

    everything = sorted(S.build_sightings(acc(docs)).collect())
    for cut in (10, 30, 50):
        stored = S.sighting_partials(acc(docs.where(f"doc_id <= {cut}")))
        merged = S.merged_sightings(stored, acc(docs.where(f"doc_id > {cut}")))
        assert sorted(merged.collect()) == everything
        # Folding the same delta again changes nothing.
        again = S.merged_sightings(
            S.combine(stored.unionByName(S.sighting_partials(acc(docs.where(f"doc_id > {cut}"))))),
            acc(docs.where(f"doc_id > {cut}")),
        )
        assert sorted(again.collect()) == everything
