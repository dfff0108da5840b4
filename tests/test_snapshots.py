"""Snapshot documents: validity, clocks, repeats and observation normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skytally.operators import observations as O
from skytally.sources import snapshots as snap
from tests.builders import T0, aircraft, docs_df, receivers_df, snapshot, ts


def _docs(spark):
    good = snapshot(ts(0), [aircraft(), aircraft(hex_="def456", flight="\t DLH400 \t", alt="ground")])
    rows = [
        (1, 1, "p/a.json", ts(0, T0), good),
        (2, 1, "p/b.json", ts(1), '{"now": 1773144000.0, "aircraft": [{"hex": "a'),  # truncated
        (3, 1, "p/c.json", ts(2), "{}"),
        (4, 1, "p/d.json", ts(3), snapshot(ts(3), [])),
        (5, 1, "p/e.json", ts(4), "<html><body>502</body></html>"),
        (6, 1, "p/f.json", dt.datetime(2026, 3, 10, 12, 9, 7, 900000), snapshot(None, [aircraft()])),
        (7, 1, "p/a.json", ts(9), good),
        (8, 1, "p/g.json", ts(10), ""),
    ]
    return docs_df(spark, rows)


def test_read_snapshots_validity_and_clock(spark):
    got = {r.doc_id: r for r in snap.read_snapshots(snap.documents(_docs(spark))).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 8}  # the repeat of p/a.json is not a document
    assert got[1].valid and got[1].n_aircraft == 2 and not got[1].clock_from_file
    assert not got[2].valid and got[2].n_aircraft == 0 and got[2].clock_from_file
    assert not got[3].valid
    assert got[4].valid and got[4].n_aircraft == 0
    assert not got[5].valid and not got[8].valid
    assert got[6].valid and got[6].clock_from_file
    assert got[6].observed_at == dt.datetime(2026, 3, 10, 12, 9, 7)


def test_snapshot_health(spark):
    got = {r.doc_id: r for r in snap.snapshot_health(snap.documents(_docs(spark))).collect()}
    assert got[1].is_json and got[1].healthy and got[1].n_accepted == 2
    assert not got[2].is_json and not got[2].healthy
    assert got[3].is_json and not got[3].has_aircraft
    assert got[4].healthy and got[4].n_aircraft == 0 and got[4].n_accepted == 0
    assert not got[5].is_json and not got[8].is_json


def test_quarantine_reasons(spark):
    got = {r.doc_id: r.reason for r in snap.quarantine_bad_snapshots(_docs(spark)).collect()}
    assert got == {2: "not_json", 3: "no_aircraft", 5: "not_json", 7: "duplicate_path", 8: "not_json"}


def test_duplicate_deliveries(spark):
    (row,) = snap.duplicate_deliveries(_docs(spark)).collect()
    assert row.path == "p/a.json" and row.deliveries == 2 and row.same_body
    assert (row.first_doc_id, row.last_doc_id) == (1, 7)


def test_observation_normalisation(spark):
    obs = O.parse_observations(snap.documents(_docs(spark)), "UTC")
    rows = {(r.doc_id, r.seq): r for r in obs.collect()}
    second = rows[(1, 1)]
    assert second.callsign == "DLH400" and second.on_ground and second.altitude is None
    assert rows[(1, 0)].callsign == "TST100" and rows[(1, 0)].altitude == 10000


def test_airline_and_range(spark):
    body = snapshot(ts(0), [
        aircraft(flight="DLH400", lat=51.0, lon=10.0),
        aircraft(flight="N1", lat=51.0, lon=10.0),
        aircraft(flight="AB 12", lat=51.0, lon=10.0),
        aircraft(flight="ZZZ1", lat=0, lon=10.0),
    ])
    docs = docs_df(spark, [(1, 1, "p/x.json", T0, body)])
    acc = O.accepted_observations(snap.documents(docs), receivers_df(spark), "UTC").collect()
    by = {r.callsign: r for r in acc}
    assert set(by) == {"DLH400", "N1", "AB 12"}  # a zero latitude is missing
    assert by["DLH400"].airline == "DLH" and by["N1"].airline is None and by["AB 12"].airline == "AB"
    assert round(by["DLH400"].distance_nm, 4) == 60.0405


def test_range_is_null_without_receiver_position(spark):
    body = snapshot(ts(0), [aircraft()])
    docs = docs_df(spark, [(1, 7, "p/x.json", T0, body)])
    rx = receivers_df(spark, [(7, "unset", 0.0, 10.0, T0)])
    (row,) = O.accepted_observations(snap.documents(docs), rx, "UTC").collect()
    assert row.distance_nm is None


def test_late_files(spark):
    body = snapshot(ts(0), [aircraft()])
    docs = docs_df(spark, [(1, 1, "p/l.json", ts(11), body), (2, 1, "p/m.json", ts(5), snapshot(ts(0), []))])
    (row,) = snap.late_files(snap.documents(docs), "10 minutes", "UTC").collect()
    assert row.doc_id == 1 and row.delay_seconds == 660


def test_one_bad_element_leaves_the_others(spark):
    """Made-up snapshot whose first element is no object."""
    docs = spark.sql("select 1L doc_id, 1L receiver_id, 'p' path, timestamp'2026-03-02' file_time, '{\"aircraft\":[5,{\"hex\":\"z\"}]}' body")
    row = snap.with_parsed_body(docs).first()
    assert (row.valid, row.n_aircraft, row.aircraft[1].hex) == (True, 2, "z")


def test_file_ids_of_one_second_stay_apart(spark):
    assert spark.range(20_000).select(snap.file_id(F.concat(F.lit("s3://b/"), "id"))).distinct().count() == 20_000
