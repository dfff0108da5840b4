"""Landed snapshot files, quarantine split and idempotent history appends (content made up for the tests)."""

from __future__ import annotations

import os
import tempfile

from skytally.operators import alerts as AL
from skytally.operators import observations as O
from skytally.schemas import TABLES
from skytally.sources import snapshots as snap
from tests.builders import T0, aircraft, docs_df, snapshot, ts


def test_read_landed_json_files(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    bodies = {
        "a.json": snapshot(ts(0), [aircraft(), aircraft(hex_="def456")]),
        "b.json": '{"now": 1773144000.0, "aircraft": [',
        "c.json": snapshot(None, [aircraft()]),
    }
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    docs = snap.read_snapshot_files(spark, folder, receiver_id=1)
    assert docs.count() == 3 and docs.select("doc_id").distinct().count() == 3
    documents = snap.documents(docs)
    assert documents.where("valid").count() == 2
    assert O.parse_observations(documents, "UTC").count() == 3


def test_split_quarantine_passes_the_rest_on(spark):
    good = snapshot(ts(0), [aircraft()])
    docs = docs_df(spark, [(1, 1, "p/a", T0, good), (2, 1, "p/a", ts(1), good), (3, 1, "p/b", ts(2), "oops")])
    qdir = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "q")
    usable = snap.split_quarantine(docs, qdir)
    assert [r.doc_id for r in usable.collect()] == [1]
    assert sorted((r.doc_id, r.reason) for r in spark.read.parquet(qdir).collect()) == [
        (2, "duplicate_path"), (3, "not_json")]


def test_history_append_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "h")
    rows = spark.createDataFrame(
        [(1, "abc", "CS1", "A320", "7700", 1000, 50.0, 10.0, T0, False, False)], TABLES["alert_history"]
    )
    AL.append_history(rows, path)
    AL.append_history(rows, path, existing=spark.read.parquet(path))
    assert spark.read.parquet(path).count() == 1
