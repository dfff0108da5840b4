"""Latest snapshots with embedded tracks."""

from __future__ import annotations

import json

from skytally.plans import queries as Q


def test_attach_tracks_null_without_points(spark, sf0001):
    rows = Q.attach_tracks(spark, sf0001).collect()
    assert rows
    for r in rows:
        if r.callsign == "":
            assert r.track is None
        if r.track is not None:
            assert 0 < len(r.track) <= 50
            times = [p.time for p in r.track]
            assert times == sorted(times)
    # One latest document per receiver.
    per_receiver = {}
    for r in rows:
        per_receiver.setdefault(r.receiver_id, set()).add(r.doc_id)
    assert all(len(d) == 1 for d in per_receiver.values())


def test_enhanced_snapshot_keeps_order_and_embeds_tracks(spark, sf0001):
    snaps = Q.enhanced_snapshot(spark, sf0001).collect()
    tracks = {(r.doc_id, r.seq): r for r in Q.attach_tracks(spark, sf0001).collect()}
    assert snaps
    for s in snaps:
        doc = json.loads(s.json)
        assert "now" in doc
        for seq, a in enumerate(doc["aircraft"]):
            expected = tracks[(s.doc_id, seq)]
            assert a.get("hex", "") == expected.hex
            assert ("track_history" in a) == (expected.track is not None)
