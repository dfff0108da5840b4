"""Versioned table writes and the lookup ledger (the fetcher is a stub made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from skytally.operators import alerts as AL
from skytally.operators import observations as O
from skytally.operators import route_history as RH
from skytally.operators import sightings as S
from skytally.plans import maintenance as M
from skytally.plans import store
from skytally.schemas import TABLES
from skytally.sources import snapshots as snap
from skytally.streaming import jobs as J
from tests.builders import aircraft, cache_df, docs_df, history_df, receivers_df, rules_df, snapshot, ts


def test_versions_never_overwrite(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    a = M.write_new_version(spark, spark.range(3), root)
    b = M.write_new_version(spark, spark.range(5), root)
    assert a != b and M.latest_version(spark, root) == b
    assert spark.read.parquet(a).count() == 3 and spark.read.parquet(b).count() == 5


def test_fetch_once_repeats_no_call(spark):
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "calls")
    stale = spark.createDataFrame([("AAA1",), ("BBB2",), ("AAA1",)], "callsign STRING")

    def fetcher(cs):
        if cs == "BBB2":
            raise TimeoutError("made-up failure")
        return 200, '{"response":{"flightroute":{}}}'

    first = {r.callsign: r.status for r in M.fetch_once(spark, stale, fetcher, ledger, "2026-03-31 12:00:00").collect()}
    assert first == {"AAA1": 200, "BBB2": None}

    def must_not_call(cs):
        raise AssertionError("called again")

    again = M.fetch_once(spark, stale, must_not_call, ledger, "2026-03-31 12:05:00").collect()
    assert len(again) == 3
    assert spark.read.parquet(ledger).count() == 2


def test_lookups_are_repeated_after_a_week(spark):
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "calls")
    stale = spark.createDataFrame([("AAA1",)], "callsign STRING")
    M.fetch_once(spark, stale, lambda _: (404, "old"), ledger, "2026-03-01 12:00:00")
    assert M.fetch_once(spark, stale, lambda _: (200, "new"), ledger, "2026-03-08 12:00:00").first().body == "new"


RULES = [(1, "emergency", "squawk", "7700", True)]
NO_REPLIES = TABLES["route_replies"]


def snapshots(spark, *minutes):
    """Made-up deliveries, each with the same two aircraft."""
    planes = [aircraft(), aircraft(hex_="def456", flight="OTHER1")]
    return docs_df(spark, [(m, 1, f"p{m}", ts(m), snapshot(ts(m), planes)) for m in minutes])


def listing(root):
    return sorted(os.path.join(d, f) for d, _, files in os.walk(root) for f in files)


def test_upkeep_merges_expires_and_finds_nothing_to_do_again(spark):
    t = J.Tables(tempfile.mkdtemp(prefix="store-"), "upkeep")
    ref = J.Reference(receivers=receivers_df(spark), tz="UTC")
    step = J.collector(spark, t, ref, ("observations", "sightings", "positions"))
    for n, minutes in enumerate([(0, 1), (2, 600)]):
        step(snapshots(spark, *minutes), n)
    store.write_batch(history_df(spark, [(1, "abc123", ts(0))] * 2), t.alert_history, 0)
    store.write_batch(cache_df(spark, []), t.route_cache, 0)
    rules_df(spark, RULES).write.parquet(f"{t.rules}/v=0")
    change = lambda seq, op, id_, **new: (seq, op, id_, new.get("name"), new.get("type"), new.get("value"), None, ts(seq))
    changes = spark.createDataFrame(
        [change(1, "insert", 2, name="new", type="callsign", value="TST"), change(2, "insert", 3, name="", type="callsign", value="X")], TABLES["rule_changes"])
    upkeep = lambda: {r.table_name: (r.rows, r.newest) for r in M.maintain_store(spark, t, changes, spark.createDataFrame([], NO_REPLIES), ts(601)).collect()}
    first = upkeep()
    assert first == {"sightings": (2, ts(600)), "positions": (2, ts(600)), "alert_history": (1, ts(0)), "alert_rules": (2, ts(1)), "route_cache": (2, ts(601))}
    assert store.read_batches(spark, t.rejected_rules, "id long, reason string").first().reason == "missing_field"
    files = listing(t.root)
    assert upkeep() == first and listing(t.root) == files
    step(snapshots(spark, 3, 2000), 2)  # a late file and a new day after the merge
    expected = S.build_sightings(O.accepted_observations(snap.documents(snapshots(spark, 0, 1, 2, 3, 600, 2000)), ref.receivers, "UTC"))
    assert sorted(J.read_sightings_store(spark, t).collect()) == sorted(expected.collect())
    assert store.read_batches(spark, t.positions, J.POSITION_SCHEMA).count() == 6


def test_receipts_count_whenever_they_come_and_only_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="history-"), "alerts")
    M.queue_alerts(spark, history_df(spark, [(1, "aaa", ts(0))]), table)
    new = history_df(spark, [(1, "aaa", ts(0)), (1, "", ts(40)), (2, "bbb", ts(3000))]).withColumn("dedup_key", AL.dedup_key())
    M.queue_alerts(spark, new, table)
    keys = [r.dedup_key for r in M.queued_alerts(spark, table).orderBy("triggered_at").collect()]
    receipts = lambda *k: spark.createDataFrame([(x,) for x in k], "dedup_key string")
    assert M.record_receipts(spark, receipts("unknown", None, keys[2], keys[2]), table) == 1
    assert M.record_receipts(spark, receipts(keys[2], keys[1]), table) == 1
    assert M.record_receipts(spark, receipts(keys[1]), table) == 0
    assert [r.sent_push for r in M.queued_alerts(spark, table).orderBy("triggered_at").collect()] == [False, True, True]
    assert store.read_days(spark, table, M.QUEUED_SCHEMA).where("dedup_key is null and not sent_push").count() == 1


def test_route_history_writes_changes_only(spark, tmp_path):
    table = str(tmp_path / "routes")

    def days(*rows):  # (day, reply_id, origin)
        return spark.createDataFrame([("CS1", dt.date(2026, 3, d), r, dt.datetime(2026, 3, d, 12), o is not None, o, "BER") for d, r, o in rows], RH.HISTORY_SCHEMA)

    def periods():
        found = RH.route_periods(M.read_route_days(spark, table)).orderBy("since").collect()
        return [(r.since.day, r.until and r.until.day, r.origin_iata) for r in found]

    def written():
        last = store.last_batch(spark, table)
        return store.read_pieces(spark, table, RH.HISTORY_SCHEMA, last - 1).count()

    first = [(1, 1, "MUC"), (2, 2, "MUC"), (3, 3, "FRA")]
    M.store_route_history(spark, days(*first), table)
    assert (written(), periods()) == (2, [(1, 3, "MUC"), (3, None, "FRA")])
    M.store_route_history(spark, days(*first), table)
    assert written() == 0
    # A later reply of the third day takes the change back; a failed one clears the route.
    M.store_route_history(spark, days(*first[:2], (3, 4, "MUC"), (5, 5, None)), table)
    assert (written(), periods()) == (2, [(1, 5, "MUC"), (5, None, None)])
