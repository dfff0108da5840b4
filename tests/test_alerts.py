"""Rule matching, the cooldown recurrence (against a plain loop), history and rules."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.operators import alerts as AL
from skytally.operators import observations as O
from skytally.operators import rules as RU
from skytally.operators.cooldown import LONG_AGO, fired_events, fired_in_bucket, with_suppressed
from skytally.sources import snapshots as snap
from skytally.sources.tables import read_table
from tests.builders import T0, aircraft, docs_df, history_df, rules_df, snapshot, ts
from skytally.schemas import TABLES


def _obs(spark, minutes, hex_="abc123", flight="DLH400"):
    rows = [
        (i + 1, 1, f"p/{i}.json", ts(m), snapshot(ts(m), [aircraft(hex_=hex_, flight=flight, squawk="7700")]))
        for i, m in enumerate(minutes)
    ]
    return O.parse_observations(snap.documents(docs_df(spark, rows)), "UTC")


def _fire_minutes(rows):
    return sorted(round((r.observed_at - T0).total_seconds() / 60) for r in rows)


def test_match_rules_types_and_case(spark):
    obs = _obs(spark, [0], flight="xdlh400")
    rules = rules_df(spark, [
        (1, "sq", "squawk", "7700", True), (2, "cs", "callsign", "DLH", True),
        (3, "ty", "aircraft_type", "a320", True), (4, "prefix", "aircraft_type", "A32", True),
        (5, "off", "squawk", "7700", False), (6, "alt", "altitude", "0", True),
        (7, "padded", "squawk", " 7700", True), (8, "empty", "callsign", "", True),
    ])
    got = sorted(r.rule_id for r in AL.match_rules(obs, rules).collect())
    assert got == [1, 2, 3, 8]


def test_cooldown_fires_from_last_fired(spark):
    matches = AL.match_rules(_obs(spark, [0, 20, 30, 40, 59, 60]), rules_df(spark, [(1, "sq", "squawk", "7700", True)]))
    assert _fire_minutes(AL.alert_cooldown(matches).collect()) == [0, 30, 60]


def _loop(times, gap=30):
    fired, last = [], None
    for t in sorted(times):
        if last is None or t - last >= gap:
            fired.append(t)
            last = t
    return fired


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=25, unique=True))
def test_cooldown_equals_plain_loop(spark, minutes):
    matches = AL.match_rules(_obs(spark, minutes), rules_df(spark, [(1, "sq", "squawk", "7700", True)]))
    assert _fire_minutes(AL.alert_cooldown(matches).collect()) == _loop(minutes)


def test_history_suppresses_within_window_only(spark):
    matches = AL.match_rules(_obs(spark, [0, 45]), rules_df(spark, [(1, "sq", "squawk", "7700", True)]))
    hist = history_df(spark, [(1, "abc123", ts(-30)), (1, "abc123", ts(30))])
    kept = AL.suppress_recent_matches(matches, hist).collect()
    # Exactly 30 minutes earlier does not suppress; 15 minutes earlier does.
    assert _fire_minutes(kept) == [0]
    logged = AL.alert_log_rows(matches, hist).collect()
    assert _fire_minutes([type("R", (), {"observed_at": r.triggered_at}) for r in logged]) == [0]


def test_alert_log_counts_history_and_earlier_fires(spark):
    matches = AL.match_rules(_obs(spark, [0, 10, 31, 50, 70]), rules_df(spark, [(1, "sq", "squawk", "7700", True)]))
    hist = history_df(spark, [(1, "abc123", ts(-5)), (2, "abc123", ts(0))])
    logged = AL.alert_log_rows(matches, hist).collect()
    assert sorted(round((r.triggered_at - T0).total_seconds() / 60) for r in logged) == [31, 70]


def test_messages_and_outbox(spark):
    rows = [(1, 1, "p/0.json", ts(0), snapshot(ts(0), [{"hex": "abc123", "flight": "TST1  ", "squawk": "7700", "alt_baro": "ground"}]))]
    documents = snap.documents(docs_df(spark, rows))
    obs = O.parse_observations(documents, "UTC")
    rules = rules_df(spark, [(1, "Emergency", "squawk", "7700", True)])
    log = AL.alert_log_rows(AL.match_rules(obs, rules), history_df(spark, []))
    raw = O.normalize(O.explode_aircraft(documents), "UTC", raw=True)
    (msg,) = AL.alert_messages(log, raw, rules, "UTC").collect()
    assert msg.title == "🚨 Alert: Emergency"
    assert msg.body == "Aircraft: TST1 (Unknown)\nICAO: abc123\nSquawk: 7700\nAltitude: ground ft\n\nTriggered: 12:00:00"
    (box,) = AL.alert_outbox(AL.alert_messages(log, raw, rules, "UTC"), log).collect()
    assert box.dedup_key == "1|abc123|2026-03-10 12:00:00" and box.priority == 1
    assert AL.alert_outbox(AL.alert_messages(log, raw, rules, "UTC"), log, enabled=False).count() == 0


def test_alert_totals_cutoff(spark):
    hist = history_df(spark, [(1, "a", ts(0)), (1, "a", ts(-24 * 60)), (9, "b", ts(-60))])
    (row,) = AL.alert_totals(hist, ts(0)).collect()
    assert (row.total, row.last_24h) == (3, 2)


def test_rule_changes(spark):
    rules = rules_df(spark, [(1, "one", "squawk", "7700", True), (2, "two", "callsign", "DLH", True)])
    C = TABLES["rule_changes"]
    changes = spark.createDataFrame([
        (1, "insert", 3, "three", "callsign", "", None, ts(1)),       # rejected: empty value
        (2, "update", 2, None, None, "", None, ts(2)),                # accepted: empty value
        (3, "insert", 1, "dup", "squawk", "7600", None, ts(3)),      # rejected: id present
        (4, "delete", 9, None, None, None, None, ts(4)),             # unknown id: no-op
        (5, "insert", 4, "four", "aircraft_type", "A388", None, ts(5)),
        (6, "update", 4, None, None, None, False, ts(6)),
        (7, "delete", 1, None, None, None, None, ts(7)),
        (8, "insert", 1, "again", "squawk", "7500", None, ts(8)),
        (9, "update", 77, "ghost", None, None, True, ts(9)),          # unknown id: no-op
    ], C)
    got = {r.id: r for r in RU.apply_rule_changes(rules, changes).collect()}
    assert sorted(got) == [1, 2, 4]
    assert got[2].value == "" and got[2].name == "two"
    assert got[4].enabled is False and got[4].created_at == ts(5)
    assert (got[1].name, got[1].value, got[1].enabled, got[1].created_at) == ("again", "7500", True, ts(8))
    rejected = sorted(r.change_seq for r in RU.rejected_inserts(rules, changes).collect())
    assert rejected == [1, 3]


def _loop_with_history(times, stored, gap=30):
    fired = []
    for t in sorted(times):
        if all(t - x >= gap for x in [*fired, *(s for s in stored if s <= t)]):
            fired.append(t)
    return fired


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=300), min_size=1, max_size=60, unique=True),
    st.lists(st.integers(min_value=-40, max_value=300), max_size=8, unique=True),
)
def test_bucket_fold_equals_plain_loop(minutes, stored):
    """Folding bucket after bucket gives the alerts of a loop over all matches."""
    last, fired = LONG_AGO, []
    for bucket in range(-2, 11):
        own = [np.array(sorted(t for t in x if t // 30 == bucket), np.int64) for x in (minutes, stored)]
        t, last = fired_in_bucket(*own, last, 30)
        fired += [] if t is None else [t]
    assert fired == _loop_with_history(minutes, stored)


def test_cooldown_of_a_key_that_never_pauses(spark):
    """Every second of five hours for one key, shared clocks and keys without an address included."""
    events = spark.range(18_000).selectExpr("id as match_id", "1L as rule_id", "'' as hex", "timestamp_seconds(1772409600 + id) as at")
    events = events.unionByName(events.selectExpr("match_id + 100000 as match_id", "rule_id", "cast(null as string) as hex", "at"))
    events = events.unionByName(events.selectExpr("match_id + 1000000 as match_id", "rule_id", "hex", "at"))
    keys = ["rule_id", "hex"]
    fired = fired_events(events, keys, "at", ["match_id"], 30)
    got = sorted((r.match_id, r.suppressed) for r in with_suppressed(fired, events, keys, "at", "match_id", 30).collect())
    assert got == [(start + 1800 * k, 3599) for start in (0, 100_000) for k in range(10)]


def test_sent_push_only_with_receipt(spark):
    hist = history_df(spark, [(1, "abc123", ts(0)), (1, "abc123", ts(40))])
    receipts = spark.createDataFrame([("1|abc123|2026-03-10 12:00:00",)], "dedup_key STRING")
    got = sorted((r.triggered_at, r.sent_push) for r in AL.mark_delivered(hist, receipts).collect())
    assert got == [(ts(0), True), (ts(40), False)]


def test_few_rules_and_many_match_alike(spark, odd_dir, monkeypatch):
    documents = snap.documents(read_table(spark, odd_dir, "snapshot_docs"))
    obs, rules = O.parse_observations(documents), read_table(spark, odd_dir, "alert_rules")
    compared = sorted(map(str, AL.match_rules(obs, rules).collect()))
    monkeypatch.setattr(AL, "COMPARED_RULES", 0)
    assert compared and sorted(map(str, AL.match_rules(obs, rules).collect())) == compared
