"""Traffic reports, flight drill-downs, routes and tracks on hand-built tables (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from skytally.operators import flights as FL
from skytally.operators import routes as RT
from skytally.operators import tracks as TK
from skytally.operators import traffic as TR
from skytally.plans import queries as Q
from skytally.schemas import ROUTE_FIELDS, TABLES
from tests.builders import cache_df

SIGHTING = (
    "date DATE, callsign STRING, icao_hex STRING, airline STRING, aircraft_type STRING, "
    "first_seen TIMESTAMP, last_seen TIMESTAMP, min_altitude INT, max_altitude INT, "
    "distance_nm DOUBLE, squawk STRING"
)


def _s(spark, rows):
    full = []
    for cs, first, airline, typ in rows:
        full.append((first.date(), cs, "abc", airline, typ, first, first + dt.timedelta(minutes=30),
                     1000, 30000, 12.34, "1000"))
    return spark.createDataFrame(full, SIGHTING)


def _route(cs, o, d, ok=True, updated=dt.datetime(2026, 3, 31)):
    vals = {f: None for f in ROUTE_FIELDS}
    if ok:
        vals.update(origin_iata=o, origin_name=f"{o} intl", destination_iata=d, destination_name=f"{d} intl")
    return (cs, *[vals[f] for f in ROUTE_FIELDS], updated, ok)


def test_hourly_baseline_divides_by_days_with_traffic(spark):
    rows = [(f"C{i}", dt.datetime(2026, 3, 1, 6, 10 + i), "AAA", "A320") for i in range(4)]
    rows += [("X1", dt.datetime(2026, 3, 2, 9), "AAA", "A320"), ("X2", dt.datetime(2026, 3, 3, 9), "AAA", "A320")]
    base = {r.hour: r.avg_flights for r in TR.hourly_baseline(_s(spark, rows), "2026-03-04 00:00:00", "UTC").collect()}
    assert len(base) == 24 and base[6] == 4.0 and base[9] == 1.0 and base[0] == 0.0


def test_hourly_profile_sums_to_day_total(spark):
    rows = [(f"C{i}", dt.datetime(2026, 3, 5, i % 24, 5), "AAA", "A320") for i in range(30)]
    s = _s(spark, rows)
    prof = TR.hourly_profile(s, "2026-03-05", "2026-03-05 23:59:59", "UTC").collect()
    (day,) = TR.day_summary(s, "2026-03-05").collect()
    assert len(prof) == 24 and sum(r.actual for r in prof) == day.total_flights == 30


def test_rolling_part_hour_counts_for_rank_only(spark):
    as_of = "2026-03-05 12:30:00"
    rows = [("Y1", dt.datetime(2026, 3, 4, 12, 45), "BBB", "B738"), ("Y2", dt.datetime(2026, 3, 4, 12, 50), "BBB", "B738"),
            ("Z1", dt.datetime(2026, 3, 5, 10, 0), "AAA", "A320")]
    got = TR.rolling_airlines(_s(spark, rows), as_of, "UTC").collect()
    assert len(got) == 48
    bbb = [r for r in got if r.airline == "BBB"]
    assert bbb[0].rank == 1 and sum(r.flights for r in bbb) == 0  # both before the first axis hour
    assert sum(r.flights for r in got if r.airline == "AAA") == 1


def test_rare_airlines_threshold(spark):
    rows = [(f"A{i}", dt.datetime(2026, 3, 1 + i, 8), "AAA", "A320") for i in range(3)]
    rows += [(f"B{i}", dt.datetime(2026, 3, 1 + i, 8), "BBB", "A320") for i in range(4)]
    got = [(r.airline, r.flights) for r in TR.rare_airlines(_s(spark, rows)).collect()]
    assert got == [("AAA", 3)]


def test_round_trip_counts_twice_listed_once(spark):
    s = _s(spark, [("RT1", dt.datetime(2026, 3, 31, 8), "RTX", "A320"), ("XX1", dt.datetime(2026, 3, 31, 9), "XXA", "A320")])
    cache = cache_df(spark, [_route("RT1", "DRS", "DRS"), _route("XX1", "DRS", "MUC"), _route("ZZ9", None, None, ok=False)])
    top = {(r.code): r.movements for r in FL.top_airports(s, cache, "2026-03-31").collect()}
    assert top == {"DRS": 3, "MUC": 1}
    drill = [(r.code, r.callsign) for r in FL.flights_by_airport(s, cache, "2026-03-31").collect()]
    assert sorted(drill) == [("DRS", "RT1"), ("DRS", "XX1"), ("MUC", "XX1")]


def test_board_and_search(spark):
    s = _s(spark, [("ORB1", dt.datetime(2026, 3, 31, 8, 5), "ORB", ""), ("KLM2", dt.datetime(2026, 3, 31, 9), None, "B738")])
    cache = cache_df(spark, [_route("ORB1", "AAA", "BBB")])
    board = FL.flight_board(FL.flights_for_day(s, cache, "2026-03-31"), "UTC")
    rows = {r.callsign: r for r in board.collect()}
    assert rows["ORB1"].route == "AAA → BBB" and rows["ORB1"].type_text == "-"
    assert rows["ORB1"].first_time == "08:05" and rows["ORB1"].distance == "12.3"
    assert rows["KLM2"].route == "-" and rows["KLM2"].airline_text == "-"
    assert [r.callsign for r in FL.search_flights(board, "oRb").collect()] == ["ORB1"]
    assert FL.search_flights(board, "").count() == 2


def _reply(i, cs, status, body, at):
    return (i, cs, status, body, at)


def test_parse_route_replies(spark):
    ok = '{"response":{"flightroute":{"origin":{"iata_code":"AAA","name":"A"},"destination":null}}}'
    rows = [
        _reply(1, "C1", 404, '{"response":"unknown callsign"}', dt.datetime(2026, 3, 1)),
        _reply(2, "C2", 200, '{"response":"unknown callsign"}', dt.datetime(2026, 3, 1)),
        _reply(3, "C3", 200, '{"response":{"flightroute":{}}}', dt.datetime(2026, 3, 1)),
        _reply(4, "C4", 200, ok, dt.datetime(2026, 3, 1)),
        _reply(5, "C5", 200, '{"response":{"flightro', dt.datetime(2026, 3, 1)),
        _reply(6, "C6", 200, "", dt.datetime(2026, 3, 1)),
    ]
    replies = spark.createDataFrame(rows, TABLES["route_replies"])
    got = {r.reply_id: r for r in RT.parse_route_replies(replies).collect()}
    assert [got[i].success for i in range(1, 7)] == [False, False, True, True, False, False]
    assert got[4].origin_iata == "AAA" and got[4].destination_iata is None
    outcomes = {r.outcome: r.replies for r in RT.route_reply_outcomes(replies).collect()}
    assert outcomes == {"http_error": 1, "not_found": 1, "partial": 2, "malformed": 2}


def test_stale_callsigns_ttl_boundary(spark):
    as_of = dt.datetime(2026, 3, 31, 12)
    obs = spark.createDataFrame(
        [(c, as_of - dt.timedelta(hours=1)) for c in ("FRESH", "STALE", "NEW")], "callsign STRING, observed_at TIMESTAMP"
    )
    cache = cache_df(spark, [
        _route("FRESH", None, None, ok=False, updated=as_of - dt.timedelta(days=7) + dt.timedelta(seconds=1)),
        _route("STALE", "A", "B", updated=as_of - dt.timedelta(days=7)),
    ])
    got = {r.callsign: r.cached for r in RT.stale_callsigns(obs, cache, as_of).collect()}
    assert got == {"STALE": True, "NEW": False}


def test_failed_refresh_overwrites_good_route(spark):
    as_of = dt.datetime(2026, 3, 31, 12)
    cache = cache_df(spark, [_route("GOOD", "A", "B", updated=dt.datetime(2026, 3, 30))])
    replies = spark.createDataFrame([_reply(1, "good", 500, "oops", as_of - dt.timedelta(hours=2))], TABLES["route_replies"])
    (row,) = RT.merge_route_cache(cache, replies, as_of).collect()
    assert row.callsign == "GOOD" and not row.api_success and row.origin_iata is None


def test_track_keeps_oldest_fifty(spark):
    base = dt.datetime(2026, 3, 31, 11)
    pos = spark.createDataFrame(
        [("TRK1", "abc", 50.0, 10.0, 1000, False, 90.0, 300.0, base + dt.timedelta(minutes=i), i, 0) for i in range(60)]
        + [("TRK1", "abc", 50.0, 10.0, 1000, False, 90.0, 300.0, base - dt.timedelta(hours=1, seconds=1), 99, 0)],
        "callsign STRING, icao_hex STRING, lat DOUBLE, lon DOUBLE, altitude INT, on_ground BOOLEAN, track DOUBLE, "
        "ground_speed DOUBLE, timestamp TIMESTAMP, seq BIGINT, pos INT",
    )
    recent = TK.recent_positions(pos, dt.datetime(2026, 3, 31, 12), 2)
    assert recent.count() == 60  # exactly on the cut-off stays, one second older goes
    pts = TK.track_points(recent).collect()
    assert len(pts) == 50 and max(p.time for p in pts) == base + dt.timedelta(minutes=49)
    newest = TK.track_points(recent, newest=True).collect()
    assert min(p.time for p in newest) == base + dt.timedelta(minutes=10)


def test_live_aircraft_cutoff_is_strict(spark):
    as_of = dt.datetime(2026, 3, 31, 12)
    rows = [(as_of.date(), "A1", "x", "AAA", "A320", as_of, as_of - dt.timedelta(minutes=5), 1, 2, 3.0, "1"),
            (as_of.date(), "A2", "x", "AAA", "A320", as_of, as_of - dt.timedelta(minutes=4), 1, 2, 3.0, "1")]
    got = [r.callsign for r in TR.live_aircraft(spark.createDataFrame(rows, SIGHTING), as_of, "UTC").collect()]
    assert got == ["A2"]


def test_match_log_cooldown_accounts_for_every_match(spark, sf0001):
    """Alerts and suppressed matches add up to the log, and a key's alerts keep their distance."""
    got = Q.cooldown_hot_keys(spark, sf0001).toPandas()
    log = spark.read.parquet(f"{sf0001}/rule_matches.parquet").toPandas().sort_values(["matched_at", "match_id"])
    expected, last = [], {}
    for m in log.itertuples():
        key = (m.rule_id, m.icao_hex)
        if key not in last or m.matched_at - last[key][0] >= pd.Timedelta(minutes=30):
            last[key] = (m.matched_at, len(expected))
            expected.append([m.match_id, 0])
        else:
            expected[last[key][1]][1] += 1
    assert sorted(map(tuple, expected)) == sorted(zip(got.match_id, got.suppressed, strict=True))
