"""Flight legs, close encounters and route plausibility on small made-up traffic."""

from __future__ import annotations

import math
import random

from skytally.operators.encounters import close_encounters
from skytally.operators.legs import flight_legs, partial_legs
from skytally.operators.minutes import minute_tracks
from skytally.operators.routes import route_plausibility
from tests.builders import T0, cache_df, ts

SEEN = ("doc_id long, seq int, receiver_id long, observed_at timestamp, date date, hex string, callsign string, altitude int, "
        "lat double, lon double")


def seen(spark, rows):
    """rows: (doc_id, seq, receiver_id, minutes, hex, altitude, lat, lon)."""
    full = [(d, s, r, ts(m), ts(m).date(), h, "CS1", alt, lat, lon) for d, s, r, m, h, alt, lat, lon in rows]
    return spark.createDataFrame(full, SEEN)


def miles(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 3440.065 * math.asin(min(1, math.sqrt(h)))


def test_legs_join_over_hours_and_midnight(spark):
    # An aircraft seen every 20 minutes for 20 hours, then after exactly 30 minutes, then after a longer silence.
    times = [20 * i for i in range(61)] + [1230, 1260.02]
    df = seen(spark, [(i, 0, i % 3, m, "aaa", 1000 + i, 50 + i / 100, 10.0) for i, m in enumerate(times)])
    assert partial_legs(df).count() == 22  # what one task puts in order: a row for each hour, not each observation
    first, second = flight_legs(df, "UTC").orderBy("leg_no").collect()
    assert (first.observations, first.receivers, first.max_altitude, first.date) == (62, 3, 1061, T0.date())
    assert math.isclose(first.flown_nm, miles(50, 10, 50.61, 10), rel_tol=1e-9)
    assert (second.leg_no, second.observations, second.flown_nm, second.first_seen) == (2, 1, 0.0, ts(1260.02))


def test_simultaneous_observations_all_count(spark):
    df = seen(spark, [(1, 0, 1, 0, "", None, 50.0, 10.0), (2, 0, 2, 0, "", None, 50.1, 10.0), (3, 0, 1, 1, "", None, 50.0, 10.0)])
    (leg,) = flight_legs(df, "UTC").collect()
    assert (leg.observations, leg.receivers, leg.max_altitude) == (3, 2, None)
    assert math.isclose(leg.flown_nm, 2 * miles(50, 10, 50.1, 10), rel_tol=1e-9)


def test_encounters_equal_a_pair_loop_everywhere(spark):
    pick = random.Random(2)
    rows = []
    for doc, (lat, lon) in enumerate([(50, 10), (0.01, 0), (60, 180), (-60, -179.99), (89.95, 0), (-89.9, 120), (75, 179.9)]):
        for i in range(60):
            at = lon + pick.uniform(-0.4, 0.4) / max(math.cos(math.radians(lat)), 0.002)
            rows.append((doc, i, 1, doc, f"h{i % 40}", pick.randrange(0, 4000, 100), max(-90.0, min(90.0, lat + pick.uniform(-0.2, 0.2))), (at + 180) % 360 - 180))
    expected: dict[tuple, list[float]] = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[4] < b[4] and abs(a[5] - b[5]) < 1000 and miles(*a[6:], *b[6:]) < 5:
                expected.setdefault((a[4], b[4]), []).append(miles(*a[6:], *b[6:]))
    got = close_encounters(seen(spark, rows), "UTC").collect()
    assert {(r.hex_a, r.hex_b): r.pairs for r in got} == {k: len(v) for k, v in expected.items()}
    assert all(math.isclose(r.min_distance_nm, min(expected[r.hex_a, r.hex_b]), rel_tol=1e-6, abs_tol=1e-6) for r in got)
    assert len({k for k in expected}) > 100


def test_encounters_move_each_aircraft_once(spark):
    rows = [(1, "a", 0, 50.0, 8.0), (1, "b", 0, 50.01, 8.0)]
    entries = spark.createDataFrame(rows, "doc_id long, hex string, altitude int, lat double, lon double").selectExpr(
        "*", "1L as receiver_id", "timestamp'2026-03-02' as observed_at")
    met = close_encounters(entries, "UTC")
    plan = met._jdf.queryExecution().optimizedPlan().toString()
    assert met.first().pairs == 1
    assert "Join" not in plan and "explode" not in plan


def test_encounters_need_an_address_and_an_altitude(spark):
    rows = [(1, 0, 1, 0, "a", 1000, 50.0, 10.0), (1, 1, 1, 0, "", 1000, 50.0, 10.0), (1, 2, 1, 0, "b", None, 50.0, 10.0), (1, 3, 1, 0, "a", 1000, 50.0, 10.0)]
    assert close_encounters(seen(spark, rows), "UTC").count() == 0


def test_detour_does_not_depend_on_direction(spark):
    airport = lambda code, lat, lon: (code, None, None, None, lat, lon)
    df = seen(spark, [(1, 0, 1, 0, "a", 1000, 51.0, 9.0), (2, 0, 1, 5, "a", 1000, 50.0, 12.0)])
    there, back = airport("AAA", 52.0, 8.0), airport(None, 50.0, 10.0)
    one, two, same = (
        route_plausibility(df, cache_df(spark, [_cache_row(a, b)])).first() for a, b in ((there, back), (back, there), (there, there)))
    assert math.isclose(one.via_nm, two.via_nm) and math.isclose(one.route_nm, two.route_nm)
    assert one.observations == 2 and 1 <= one.detour < 1.01 and same.detour is None


def _cache_row(origin, destination):
    values = {"callsign": "CS1", "last_updated": T0, "api_success": True}
    for side, airport in (("origin", origin), ("destination", destination)):
        values |= dict(zip((f"{side}_{f}" for f in ("iata", "icao", "name", "country", "lat", "lon")), airport, strict=True))
    from skytally.schemas import TABLES

    return tuple(values[f.split()[0]] for f in TABLES["route_cache"].split(", "))


def test_minutes_lie_on_the_line_between_observations(spark):
    df = seen(spark, [
        (1, 0, 1, 0.5, "aaa", 1000, 50.0, 179.0), (9, 0, 2, 0.5, "aaa", 9000, 0.0, 0.0),  # the same second: the first one counts
        (2, 0, 1, 2.5, "aaa", 2000, 52.0, -179.0), (3, 0, 1, 4, "aaa", None, 53.0, 180.0), (4, 0, 1, 4.5, "aaa", 1, 53.0, 180.0),
        (5, 0, 1, 34.75, "aaa", 1, 60.0, 170.0),  # after a silence of more than half an hour
        (6, 0, 1, 35.25, "aaa", 3, 60.0, 170.0), (7, 0, 1, 10.1, "bbb", 1, 1.0, 1.0), (8, 0, 1, 10.9, "bbb", 1, 1.0, 1.0),
    ])
    got = [((r.minute - T0).seconds // 60, r.lat, r.lon, r.altitude, r.span_seconds) for r in minute_tracks(df).orderBy("minute").collect()]
    assert got == [(1, 50.5, 179.5, 1250.0, 120), (2, 51.5, -179.5, 1750.0, 120), (3, 52 + 1 / 3, -179 - 1 / 3, None, 90),
                   (4, 53.0, -180.0, None, 0), (35, 60.0, 170.0, 2.0, 30)]


def test_minutes_run_over_hours_and_midnight(spark):
    # Seen every 30 minutes, half a minute off the clock, for 20 hours.
    df = seen(spark, [(i, 0, 1, 30 * i + 0.5, "aaa", i, 50.0, 10.0) for i in range(41)])
    got = minute_tracks(df).orderBy("minute").collect()
    assert [(r.minute, r.span_seconds) for r in got] == [(ts(m), 1800) for m in range(1, 1201)]
    assert minute_tracks(df.limit(0)).isEmpty()
