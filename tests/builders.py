"""Small hand-built inputs for the tests (all content is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from skytally.schemas import TABLES

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 10, 12, 0, 0)


def ts(minutes: float = 0, base: dt.datetime = T0) -> dt.datetime:
    return base + dt.timedelta(minutes=minutes)


def snapshot(now: dt.datetime | None, aircraft: list[dict], **extra) -> str:
    doc = dict(extra)
    if now is not None:
        doc["now"] = now.replace(tzinfo=UTC).timestamp()
    doc["aircraft"] = aircraft
    return json.dumps(doc)


def docs_df(spark, rows):
    """rows: (doc_id, receiver_id, path, file_time, body)."""
    return spark.createDataFrame(rows, TABLES["snapshot_docs"])


def receivers_df(spark, rows=None):
    rows = rows or [(1, "test mast", 50.0, 10.0, T0)]
    return spark.createDataFrame(rows, TABLES["receivers"])


def rules_df(spark, rows):
    """rows: (id, name, type, value, enabled)."""
    return spark.createDataFrame([(*r, T0) for r in rows], TABLES["alert_rules"])


def history_df(spark, rows):
    """rows: (rule_id, icao_hex, triggered_at)."""
    full = [(r, h, "CS1", "A320", "7700", 1000, 50.0, 10.0, t, False, False) for r, h, t in rows]
    return spark.createDataFrame(full, TABLES["alert_history"])


def cache_df(spark, rows):
    return spark.createDataFrame(rows, TABLES["route_cache"])


def aircraft(hex_="abc123", flight="TST100  ", t="A320", squawk="1000", alt=10000, lat=50.5, lon=10.5,
             track=90.0, gs=400.0):
    a = {"hex": hex_, "flight": flight, "t": t, "squawk": squawk, "alt_baro": alt, "lat": lat, "lon": lon,
         "track": track, "gs": gs}
    return {k: v for k, v in a.items() if v is not None}
