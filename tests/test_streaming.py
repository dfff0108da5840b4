"""Streams equal batch: several landing files, a restart, and replayed batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytally.functions import sizing
from skytally.operators import alerts as AL
from skytally.operators import observations as O
from skytally.operators import sightings as S
from skytally.schemas import TABLES
from skytally.sources import snapshots as snap
from skytally.sources.tables import read_table
from skytally.streaming import jobs as J
from skytally.streaming.sources import delivery_stream
from tests.builders import aircraft, cache_df, docs_df, receivers_df, rules_df, snapshot, ts


def _land(docs, folder, lo, hi, name):
    part = docs.where((F.col("doc_id") > lo) & (F.col("doc_id") <= hi)).coalesce(1)
    tmp = os.path.join(folder, "_staging", name)
    part.write.parquet(tmp)
    (f,) = [p for p in os.listdir(tmp) if p.endswith(".parquet")]
    os.rename(os.path.join(tmp, f), os.path.join(folder, f"snapshot_docs-{name}.parquet"))


def test_stream_sightings_equal_batch_across_restart(spark, sf0001):
    docs = read_table(spark, sf0001, "snapshot_docs")
    rx = read_table(spark, sf0001, "receivers")
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="store-")
    t = J.Tables(root, "test")
    ref = J.Reference(receivers=rx, tz="Europe/Berlin")
    steps = ("sightings", "positions", "observations")
    _land(docs, landing, 0, 20, "a")
    _land(docs, landing, 20, 40, "b")
    J.run_collector(spark, delivery_stream(spark, landing, files_per_trigger=1), t, ref, steps)
    _land(docs, landing, 40, 10_000, "c")  # arrives after a stop; the checkpoint resumes
    J.run_collector(spark, delivery_stream(spark, landing, files_per_trigger=1), t, ref, steps)

    documents = snap.documents(docs)
    expected = sorted(S.build_sightings(O.accepted_observations(documents, rx, "Europe/Berlin")).collect())
    assert sorted(J.read_sightings_store(spark, t).collect()) == expected
    got_obs = J.store.read_batches(spark, t.observations, O.parse_observations(documents).schema).drop("batch_id")
    assert got_obs.count() == O.parse_observations(documents).count()
    assert got_obs.select("doc_id", "seq").distinct().count() == got_obs.count()


def test_replayed_batch_changes_nothing(spark, sf0001):
    docs = read_table(spark, sf0001, "snapshot_docs")
    rx = read_table(spark, sf0001, "receivers")
    t = J.Tables(tempfile.mkdtemp(prefix="store-"), "replay")
    step = J.collector(spark, t, J.Reference(receivers=rx), ("sightings",))
    step(docs.where("doc_id <= 30"), 0)
    step(docs.where("doc_id > 30"), 1)
    first = sorted(J.read_sightings_store(spark, t).collect())
    step(docs.where("doc_id > 30"), 1)  # the same batch again, as after a failure
    assert sorted(J.read_sightings_store(spark, t).collect()) == first


def test_stream_alerts_equal_cooldown_in_clock_order(spark, sf0001):
    docs = read_table(spark, sf0001, "snapshot_docs")
    rules = read_table(spark, sf0001, "alert_rules")
    documents = snap.documents(docs)
    # Re-number documents in clock order so that arrival order equals clock order.
    ordered = documents.select("doc_id", "observed_at").withColumn(
        "rn", F.row_number().over(Window.orderBy("observed_at", "doc_id"))
    )
    renum = docs.join(ordered.select("doc_id", "rn"), "doc_id").select(
        F.col("rn").cast("bigint").alias("doc_id"), "receiver_id", "path", "file_time", "body"
    )
    landing = tempfile.mkdtemp(prefix="landing-")
    renum.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, "in"))
    (f,) = [p for p in os.listdir(os.path.join(landing, "in")) if p.endswith(".parquet")]
    os.rename(os.path.join(landing, "in", f), os.path.join(landing, "snapshot_docs-1.parquet"))
    t = J.Tables(tempfile.mkdtemp(prefix="alerts-"), "alerts")
    J.run_collector(spark, delivery_stream(spark, landing), t, J.Reference(receivers=None, rules=rules), ("fired",))
    streamed = sorted((r.doc_id, r.seq, r.rule_id) for r in J.read_fired(spark, t).collect())
    batch_docs = snap.documents(renum)
    matches = AL.match_rules(O.parse_observations(batch_docs, "Europe/Berlin"), rules)
    expected = sorted((r.doc_id, r.seq, r.rule_id) for r in AL.alert_cooldown(matches).collect())
    assert streamed == expected


def test_collector_over_landed_json_files(spark, sf0001):
    """Raw JSON snapshots landing in a folder stream through the collector (content made up for the test)."""
    from skytally.sources.snapshots import read_snapshot_files
    from skytally.streaming.sources import snapshot_file_stream

    landing = tempfile.mkdtemp(prefix="json-landing-")
    for i in range(3):
        with open(os.path.join(landing, f"s{i}.json"), "w", encoding="utf-8") as f:
            f.write(snapshot(ts(i), [aircraft(), aircraft(hex_="def456", flight="OTHER1")]))
    t = J.Tables(tempfile.mkdtemp(prefix="store-"), "json")
    ref = J.Reference(receivers=receivers_df(spark), tz="UTC")
    J.run_collector(spark, snapshot_file_stream(spark, landing, receiver_id=1), t, ref, ("sightings",),
                    reader=lambda s, files: read_snapshot_files(s, files, receiver_id=1))
    got = {r.callsign: r for r in J.read_sightings_store(spark, t).collect()}
    assert set(got) == {"TST100", "OTHER1"}
    assert got["TST100"].first_seen == ts(0) and got["TST100"].last_seen == ts(2)


def test_stream_reads_a_table_of_part_files_under_a_spaced_folder(spark, sf0001):
    docs = read_table(spark, sf0001, "snapshot_docs")
    rx = read_table(spark, sf0001, "receivers")
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "two words")
    docs.repartition(3).write.parquet(os.path.join(landing, "snapshot_docs.parquet"))
    t = J.Tables(tempfile.mkdtemp(prefix="store-"), "parts")
    J.run_collector(spark, delivery_stream(spark, landing), t, J.Reference(receivers=rx), ("observations",))
    expected = O.parse_observations(snap.documents(docs))
    got = J.store.read_batches(spark, t.observations, expected.schema)
    assert got.select("doc_id", "seq").exceptAll(expected.select("doc_id", "seq")).isEmpty()
    assert got.count() == expected.count()


def test_alert_stream_takes_clocks_in_any_order(spark):
    """Made-up snapshots of day 0, 20, 5 and 21, one file each: the late one is judged, and nothing stops the stream."""
    rules = spark.createDataFrame([(1, "r", "squawk", "7700", True, ts(0))], "id long, name string, type string, value string, enabled boolean, created_at timestamp")
    landing, t = tempfile.mkdtemp(prefix="landing-"), J.Tables(tempfile.mkdtemp(prefix="alerts-"), "alerts")
    for i, day in enumerate((0, 20, 5, 21)):
        land(spark, landing, i, ts(day * 1440), [aircraft(squawk="7700", hex_="aaa111" if day != 5 else "bbb222")])
    for _ in range(2):  # the second run is a restart without new files
        run_alerts(spark, landing, t, rules)
    assert sorted(r.doc_id for r in J.read_fired(spark, t).collect()) == [0, 1, 2, 3]


def land(spark, folder, doc_id, clock, planes, path=None, now=True):
    """One delivery file with a made-up snapshot."""
    row = (doc_id, 1, path or f"p{doc_id}", clock, snapshot(clock if now else None, planes))
    docs_df(spark, [row]).coalesce(1).write.parquet(os.path.join(folder, f"snapshot_docs-{doc_id}.parquet"))


def run_alerts(spark, landing, t, rules):
    J.run_collector(spark, delivery_stream(spark, landing, files_per_trigger=1), t, J.Reference(receivers=None, rules=rules), ("fired",))


def test_rules_added_between_batches_fire_also_after_a_restart(spark):
    landing, t = tempfile.mkdtemp(prefix="landing-"), J.Tables(tempfile.mkdtemp(prefix="alerts-"), "alerts")
    rules = [(1, "r", "squawk", "7700", True)]
    both = [aircraft(squawk="7700"), aircraft(hex_="def456", squawk="7600")]
    land(spark, landing, 1, ts(0), both)
    run_alerts(spark, landing, t, lambda: rules_df(spark, rules))
    rules.append((2, "s", "squawk", "7600", True))
    land(spark, landing, 2, ts(10), both)
    run_alerts(spark, landing, t, lambda: rules_df(spark, rules))
    assert sorted((r.doc_id, r.rule_id) for r in J.read_fired(spark, t).collect()) == [(1, 1), (2, 2)]


def test_alerts_name_the_first_of_two_deliveries_and_judge_a_path_once(spark):
    landing, t = tempfile.mkdtemp(prefix="landing-"), J.Tables(tempfile.mkdtemp(prefix="alerts-"), "alerts")
    rules, plane = rules_df(spark, [(1, "r", "squawk", "7700", True)]), [aircraft(squawk="7700")]
    docs_df(spark, [(i, 1, "same", ts(i), snapshot(ts(0), plane)) for i in (50, 5)]).coalesce(1).write.parquet(
        os.path.join(landing, "snapshot_docs-a.parquet"))
    run_alerts(spark, landing, t, rules)
    land(spark, landing, 3, ts(600), plane, path="same", now=False)
    run_alerts(spark, landing, t, rules)
    assert [r.doc_id for r in J.read_fired(spark, t).collect()] == [5]


def test_a_late_match_stays_silent_for_good(spark):
    landing, t = tempfile.mkdtemp(prefix="landing-"), J.Tables(tempfile.mkdtemp(prefix="alerts-"), "alerts")
    for i, day in enumerate((0, 20, 5, 21)):
        land(spark, landing, i, ts(day * 1440), [aircraft(squawk="7700")])
        run_alerts(spark, landing, t, rules_df(spark, [(1, "r", "squawk", "7700", True)]))
    assert sorted(r.doc_id for r in J.read_fired(spark, t).collect()) == [0, 1, 3]


@pytest.mark.parametrize("order", [(9, 2, 5), (5, 9, 2)])
def test_any_order_of_arrival_equals_the_batch_job(spark, order):
    """Deliveries 2 and 9 are of one path and have no clock of their own, so each stands for another day."""
    at = {2: ts(0), 9: ts(2000), 5: ts(2010 if order[0] == 5 else 5)}
    land_all = tempfile.mkdtemp(prefix="landing-")
    streamed, static = (J.Tables(tempfile.mkdtemp(prefix="store-"), "late") for _ in range(2))
    tables = (streamed, static) if order[0] == 9 else (static,)
    ref = J.Reference(receivers=receivers_df(spark), tz="UTC")
    steps = ("quarantine", "sightings", "positions", "observations", "emergencies")
    step = J.collector(spark, static, ref, steps)
    for n, i in enumerate(order):
        planes = [aircraft(squawk="7700"), aircraft(hex_="def456", flight=f"F{i}")]
        land(spark, land_all, i, at[i], planes, path="same" if i in (2, 9) else None, now=i not in (2, 9))
        if streamed in tables:
            J.run_collector(spark, delivery_stream(spark, land_all), streamed, ref, steps)
        step(spark.read.schema(TABLES["snapshot_docs"]).parquet(f"{land_all}/snapshot_docs-{i}.parquet"), n)
    docs = spark.read.parquet(f"{land_all}/snapshot_docs-*.parquet")
    documents = snap.documents(docs)
    accepted = O.accepted_observations(documents, ref.receivers, "UTC")
    for t in tables:
        assert sorted(J.read_sightings_store(spark, t).collect()) == sorted(S.build_sightings(accepted).collect())
        assert sorted(r.doc_id for r in J.read_observations_store(spark, t).collect()) == [2, 2, 5, 5]
        assert sorted(r.doc_id for r in J.read_quarantine(spark, t).collect()) == [9]
        assert sorted(J.read_emergencies(spark, t).collect()) == sorted(O.emergency_squawks(O.parse_observations(documents, "UTC")).collect())


def test_failed_alerts_are_tried_again_with_the_next_batch(spark):
    t, broken = J.Tables(tempfile.mkdtemp(prefix="store-"), "retry"), [True]

    def rules():
        if broken[0]:
            raise OSError("made-up failure")
        return rules_df(spark, [(1, "r", "squawk", "7700", True)])

    step = J.collector(spark, t, J.Reference(receivers=receivers_df(spark), rules=rules), ("alerts", "sightings"))
    for n in range(3):
        broken[0] = n == 0
        step(docs_df(spark, [(n, 1, f"p{n}", ts(60 * n), snapshot(ts(60 * n), [aircraft(squawk="7700")]))]), n)
    history = J.store.read_batches(spark, t.alert_history, TABLES["alert_history"])
    assert sorted(r.triggered_at for r in history.collect()) == [ts(0), ts(60), ts(120)]
    assert J.store.read_batches(spark, t.outbox, "dedup_key string").count() == 3
    assert J.read_sightings_store(spark, t).count() == 1


def test_route_changes_do_not_grow_with_the_cache(spark):
    t = J.Tables(tempfile.mkdtemp(prefix="store-"), "routes")
    blank = dict.fromkeys(f.split()[0] for f in TABLES["route_cache"].split(", "))
    cache = cache_df(spark, [tuple((blank | {"callsign": f"OLD{i}", "last_updated": ts(-60), "api_success": False}).values()) for i in range(50)])
    replies = spark.createDataFrame([], TABLES["route_replies"])
    ref = J.Reference(receivers=receivers_df(spark), route_cache=cache, route_replies=replies)
    step = J.collector(spark, t, ref, ("routes",))
    for n, flight in enumerate(["NEW1", "NEW2"]):
        step(docs_df(spark, [(n, 1, f"p{n}", ts(n), snapshot(ts(n), [aircraft(flight=flight), aircraft(flight="NEW1"), aircraft(flight="OLD7")]))]), n)
    written = J.store.read_batches(spark, t.route_cache, TABLES["route_cache"]).collect()
    assert sorted((r.batch_id, r.callsign) for r in written) == [(0, "NEW1"), (1, "NEW2")]
    assert J.read_route_cache(spark, t, ref).count() == 52


def test_seen_paths_are_kept_without_python(spark, sf0001):
    plan = J.delivery_flags(delivery_stream(spark, sf0001))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate [path" in plan and "Pandas" not in plan


def test_a_batch_in_memory_is_smaller_than_its_bodies(spark, sf0001):
    docs = read_table(spark, sf0001, "snapshot_docs").withColumn("replaces", F.lit(None).cast("long"))
    entries = J.aircraft_entries(docs).persist()
    assert entries.where("coalesce(seq, 0) = 0").count() == docs.count()
    held = int(entries.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    entries.unpersist()
    assert 0 < held < docs.agg(F.sum(F.length("body"))).first()[0]


def test_larger_batches_take_more_tasks_not_larger_ones(spark, monkeypatch):
    folder, setting = tempfile.mkdtemp(prefix="landed-"), "spark.sql.files.maxPartitionBytes"
    # Spark counts each of these files as 4 MB, so eight of them fill a split.
    docs_df(spark, [(n, 1, f"/s/{n}.json", ts(n), snapshot(ts(n), [aircraft()])) for n in range(64)]).repartition(64).write.parquet(f"{folder}/docs")
    files = [f"{folder}/docs/{f}" for f in os.listdir(f"{folder}/docs") if f.endswith(".parquet")]
    tasks, before = [], spark.conf.get(setting)
    monkeypatch.setattr(J, "process_batch", lambda s, t, r, steps, batch, new, n: tasks.append(new.select("body").rdd.getNumPartitions()))
    step = J.collector(spark, J.Tables(f"{folder}/store"), J.Reference(receivers=None), ("observations",))
    step(J.read_delivery_files(spark, files), 0)
    assert tasks[0] >= len(files) // 8
    assert spark.conf.get(setting) == before


def test_a_row_group_larger_than_a_split_is_shared_by_all_tasks(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="landed-")
    rows = [(n, 1, f"/s/{n}.json", ts(n), os.urandom(1000).hex()) for n in range(400)]  # made-up bodies that don't pack
    docs_df(spark, rows).coalesce(1).write.parquet(f"{folder}/docs")
    (file,) = [f"{folder}/docs/{f}" for f in os.listdir(f"{folder}/docs") if f.endswith(".parquet")]
    monkeypatch.setattr(sizing.small_splits.__wrapped__, "__defaults__", (os.path.getsize(file) // 8,))
    held = []
    monkeypatch.setattr(J, "process_batch", lambda s, t, r, steps, batch, new, n: held.extend(new.select("doc_id", "body").rdd.glom().map(len).collect()))
    step = J.collector(spark, J.Tables(f"{folder}/store"), J.Reference(receivers=None), ("observations",))
    step(J.read_delivery_files(spark, [file]), 0)
    assert sum(held) == 400 and max(held) <= 100
