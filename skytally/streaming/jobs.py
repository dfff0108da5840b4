"""Streaming jobs: the collector and its single-purpose variants.

Each job is a `foreachBatch` over arriving deliveries, checkpointed so a restart
resumes after the last committed batch.  Per batch the steps are idempotent:
every output is the batch's own piece of a table and depends only on the pieces
before it (see `plans.store`), so replaying a batch changes nothing.

A file can be delivered twice, and the later delivery can arrive first.  When the
first one then turns up, it takes the other's place: the days that the other one
had a part in are rolled up again, and readers leave its rows out.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.sizing import broadcast_if_small, even_partitions, small_splits, spread
from skytally.operators import alerts as AL
from skytally.operators import observations as O
from skytally.operators import routes as RT
from skytally.operators import sightings as S
from skytally.operators import tracks as TK
from skytally.operators import traffic as TR
from skytally.operators.cooldown import fired_on_arrival
from skytally.plans import store
from skytally.schemas import AIRCRAFT, TABLES
from skytally.sources import snapshots as snap

log = logging.getLogger(__name__)

SEEN_SCHEMA = "path STRING, doc_id BIGINT, replaces BIGINT"
CLOCK_SCHEMA = "max_observed_at TIMESTAMP"
REPLACED_SCHEMA = "doc_id BIGINT, receiver_id BIGINT, path STRING, file_time TIMESTAMP"
LAST_FIRED_SCHEMA = "rule_id BIGINT, hex STRING, last_fired TIMESTAMP"
MATCH_SCHEMA = (
    "doc_id BIGINT, seq INT, rule_id BIGINT, rule_type STRING, observed_at TIMESTAMP, hex STRING, callsign STRING, "
    "aircraft_type STRING, squawk STRING, altitude INT, on_ground BOOLEAN, lat DOUBLE, lon DOUBLE"
)
OBSERVATION_SCHEMA = (
    "doc_id BIGINT, seq INT, receiver_id BIGINT, observed_at TIMESTAMP, date DATE, hex STRING, callsign STRING, "
    "aircraft_type STRING, squawk STRING, altitude INT, on_ground BOOLEAN, lat DOUBLE, lon DOUBLE, track DOUBLE, gs DOUBLE"
)
BACKLOG_SCHEMA = f"{OBSERVATION_SCHEMA}, raw_flight STRING, raw_type STRING, raw_alt STRING, raw_squawk STRING"
ACCEPTED_SCHEMA = (
    "doc_id BIGINT, seq INT, observed_at TIMESTAMP, hex STRING, callsign STRING, airline STRING, aircraft_type STRING, "
    "squawk STRING, altitude INT, on_ground BOOLEAN, lat DOUBLE, lon DOUBLE, track DOUBLE, gs DOUBLE, distance_nm DOUBLE, date DATE"
)
POSITION_SCHEMA = (
    "callsign STRING, icao_hex STRING, lat DOUBLE, lon DOUBLE, altitude INT, on_ground BOOLEAN, "
    "track DOUBLE, ground_speed DOUBLE, timestamp TIMESTAMP, seq BIGINT, pos INT, hour TIMESTAMP"
)
QUARANTINE_SCHEMA = "doc_id BIGINT, receiver_id BIGINT, path STRING, file_time TIMESTAMP, reason STRING"
DOCUMENT_COLUMNS = ["doc_id", "receiver_id", "path", "file_time", "replaces", "is_json", "valid", "observed_at"]


@dataclass
class Tables:
    """Folders of the collector's tables under one root."""

    root: str
    checkpoint_name: str = "collector"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/{self.checkpoint_name}"

    seen_paths = property(lambda self: f"{self.root}/seen_paths")
    replaced = property(lambda self: f"{self.root}/replaced")
    observations = property(lambda self: f"{self.root}/observations")
    accepted = property(lambda self: f"{self.root}/accepted")
    sightings = property(lambda self: f"{self.root}/sightings")
    positions = property(lambda self: f"{self.root}/positions")
    clock = property(lambda self: f"{self.root}/clock")
    alert_history = property(lambda self: f"{self.root}/alert_history")
    alert_backlog = property(lambda self: f"{self.root}/alert_backlog")
    fired = property(lambda self: f"{self.root}/fired")
    last_fired = property(lambda self: f"{self.root}/last_fired")
    outbox = property(lambda self: f"{self.root}/outbox")
    quarantine = property(lambda self: f"{self.root}/quarantine")
    rules = property(lambda self: f"{self.root}/rules")
    rejected_rules = property(lambda self: f"{self.root}/rejected_rules")
    route_cache = property(lambda self: f"{self.root}/route_cache")
    emergencies = property(lambda self: f"{self.root}/emergencies")


@dataclass
class Reference:
    """Static inputs of the collector: receivers, rules, stored history, route cache and replies.

    `rules` may be a callable returning the rule table, called at every batch
    so rule edits take effect on the next batch.
    """

    receivers: DataFrame
    rules: DataFrame | None = None
    history: DataFrame | None = None
    route_cache: DataFrame | None = None
    route_replies: DataFrame | None = None
    tz: str = "Europe/Berlin"
    alerts_enabled: bool = True
    cooldown_minutes: int = 30
    position_hours: int = 2


# ------------------------------------------------------------ batch steps


def first_deliveries(spark: SparkSession, batch: DataFrame, batch_id: int, t: Tables) -> DataFrame:
    """Path and doc_id of this batch's first deliveries; `replaces` is the later delivery that an earlier batch took for the first.

    Paths of earlier batches come from the seen-paths table (only batches
    before this one, so a replay sees the same past).
    """
    firsts = batch.groupBy("path").agg(F.min("doc_id").alias("doc_id"))
    return firsts.join(taken_before(spark, batch_id, t), "path", "left").where("replaces is null or doc_id < replaces")


def taken_before(spark: SparkSession, batch_id: int, t: Tables, only: DataFrame | None = None) -> DataFrame:
    """Per path of earlier batches the delivery that counts as its first (`replaces`); `only` limits the paths."""
    seen = store.read_batches(spark, t.seen_paths, SEEN_SCHEMA, before=batch_id)
    if only is not None:
        seen = seen.join(broadcast_if_small(only.select("path")), "path", "left_semi")
    return seen.groupBy("path").agg(F.min("doc_id").alias("replaces"))


def new_documents(spark: SparkSession, batch: DataFrame, firsts: DataFrame, batch_id: int, t: Tables) -> DataFrame:
    """The deliveries of `batch` that are `firsts`, which are added to the seen paths.

    Repeats and replaced deliveries are few, so they travel to the bodies and not the other way round.
    Bodies only move where some tasks would read far more of them than others.
    """
    store.write_batch(firsts.select("path", "doc_id", "replaces"), t.seen_paths, batch_id)
    firsts = spark.read.schema(SEEN_SCHEMA).parquet(f"{t.seen_paths}/batch_id={batch_id}")
    repeats = batch.select("doc_id").join(firsts, "doc_id", "left_anti")
    late = firsts.where("replaces is not null").select("doc_id", "replaces")
    new = batch.join(broadcast_if_small(repeats), "doc_id", "left_anti").join(broadcast_if_small(late), "doc_id", "left")
    parts = even_partitions(batch)
    return new.repartition(parts, "doc_id") if parts else new


def replaced_step(new: DataFrame, batch_id: int, t: Tables) -> None:
    """Record the deliveries that a first delivery of this batch takes the place of."""
    gone = new.where("replaces is not null").select(F.col("replaces").alias("doc_id"), "receiver_id", "path", "file_time")
    store.write_batch(gone, t.replaced, batch_id)


def without_replaced(spark: SparkSession, rows: DataFrame, t: Tables, upto: int | None = None, doc_id: str = "doc_id") -> DataFrame:
    """Rows without those of replaced deliveries, which are rare."""
    gone = store.read_batches(spark, t.replaced, REPLACED_SCHEMA, before=None if upto is None else upto + 1)
    return rows.join(broadcast_if_small(gone.select(F.col("doc_id").alias(doc_id)).distinct()), doc_id, "left_anti")


def quarantine_step(batch: DataFrame, documents: DataFrame, batch_id: int, t: Tables) -> None:
    """Set aside repeats and unusable files of this batch with the reason.

    Repeats are every delivery that is not a first delivery (no parse
    needed); the first deliveries are already parsed in `documents`.
    """
    cols = ["doc_id", "receiver_id", "path", "file_time"]
    repeats = batch.join(documents.select("doc_id"), "doc_id", "left_anti").select(
        *cols, F.lit("duplicate_path").alias("reason")
    )
    unusable = documents.where(~F.col("valid")).select(
        *cols, F.when(~F.col("is_json"), F.lit("not_json")).otherwise(F.lit("no_aircraft")).alias("reason")
    )
    store.write_batch(repeats.unionByName(unusable), t.quarantine, batch_id)


def read_quarantine(spark: SparkSession, t: Tables) -> DataFrame:
    """Every delivery set aside, with its reason; a replaced delivery is a repeat whatever it was before."""
    kept = without_replaced(spark, store.read_batches(spark, t.quarantine, QUARANTINE_SCHEMA).drop("batch_id"), t)
    gone = store.read_batches(spark, t.replaced, REPLACED_SCHEMA).drop("batch_id")
    return kept.unionByName(gone.withColumn("reason", F.lit("duplicate_path")))


def accepted_step(spark: SparkSession, accepted: DataFrame, batch_id: int, t: Tables) -> DataFrame:
    """Keep the batch's accepted observations by date, the base for days that must be rolled up again; returns them read back."""
    names = [f.name for f in store._with(ACCEPTED_SCHEMA, "batch_id")][:-1]
    store.write_batch(accepted.select(*names), t.accepted, batch_id, ("date",))
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(f"{t.accepted}/batch_id={batch_id}")


def sightings_step(spark: SparkSession, accepted: DataFrame, batch_id: int, t: Tables) -> None:
    """Merge the batch into the sightings of the dates it touches.

    Dates in which a replaced delivery had a part are rolled up again from their observations.
    """
    stored = store.read_days(spark, t.sightings, S.PARTIAL_SCHEMA, before=batch_id)
    merged = S.merge_partials(stored, accepted)
    gone = store.read_batches(spark, t.replaced, REPLACED_SCHEMA, before=batch_id + 1).where(F.col("batch_id") == batch_id)
    if not gone.isEmpty():
        kept = store.read_batches(spark, t.accepted, ACCEPTED_SCHEMA, before=batch_id + 1).drop("batch_id")
        wrong = kept.join(broadcast_if_small(gone.select("doc_id")), "doc_id", "left_semi").select("date").distinct()
        # Dates are calendar days: few enough to be listed in a filter that prunes folders.
        wrong = [r.date for r in wrong.collect()]
        again = without_replaced(spark, kept.where(F.col("date").isin(wrong)), t, upto=batch_id)
        merged = merged.where(~F.col("date").isin(wrong)).unionByName(S.sighting_partials(again))
        # A day may be left without sightings: a row without callsign says that this piece counts.
        days = spark.createDataFrame([(d,) for d in wrong], "date date")
        merged = merged.unionByName(days, allowMissingColumns=True)
    store.write_batch(merged, t.sightings, batch_id, ("date",))


def read_sightings_store(spark: SparkSession, t: Tables, skip_nulls: bool = False) -> DataFrame:
    return S.finalize(store.read_days(spark, t.sightings, S.PARTIAL_SCHEMA).where(F.col("callsign").isNotNull()), skip_nulls)


def clock_step(documents: DataFrame, batch_id: int, t: Tables) -> None:
    """Record the batch's greatest document clock (drives position expiry and the live view)."""
    store.write_batch(documents.agg(F.max("observed_at").alias("max_observed_at")), t.clock, batch_id)


def current_clock(spark: SparkSession, t: Tables):
    return store.read_batches(spark, t.clock, CLOCK_SCHEMA).agg(F.max("max_observed_at")).first()[0]


def positions_step(accepted: DataFrame, batch_id: int, t: Tables) -> None:
    """Append the batch's positions, partitioned by UTC hour."""
    store.write_batch(TK.with_hour(TK.position_log(accepted)), t.positions, batch_id, ("hour",))


def read_positions_store(spark: SparkSession, t: Tables, hours: int = 2) -> DataFrame:
    """The live position log: points within `hours` of the newest document clock.

    Older hour partitions are pruned by the reader, so expired points are no
    longer part of the log after each batch; maintenance removes them from the table.
    """
    newest = current_clock(spark, t)
    pos = without_replaced(spark, store.read_batches(spark, t.positions, POSITION_SCHEMA), t, doc_id="seq")
    if newest is None:
        return pos.drop("hour", "batch_id").limit(0)
    horizon = F.lit(newest) - F.make_dt_interval(hours=F.lit(hours))
    return (
        pos.where(F.col("hour") >= F.date_trunc("hour", horizon))
        .where(F.col("timestamp") >= horizon)
        .drop("hour", "batch_id")
        .select(*TK.POSITION_COLUMNS)
    )


def read_observations_store(spark: SparkSession, t: Tables) -> DataFrame:
    """All stored observations, each document's once."""
    rows = store.read_batches(spark, t.observations, OBSERVATION_SCHEMA).drop("batch_id")
    return without_replaced(spark, rows, t).select(*O.OBSERVATION_COLUMNS)


def current_rules(ref: Reference) -> DataFrame:
    return ref.rules() if callable(ref.rules) else ref.rules


def alerts_step(spark: SparkSession, obs: DataFrame, batch_id: int, t: Tables, ref: Reference) -> None:
    """Match rules (re-read every batch), apply the cooldown against history, append history and outbox.

    `obs` has the fields as sent (`alerts.RAW_FIELDS`).  Observations of batches whose alerts failed are matched with it.
    """
    waiting = store.read_batches(spark, t.alert_backlog, BACKLOG_SCHEMA, before=batch_id)
    waiting = waiting.where(F.col("batch_id") > store.last_batch(spark, t.alert_history)).drop("batch_id")
    obs = obs.select(*waiting.columns).unionByName(waiting)
    past = store.read_batches(spark, t.alert_history, TABLES["alert_history"], before=batch_id).drop("batch_id")
    history = past if ref.history is None else ref.history.unionByName(past)
    rules = current_rules(ref)
    matches = AL.materialized(AL.match_rules(obs, rules, keep=AL.RAW_FIELDS))
    # Only stored alerts within the cooldown before this batch's matches can
    # matter; the time bounds let Parquet statistics skip the rest of history.
    lo, hi = matches.agg(F.min("observed_at"), F.max("observed_at")).first()
    history = history.where(
        (F.col("triggered_at") > F.lit(lo) - F.make_dt_interval(mins=F.lit(ref.cooldown_minutes)))
        & (F.col("triggered_at") <= F.lit(hi))
    ) if lo else history.limit(0)
    rows = AL.alert_log_rows(matches, history, ref.cooldown_minutes, keep=AL.RAW_FIELDS, materialize=False).persist()
    messages = AL.alert_messages(rows, None, rules, ref.tz)
    store.write_batch(AL.alert_outbox(messages, rows, ref.alerts_enabled), t.outbox, batch_id)
    # Written last: it tells that this batch's alerts are done.
    store.write_batch(rows.select(*AL.HISTORY_COLUMNS), t.alert_history, batch_id)
    rows.unpersist()


def fired_step(spark: SparkSession, obs: DataFrame, batch_id: int, t: Tables, ref: Reference) -> None:
    """Fire the matches of this batch in order of arrival, with each key's last fired time kept as a table.

    Unlike the alert history, nothing is put in clock order: a match earlier than its key's
    last fired time stays silent, however late it comes.
    """
    matches = AL.materialized(AL.match_rules(obs, current_rules(ref)))
    keys = ["rule_id", "hex"]
    last = store.read_changes(spark, t.last_fired, LAST_FIRED_SCHEMA, keys, before=batch_id, only=matches.select(*keys).distinct())
    fired = fired_on_arrival(matches, last, keys, ref.cooldown_minutes)
    store.write_batch(matches.join(fired, ["doc_id", "seq", "rule_id"], "left_semi").select(*AL.MATCH_COLUMNS), t.fired, batch_id)
    written = spark.read.schema(MATCH_SCHEMA).parquet(f"{t.fired}/batch_id={batch_id}")
    store.write_batch(written.groupBy(*keys).agg(F.max("observed_at").alias("last_fired")), t.last_fired, batch_id)


def read_fired(spark: SparkSession, t: Tables) -> DataFrame:
    return store.read_batches(spark, t.fired, MATCH_SCHEMA).select(*AL.MATCH_COLUMNS)


def route_step(spark: SparkSession, obs: DataFrame, documents: DataFrame, batch_id: int, t: Tables, ref: Reference) -> None:
    """Look up the batch's stale callsigns at the batch time; write the changed rows of the cache."""
    first, as_of = documents.agg(F.min("observed_at"), F.max("observed_at")).first()
    if as_of is None:
        return
    # A backlog may cover days: every callsign of the batch counts, not only those of its last day.
    since = min(first - timedelta(seconds=1), as_of - timedelta(hours=24))
    seen = RT.candidate_callsigns(obs, as_of, since).persist()
    known = read_route_cache(spark, t, ref, before=batch_id, only=seen)
    store.write_batch(RT.looked_up(seen, known, ref.route_replies, as_of), t.route_cache, batch_id)
    seen.unpersist()


def read_route_cache(spark: SparkSession, t: Tables, ref: Reference, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """The route cache after all batches: the one they started from, with every callsign's newest change."""
    return store.read_changes(spark, t.route_cache, TABLES["route_cache"], ["callsign"], before, ref.route_cache, only)


def emergency_step(obs: DataFrame, batch_id: int, t: Tables) -> None:
    """Append the batch's observations with an emergency squawk, which are rare."""
    code = F.btrim(F.col("squawk"), F.lit(" \t\n\r\x0b\x0c"))
    store.write_batch(obs.where(code.isin(*O.EMERGENCY_CODES)).select(*O.OBSERVATION_COLUMNS), t.emergencies, batch_id)


def read_emergencies(spark: SparkSession, t: Tables) -> DataFrame:
    return O.emergency_squawks(without_replaced(spark, store.read_batches(spark, t.emergencies, OBSERVATION_SCHEMA), t))


# ------------------------------------------------------------- the jobs

STEPS_ALL = ("quarantine", "alerts", "routes", "sightings", "positions", "emergencies", "observations")


def aircraft_entries(new: DataFrame) -> DataFrame:
    """Every aircraft of the documents as a flat row; a document without any has one row, without `seq`.

    Flat columns are kept packed: a batch held this way is a fraction of its bodies.
    """
    entries = snap.with_parsed_body(new).select(*DOCUMENT_COLUMNS, F.posexplode_outer("aircraft").alias("seq", "a"))
    # The first row of a document stands for it.
    once = F.coalesce("seq", F.lit(0)) == 0
    return entries.withColumns({c: F.when(once, F.col(c)) for c in ("path", "file_time")}).select(*DOCUMENT_COLUMNS, "seq", "a.*")


def process_batch(spark: SparkSession, t: Tables, ref: Reference, steps, batch: DataFrame, new: DataFrame,
                  batch_id: int) -> None:
    """Run the collector's steps for one batch: `batch` holds every delivery, `new` the first ones.

    In order: quarantine, alerts, route refresh, sightings, positions; a
    failure in alerts or routes is logged and does not stop ingestion.
    """
    replaced_step(new, batch_id, t)
    entries = aircraft_entries(new).persist()
    documents = entries.where("coalesce(seq, 0) = 0").select(*DOCUMENT_COLUMNS)
    exploded = entries.where("seq is not null").select(
        "doc_id", "receiver_id", "observed_at", "replaces", "seq", F.struct(*AIRCRAFT.names).alias("a"))
    clock_step(documents, batch_id, t)
    if "quarantine" in steps:
        quarantine_step(batch, documents, batch_id, t)
    obs = O.normalize(exploded, ref.tz).select(*O.OBSERVATION_COLUMNS, "replaces")
    if "fired" in steps:
        # A path that was judged before stays judged, also when its first delivery comes late.
        fired_step(spark, obs.where("replaces is null").drop("replaces"), batch_id, t, ref)
    obs = obs.drop("replaces")
    if "observations" in steps:
        store.write_batch(obs, t.observations, batch_id)
    if "alerts" in steps and ref.rules is not None:
        sent = O.normalize(exploded.drop("replaces"), ref.tz, raw=True).withColumn("raw_squawk", F.col("squawk"))
        try:
            alerts_step(spark, sent, batch_id, t, ref)
        except Exception:
            log.exception("alert step failed for batch %s; ingestion continues, the next batch tries again", batch_id)
            names = [f.name for f in store._with(BACKLOG_SCHEMA, "batch_id")][:-1]
            store.write_batch(sent.select(*names), t.alert_backlog, batch_id)
    if "routes" in steps and ref.route_replies is not None:
        try:
            route_step(spark, obs, documents, batch_id, t, ref)
        except Exception:
            log.exception("route step failed for batch %s; ingestion continues", batch_id)
    if "sightings" in steps or "positions" in steps:
        located = O.with_receiver_position(exploded.drop("replaces"), ref.receivers)
        accepted = accepted_step(spark, O.accepted(O.with_range(located, ref.tz)), batch_id, t)
        if "sightings" in steps:
            sightings_step(spark, accepted, batch_id, t)
        if "positions" in steps:
            positions_step(accepted, batch_id, t)
    if "emergencies" in steps:
        emergency_step(obs, batch_id, t)
    entries.unpersist()


def collector(spark: SparkSession, t: Tables, ref: Reference, steps=STEPS_ALL):
    """The per-batch function for static batches of deliveries (backfills, replays).

    Repeats of earlier batches are found in the seen-paths table.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with small_splits(spark):
            batch = spread(batch)
            new = new_documents(spark, batch, first_deliveries(spark, batch, batch_id, t), batch_id, t)
            process_batch(spark, t, ref, steps, batch, new, batch_id)

    return run


def delivery_flags(deliveries: DataFrame) -> DataFrame:
    """Per micro-batch a row for each of its paths and one for each file that landed.

    A path's row holds its `first` delivery of all batches so far with the time of that one's
    batch, `since`, the time of the path's first batch, and `latest`, that of this one.  They are
    kept as keyed state, so a lookup costs one key per path however long the history is; the
    state is checkpointed with the stream, so a restart or replay sees the same past.
    """
    # Spark names files by their encoded path; readers take the plain one.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # One time for all rows of a micro-batch, the same in a replay.
    narrow = deliveries.select("path", "doc_id", file.alias("file"), F.current_timestamp().alias("at"))
    firsts = narrow.groupBy("path").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.min("at").alias("since"), F.max("at").alias("latest"))
    return firsts.unionByName(narrow.select("file"), allowMissingColumns=True)


def flagged_first_deliveries(spark: SparkSession, flags: DataFrame, batch_id: int, t: Tables) -> DataFrame:
    """As `first_deliveries`, from the flags of a micro-batch."""
    firsts = flags.where("first.at = latest").select("path", "first.doc_id", "since", "latest")
    late = firsts.where("since < latest")
    # The seen paths are only looked through when a first delivery came after a later one.
    if late.isEmpty():
        return firsts.withColumn("replaces", F.lit(None).cast("long"))
    return firsts.join(broadcast_if_small(taken_before(spark, batch_id, t, only=late)), "path", "left")


def read_delivery_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Delivery rows of landed Parquet delivery files."""
    return spark.read.schema(TABLES["snapshot_docs"]).parquet(*files)


def flagged_collector(spark: SparkSession, t: Tables, ref: Reference, steps=STEPS_ALL, reader=read_delivery_files):
    """The per-batch function over flagged deliveries: re-reads the batch's files for the bodies.

    `reader(spark, files)` returns the delivery rows of those files: Parquet
    delivery files by default, `sources.snapshots.read_snapshot_files` for
    raw JSON snapshots (one document per file).
    """

    def run(flags: DataFrame, batch_id: int) -> None:
        flags = flags.persist()
        # One path per landed file of this micro-batch: bounded by the trigger size.
        files = [r.file for r in flags.where("file is not null").select("file").distinct().collect()]
        if files:
            with small_splits(spark):
                batch = spread(reader(spark, files))
                new = new_documents(spark, batch, flagged_first_deliveries(spark, flags, batch_id, t), batch_id, t)
                process_batch(spark, t, ref, steps, batch, new, batch_id)
        flags.unpersist()

    return run


def start(deliveries: DataFrame, run, checkpoint: str, once: bool = True, every: str = "1 minute"):
    """Start a foreachBatch stream; `once` processes all available files and stops."""
    w = deliveries.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=every)
    return w.start()


def run_collector(spark: SparkSession, deliveries: DataFrame, t: Tables, ref: Reference, steps=STEPS_ALL,
                  once: bool = True, every: str = "1 minute", reader=read_delivery_files):
    """Run the collector over a delivery stream; returns the streaming query."""
    flags = delivery_flags(deliveries)
    q = start(flags, flagged_collector(spark, t, ref, steps, reader), t.checkpoint, once, every)
    if once:
        q.awaitTermination()
    return q


def live_view(spark: SparkSession, t: Tables, tz: str, minutes: int = 5, limit: int = 100) -> DataFrame:
    """The live view at the newest document clock, from the streamed sightings."""
    newest = current_clock(spark, t)
    return TR.live_aircraft(read_sightings_store(spark, t), newest, tz, minutes, limit)
