"""Table maintenance: the nightly upkeep, delivery receipts, and new versions of single tables.

Every job writes beside what readers may be using and never overwrites it; the
newest complete folder (with Spark's `_SUCCESS` marker) counts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import alerts as AL
from skytally.operators import route_history as RH
from skytally.operators import routes as RT
from skytally.operators import rules as RU
from skytally.operators import sightings as S
from skytally.plans import store
from skytally.schemas import TABLES
from skytally.streaming import jobs as J


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under `root`, or None."""
    newest = store.newest_complete(spark, root)
    return newest[1] if newest else None


def write_new_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write `df` as the next version under `root` and return its path."""
    versions = store.numbered(spark, root)
    path = f"{root}/v={(max(versions)[0] + 1) if versions else 0}"
    df.write.mode("errorifexists").parquet(path)
    return path


LEDGER_SCHEMA = "callsign STRING, reply_id BIGINT, status INT, body STRING, fetched_at TIMESTAMP"


def fetch_once(
    spark: SparkSession,
    stale: DataFrame,
    fetcher: Callable[[str], tuple[int | None, str | None]],
    ledger: str,
    as_of,
    days: int = 7,
) -> DataFrame:
    """Look up stale callsigns through `fetcher`, recording every call in a ledger table (see `look_up_once`)."""
    return look_up_once(spark, stale, lambda todo: RT.fetch_with(todo, fetcher), ledger, as_of, days)


def look_up_once(spark: SparkSession, stale: DataFrame, look_up: Callable[[DataFrame], DataFrame], ledger: str, as_of, days: int = 7) -> DataFrame:
    """The answers of `look_up` for stale callsigns, each recorded in a ledger table.

    A callsign called less than `days` before `as_of` is not called again, so
    rerunning the job after a failure repeats no call; later it is looked up anew.
    Returned are the latest answers for `stale`.
    """
    now = F.lit(as_of).cast("timestamp")
    recorded = store.read_batches(spark, ledger, LEDGER_SCHEMA).drop("batch_id")
    done = recorded.where(F.col("fetched_at") > now - F.make_dt_interval(days=F.lit(days))).select("callsign")
    todo = stale.select("callsign").distinct().join(done, "callsign", "left_anti")
    store.write_batch(look_up(todo).withColumn("fetched_at", now), ledger, store.last_batch(spark, ledger) + 1)
    answer = F.struct("reply_id", "status", "body")
    latest = store.read_batches(spark, ledger, LEDGER_SCHEMA).groupBy("callsign").agg(F.max_by(answer, "fetched_at").alias("a"))
    return stale.select("callsign").join(latest, "callsign", "left").select("callsign", "a.*")


# ------------------------------------------------------------ route history


def read_route_days(spark: SparkSession, table: str) -> DataFrame:
    """The days on which a stored route began, the newest row of each callsign and day."""
    rows = store.read_batches(spark, table, RH.HISTORY_SCHEMA)
    columns = [c for c in rows.columns if c not in ("callsign", "since", "batch_id")]
    newest = rows.groupBy("callsign", "since").agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
    return newest.select("callsign", "since", "r.*")


def store_route_history(spark: SparkSession, days: DataFrame, table: str) -> None:
    """Add to the history in `table` the routes that changed; what it holds already is not written again.

    `days` holds each callsign's last reply per day. A stored day whose last reply came later
    is written anew. `route_history.route_periods(read_route_days(...))` gives the periods.
    """
    held = read_route_days(spark, table)
    known = held.select("callsign", "since", F.struct(*RH.ROUTE).alias("_held"))
    rows = RH.with_change(days).join(known, ["callsign", "since"], "left")
    new = F.when(F.col("_held").isNull(), F.col("changed")).otherwise(~F.col("_held").eqNullSafe(F.struct(*RH.ROUTE)))
    store.write_batch(rows.where(new).drop("_held", "changed"), table, store.last_batch(spark, table) + 1)


# ------------------------------------------------------------ push receipts

QUEUED_SCHEMA = f"{TABLES['alert_history']}, dedup_key STRING, date DATE"


def queue_alerts(spark: SparkSession, alerts: DataFrame, table: str) -> None:
    """Add alerts to a stored history of whole days; those with a dedup_key wait for a delivery receipt."""
    new = alerts.withColumn("date", F.to_date("triggered_at"))
    if "dedup_key" not in new.columns:
        new = new.withColumn("dedup_key", F.lit(None).cast("string"))
    days = new.select("date").distinct()
    # Dates are calendar days, so the touched set is bounded by the calendar.
    old = store.read_days(spark, table, QUEUED_SCHEMA).join(F.broadcast(days), "date", "left_semi")
    names = [f.name for f in store._with(QUEUED_SCHEMA, "batch_id")][:-1]
    store.write_batch(old.select(*names).unionByName(new.select(*names)), table, store.last_batch(spark, table) + 1, ("date",))


def record_receipts(spark: SparkSession, receipts: DataFrame, table: str) -> int:
    """Mark the alerts that `receipts` (dedup_key) name as sent; returns how many changed.

    Only days with such alerts are written again.  Repeated and unknown receipts change
    nothing, and receipts may come at any time after their alert is stored.
    """
    history = store.read_days(spark, table, QUEUED_SCHEMA)
    # A key ends in its alert's time, which tells the days to look at.
    day = F.try_to_timestamp(F.element_at(F.split("dedup_key", r"\|"), -1)).cast("date")
    keys = receipts.select("dedup_key", day.alias("date")).where("date is not null").distinct()
    marked = history.where(~F.col("sent_push")).join(keys, ["dedup_key", "date"], "left_semi").select("dedup_key", "date").checkpoint()
    changed = marked.count()
    if changed:
        rows = history.join(F.broadcast(marked.select("date").distinct()), "date", "left_semi")
        rows = rows.join(marked.select("dedup_key", F.lit(True).alias("_sent")), "dedup_key", "left")
        rows = rows.withColumn("sent_push", F.col("sent_push") | F.coalesce("_sent", F.lit(False))).drop("_sent")
        store.write_batch(rows, table, store.last_batch(spark, table) + 1, ("date",))
    return changed


def queued_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts that were queued for delivery, with whether they were delivered."""
    rows = store.read_days(spark, table, QUEUED_SCHEMA).where("dedup_key is not null")
    return rows.select("dedup_key", "rule_id", "icao_hex", "triggered_at", "sent_push")


# ------------------------------------------------------------ nightly upkeep


def merge_sightings(spark: SparkSession, t: J.Tables) -> None:
    """Merge the pieces since the last merge into one for the days they touched; other days are not rewritten."""
    done = store.last_merge(spark, t.sightings)
    upto = max((n for n, _ in store.numbered(spark, t.sightings)), default=-1)
    if upto > done:
        changed = store.newest_days(store.read_pieces(spark, t.sightings, S.PARTIAL_SCHEMA, done))
        store.write_merged(changed, t.sightings, upto, ("date",))


def expire_positions(spark: SparkSession, t: J.Tables, as_of, hours: int = 2) -> None:
    """Write the position log anew without points older than `hours` before `as_of`."""
    rows = J.without_replaced(spark, store.read_batches(spark, t.positions, J.POSITION_SCHEMA).drop("batch_id"), t, doc_id="seq")
    oldest = F.lit(as_of).cast("timestamp") - F.make_dt_interval(hours=F.lit(hours))
    upto = store.last_batch(spark, t.positions)
    if upto > store.last_merge(spark, t.positions) or not rows.where(F.col("timestamp") < oldest).isEmpty():
        live = rows.where((F.col("hour") >= F.date_trunc("hour", oldest)) & (F.col("timestamp") >= oldest))
        store.write_merged(live, t.positions, upto, ("hour",))


def merge_alert_history(spark: SparkSession, t: J.Tables) -> None:
    """Merge the alert history's pieces, each repeated row once."""
    upto = store.last_batch(spark, t.alert_history)
    if upto > store.last_merge(spark, t.alert_history):
        rows = store.read_batches(spark, t.alert_history, TABLES["alert_history"])
        store.write_merged(rows.select(*AL.HISTORY_COLUMNS).distinct(), t.alert_history, upto)


def publish_rule_changes(spark: SparkSession, t: J.Tables, changes: DataFrame) -> None:
    """Apply the changes that the stored rules don't have yet; rejected inserts go to a table of their own.

    A version of the rules is numbered by the change after its last one, so none is applied twice.
    """
    number, path = store.newest_complete(spark, t.rules)
    new = changes.where(F.col("change_seq") >= number[0])
    last = new.agg(F.max("change_seq")).first()[0]
    if last is not None:
        rules = spark.read.schema(TABLES["alert_rules"]).parquet(path)
        store.write_batch(RU.rejected_inserts(rules, new), t.rejected_rules, last)
        RU.apply_rule_changes(rules, new).write.parquet(f"{t.rules}/v={last + 1}")


def stored_rules(spark: SparkSession, t: J.Tables) -> DataFrame:
    """The newest version of the stored rules."""
    return spark.read.schema(TABLES["alert_rules"]).parquet(store.newest_complete(spark, t.rules)[1])


def refresh_routes(spark: SparkSession, t: J.Tables, replies: DataFrame, as_of) -> None:
    """Look up the stale callsigns of the day before `as_of` and merge the route cache."""
    cache = store.read_changes(spark, t.route_cache, TABLES["route_cache"], ["callsign"])
    seen = RT.candidate_callsigns(J.read_observations_store(spark, t), as_of)
    changed = RT.looked_up(seen, cache, replies, as_of).checkpoint()
    upto = store.last_batch(spark, t.route_cache)
    if upto > store.last_merge(spark, t.route_cache) or not changed.isEmpty():
        store.write_merged(RT.upsert_cache(cache, changed), t.route_cache, upto)


def maintain_store(spark: SparkSession, t: J.Tables, changes: DataFrame, replies: DataFrame, as_of) -> DataFrame:
    """The nightly upkeep of the collector's tables; returns each one's rows and newest time.

    Everything is written beside what readers may be using, and a rerun at the same time
    finds nothing to do.
    """
    merge_sightings(spark, t)
    expire_positions(spark, t, as_of)
    merge_alert_history(spark, t)
    publish_rule_changes(spark, t, changes)
    refresh_routes(spark, t, replies, as_of)
    tables = {
        "sightings": (J.read_sightings_store(spark, t), "last_seen"),
        "positions": (store.read_batches(spark, t.positions, J.POSITION_SCHEMA), "timestamp"),
        "alert_history": (store.read_batches(spark, t.alert_history, TABLES["alert_history"]), "triggered_at"),
        "alert_rules": (stored_rules(spark, t), "created_at"),
        "route_cache": (store.read_changes(spark, t.route_cache, TABLES["route_cache"], ["callsign"]), "last_updated"),
    }
    counts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.max(time).alias("newest")) for name, (df, time) in tables.items()]
    return reduce(DataFrame.unionByName, counts)
