"""Alert rules: matching, the thirty-minute cooldown, history, messages and rule management.

Rules are a small dimension (a handful of rows, size-checked before every
broadcast).  Observations find their rules by hash joins on the values that
rules compare.  The cooldown is in `operators.cooldown`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import local_date, local_time, strip_ws
from skytally.functions.ordering import ranked
from skytally.functions.sizing import broadcast_if_small
from skytally.operators.cooldown import fired_events, with_suppressed

RULE_BROADCAST_ROWS = 100_000
# Up to so many rules are compared with every observation; more are looked up.
COMPARED_RULES = 64

MATCH_COLUMNS = [
    "doc_id", "seq", "rule_id", "rule_type", "observed_at", "hex", "callsign", "aircraft_type",
    "squawk", "altitude", "on_ground", "lat", "lon",
]

LOG_COLUMNS = [
    "doc_id", "seq", "rule_id", "icao_hex", "callsign", "aircraft_type", "squawk", "altitude",
    "on_ground", "lat", "lon", "triggered_at", "sent_push",
]

HISTORY_COLUMNS = [
    "rule_id", "icao_hex", "callsign", "aircraft_type", "squawk", "altitude", "lat", "lon",
    "triggered_at", "sent_push", "on_ground",
]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def enabled_rules(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("enabled")).select(
        F.col("id").alias("rule_id"), F.col("type").alias("rule_type"), F.col("value").alias("rule_value"),
        F.col("name").alias("rule_name"),
    )


def _lookups(callsign_lengths: Column) -> Column:
    """All (type, value) pairs whose rules match an observation.

    squawk and aircraft_type rules match the stripped field; a callsign rule
    matches when its value is one of the callsign's pieces ('' is always one).
    Types and callsigns ignore case.  Only pieces as long as some rule's value
    are listed.
    """
    pair = lambda kind, value: F.struct(F.lit(kind).alias("rule_type"), value.alias("_value"))
    callsign = F.upper("callsign")
    pieces = lambda n: F.transform(
        F.sequence(F.lit(1), F.length(callsign) - n + 1), lambda at: pair("callsign", F.substring(callsign, at, n))
    )
    fitting = F.filter(callsign_lengths, lambda n: n <= F.length(callsign))
    return F.concat(
        F.array(
            pair("squawk", F.coalesce(strip_ws(F.col("squawk")), F.lit(""))),
            pair("aircraft_type", F.coalesce(F.upper(strip_ws(F.col("aircraft_type"))), F.lit(""))),
        ),
        F.array_distinct(F.flatten(F.transform(fitting, pieces))),
    )


def _compared(obs: DataFrame, rules: list) -> DataFrame:
    """Observations with each of a few rules (rule_id, rule_type, _value) that they match."""
    fields = {
        "squawk": F.coalesce(strip_ws(F.col("squawk")), F.lit("")),
        "aircraft_type": F.coalesce(F.upper(strip_ws(F.col("aircraft_type"))), F.lit("")),
        "callsign": F.upper("callsign"),
    }
    meets = {"squawk": lambda c, v: c == v, "aircraft_type": lambda c, v: c == v, "callsign": lambda c, v: F.contains(c, v)}
    tests = [
        F.when(meets[r.rule_type](F.col(f"_{r.rule_type}"), F.lit(r._value)), F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.rule_type).alias("rule_type")))
        for r in rules if r.rule_type in meets and r._value is not None
    ]
    hits = F.array_compact(F.array(*tests)) if tests else F.array().cast("array<struct<rule_id:bigint,rule_type:string>>")
    return obs.withColumns({f"_{name}": field for name, field in fields.items()}).select("*", F.inline(hits))


def match_rules(obs: DataFrame, rules: DataFrame, keep=()) -> DataFrame:
    """One row per (observation, enabled rule) that matches; `keep` carries extra columns.

    A few rules are compared within each observation's row, so only matches
    become rows.  With more, every observation looks up its own values in the
    hashed rules, and the work does not grow with their number.
    """
    value = F.when(F.col("rule_type") == "squawk", F.col("rule_value")).otherwise(F.upper("rule_value"))
    live = enabled_rules(rules).select("rule_id", "rule_type", value.alias("_value"))
    few = live.limit(COMPARED_RULES + 1).collect()
    if len(few) <= COMPARED_RULES:
        return _compared(obs, few).select(*MATCH_COLUMNS, *keep)
    lengths = [r[0] for r in live.where("rule_type = 'callsign' and _value is not null").select(F.length("_value")).distinct().collect()]
    looked_up = obs.select("*", F.inline(_lookups(F.array(*map(F.lit, lengths)).cast("array<int>"))))
    joined = looked_up.join(broadcast_if_small(live, RULE_BROADCAST_ROWS), ["rule_type", "_value"])
    return joined.select(*MATCH_COLUMNS, *keep)


# --------------------------------------------------------------- cooldown


def _micros(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def fired_alerts(matches: DataFrame, history: DataFrame | None = None, minutes: int = 30) -> DataFrame:
    """The matches that fire under the cooldown.

    Per key (rule_id, hex) in (observed_at, doc_id, seq) order, a match fires
    when no fired match, and no stored alert of `history`, lies in the
    `minutes` before it.  Suppressed matches never extend the cooldown.
    """
    stored = None if history is None else stored_alert_events(history, matches, minutes)
    return fired_events(matches, ["rule_id", "hex"], "observed_at", ["doc_id", "seq"], minutes, stored)


def stored_alert_events(history: DataFrame, matches: DataFrame, minutes: int = 30) -> DataFrame:
    """Stored alerts that can suppress a match: same key, within `minutes` before one.

    History rows are reduced to distinct (rule, hex, time) and kept only when
    a match of their key falls in their own or the next cooldown bucket
    (bucketed equi-join, so a hot key never pairs all its rows).
    """
    bucket_us = minutes * 60 * 1_000_000
    h = history.select(
        "rule_id", F.col("icao_hex").alias("hex"), _micros("triggered_at").alias("t")
    ).distinct()
    h = h.withColumn("bucket", F.floor(F.col("t") / bucket_us))
    m = matches.select(
        "rule_id", "hex", F.floor(_micros("observed_at") / bucket_us).alias("bucket")
    ).distinct()
    near = h.withColumn("bucket", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)))
    kept = near.join(m, ["rule_id", "hex", "bucket"], "left_semi").select("rule_id", "hex", "t").distinct()
    return kept


def materialized(df: DataFrame) -> DataFrame:
    """Write `df` once to the checkpoint folder and cut its lineage.

    The cooldown reads the matches twice (their times, then the fired ones);
    materialising them avoids parsing the snapshots again, and a lost executor
    re-reads the files instead of recomputing.
    """
    return df.checkpoint(eager=True)


def alert_cooldown(matches: DataFrame, minutes: int = 30) -> DataFrame:
    """The matches that fire under the cooldown, replayed over all matches."""
    return fired_alerts(materialized(matches), None, minutes)


def match_log_cooldown(log: DataFrame, minutes: int = 30) -> DataFrame:
    """The alerts of a stored match log (match_id, rule_id, icao_hex, matched_at) and how many matches each one suppressed."""
    keys = ["rule_id", "icao_hex"]
    fired = fired_events(log, keys, "matched_at", ["match_id"], minutes)
    return with_suppressed(fired, log, keys, "matched_at", "match_id", minutes).select(
        "match_id", *keys, F.col("matched_at").alias("triggered_at"), "suppressed"
    )


def range_alerts(obs: DataFrame, tz: str, min_range: float = 200.0, start: str = "06:00:00", end: str = "22:00:00",
                 minutes: int = 30) -> DataFrame:
    """Aircraft farther than `min_range` nautical miles from their receiver between two local clock times.

    `obs` has distance_nm.  Each aircraft alerts at most every `minutes`, over all receivers.
    """
    clock = F.date_format(local_time("observed_at", tz), "HH:mm:ss")
    placed = F.coalesce((F.col("lat") != 0) & (F.col("lon") != 0), F.lit(False))
    far = obs.where(placed & (F.col("distance_nm") > min_range) & (clock >= start) & (clock < end))
    far = materialized(far.select("doc_id", "seq", "receiver_id", "hex", "callsign", "observed_at", "distance_nm"))
    return fired_events(far, ["hex"], "observed_at", ["doc_id", "seq"], minutes).withColumnRenamed("observed_at", "triggered_at")


def suppress_recent_matches(matches: DataFrame, history: DataFrame, minutes: int = 30) -> DataFrame:
    """Drop matches with a stored alert of the same key in (observed_at - minutes, observed_at]."""
    bucket_us = minutes * 60 * 1_000_000
    h = history.select(
        "rule_id", F.col("icao_hex").alias("h_hex"), _micros("triggered_at").alias("h_t")
    ).distinct()
    h = h.withColumn(
        "h_bucket", F.explode(F.array(F.floor(F.col("h_t") / bucket_us), F.floor(F.col("h_t") / bucket_us) + 1))
    ).withColumnRenamed("rule_id", "h_rule")
    m = matches.withColumn("_t", _micros("observed_at")).withColumn(
        "_bucket", F.floor(F.col("_t") / bucket_us)
    )
    cond = (
        (m["rule_id"] == h["h_rule"]) & (m["hex"] == h["h_hex"]) & (m["_bucket"] == h["h_bucket"])
        & (h["h_t"] > m["_t"] - bucket_us) & (h["h_t"] <= m["_t"])
    )
    return m.join(h, cond, "left_anti").drop("_t", "_bucket")


def alert_log_rows(matches: DataFrame, history: DataFrame, minutes: int = 30, keep=(),
                   materialize: bool = True) -> DataFrame:
    """History rows for the matches that fire, counting stored alerts and earlier fires.

    `keep` carries extra match columns (e.g. the raw fields messages need);
    pass `materialize=False` when the matches are already materialised.
    """
    if materialize:
        matches = materialized(matches)
    return (
        fired_alerts(matches, history, minutes)
        .select(*keep,
            "doc_id", "seq", "rule_id",
            F.col("hex").alias("icao_hex"),
            "callsign",
            F.coalesce(F.col("aircraft_type"), F.lit("")).alias("aircraft_type"),
            F.coalesce(F.col("squawk"), F.lit("")).alias("squawk"),
            "altitude", "on_ground", "lat", "lon",
            F.col("observed_at").alias("triggered_at"),
            F.lit(False).alias("sent_push"),
        )
    )


def append_history(rows: DataFrame, history_path: str, existing: DataFrame | None = None) -> None:
    """Append alert rows to the history table; rows already stored (same rule, hex, time) are skipped.

    Replaying a batch therefore adds nothing twice.
    """
    new = rows.select(*HISTORY_COLUMNS)
    if existing is not None:
        new = new.join(
            existing.select("rule_id", "icao_hex", "triggered_at").distinct(),
            ["rule_id", "icao_hex", "triggered_at"],
            "left_anti",
        )
    new.write.mode("append").parquet(history_path)


# --------------------------------------------------------------- messages


RAW_FIELDS = ("raw_flight", "raw_type", "raw_alt", "raw_squawk")


def alert_messages(log: DataFrame, raw: DataFrame | None, rules: DataFrame, tz: str) -> DataFrame:
    """Notification title and body per fired alert.

    The raw fields as the aircraft sent them (raw_flight, raw_type, raw_alt,
    raw_squawk) come from `log` when it carries them, else from `raw`
    observations joined on (doc_id, seq).
    """
    names = broadcast_if_small(rules.select(F.col("id").alias("rule_id"), F.col("name")), RULE_BROADCAST_ROWS)
    if all(c in log.columns for c in RAW_FIELDS):
        j = log.select("doc_id", "seq", "rule_id", "triggered_at", F.col("icao_hex").alias("hex"), *RAW_FIELDS)
    else:
        j = log.select("doc_id", "seq", "rule_id", "triggered_at").join(
            raw.select("doc_id", "seq", "raw_flight", "raw_type", "raw_alt", "hex",
                       F.col("squawk").alias("raw_squawk")),
            ["doc_id", "seq"],
        )
    j = j.join(names, "rule_id", "left")
    flight = F.coalesce(strip_ws("raw_flight"), F.lit("Unknown"))
    typ = F.coalesce(F.col("raw_type"), F.lit("Unknown"))
    sq = F.col("raw_squawk")
    body = F.concat_ws(
        "\n",
        F.concat(F.lit("Aircraft: "), flight, F.lit(" ("), typ, F.lit(")")),
        F.concat(F.lit("ICAO: "), F.coalesce(F.col("hex"), F.lit(""))),
        F.when(sq.isNotNull() & (sq != ""), F.concat(F.lit("Squawk: "), sq)),
        F.concat(F.lit("Altitude: "), F.coalesce(F.col("raw_alt"), F.lit("0")), F.lit(" ft")),
        F.lit(""),
        F.concat(F.lit("Triggered: "), F.date_format(local_time("triggered_at", tz), "HH:mm:ss")),
    )
    return j.select(
        "doc_id", "seq", "rule_id",
        F.concat(F.lit("🚨 Alert: "), F.coalesce(F.col("name"), F.lit(""))).alias("title"),
        body.alias("body"),
    )


def alert_outbox(messages: DataFrame, log: DataFrame, enabled: bool = True) -> DataFrame:
    """Push notifications to queue (priority 1, dedup key rule|hex|UTC time); none when disabled."""
    keyed = messages.join(log.select("doc_id", "seq", "rule_id", "icao_hex", "triggered_at"), ["doc_id", "seq", "rule_id"])
    out = keyed.select(
        dedup_key().alias("dedup_key"),
        "rule_id", "title", "body", F.lit(1).alias("priority"),
    )
    return out if enabled else out.where(F.lit(False))


def dedup_key(rule_id="rule_id", icao_hex="icao_hex", triggered_at="triggered_at") -> Column:
    """Outbox key of an alert: rule|hex|UTC time to the second."""
    return F.concat_ws(
        "|", F.col(rule_id).cast("string"), F.col(icao_hex), F.date_format(triggered_at, "yyyy-MM-dd HH:mm:ss")
    )


def mark_delivered(history: DataFrame, receipts: DataFrame) -> DataFrame:
    """Set sent_push from delivery receipts (rows of `dedup_key`); no receipt leaves it false."""
    got = receipts.select("dedup_key").distinct().withColumn("_receipt", F.lit(True))
    return (
        history.withColumn("dedup_key", dedup_key())
        .join(got, "dedup_key", "left")
        .withColumn("sent_push", F.coalesce(F.col("_receipt"), F.lit(False)))
        .drop("_receipt", "dedup_key")
    )


# ---------------------------------------------------------------- history


def recent_alerts(history: DataFrame, rules: DataFrame, rule_id: int = 0, limit: int = 50) -> DataFrame:
    """The latest stored alerts with their current rule name; orphans drop out."""
    names = broadcast_if_small(rules.select(F.col("id").alias("rule_id"), F.col("name").alias("rule_name")), RULE_BROADCAST_ROWS)
    h = history if not rule_id else history.where(F.col("rule_id") == rule_id)
    j = h.join(names, "rule_id")
    order = [F.desc("triggered_at")] + [
        F.asc_nulls_first(c) for c in (
            "rule_id", "icao_hex", "callsign", "aircraft_type", "squawk", "altitude", "lat", "lon", "sent_push",
        )
    ]
    return ranked(j.orderBy(*order).limit(limit), order, "row_no").select(
        "row_no", "rule_id", "rule_name", "icao_hex", "callsign", "aircraft_type", "squawk",
        "altitude", "lat", "lon", "triggered_at", "sent_push",
    )


def alert_totals(history: DataFrame, as_of) -> DataFrame:
    """All stored alerts and those of the last 24 hours (orphans included)."""
    asof = _ts(as_of)
    recent = (F.col("triggered_at") > asof - F.expr("INTERVAL 24 HOURS")) & (F.col("triggered_at") <= asof)
    return history.agg(F.count(F.lit(1)).alias("total"), F.count_if(recent).alias("last_24h"))


def alerts_by_type(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored alerts per current rule type; alerts of deleted rules are left out."""
    types = broadcast_if_small(rules.select(F.col("id").alias("rule_id"), "type"), RULE_BROADCAST_ROWS)
    return history.select("rule_id").join(types, "rule_id").groupBy("type").agg(
        F.count(F.lit(1)).alias("alerts")
    )


def alert_rate_by_rule_day(history: DataFrame, tz: str) -> DataFrame:
    """Alerts per rule and local day with distinct aircraft and push share."""
    return (
        history.withColumn("date", local_date("triggered_at", tz))
        .groupBy("rule_id", "date")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.countDistinct("icao_hex").alias("aircraft"),
            F.count_if(F.col("sent_push")).alias("pushed"),
        )
        .withColumn("push_share", F.col("pushed") / F.col("alerts"))
    )


def dedup_alert_history(history: DataFrame) -> DataFrame:
    """Identical history rows collapsed into one, with their number of copies."""
    return history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
