"""Route enrichment: parse route service replies, find stale callsigns, refresh the cache.

The route cache is a type-1 dimension keyed by callsign: one row, the latest
lookup, kept for failures too (a failed lookup stores NULL route fields and
counts as fresh for seven days).  Lookups go to a route service; recorded
replies stand in for it, and `fetch_with` runs a caller-supplied fetcher on
executors for live lookups.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import haversine_nm
from skytally.functions.sizing import broadcast_if_small
from skytally.schemas import CORRUPT_FIELD, ROUTE_FIELDS, ROUTE_REPLY

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}

# Routes (a callsign, two codes and four coordinates) are broadcast up to so many rows.
ROUTE_BROADCAST_ROWS = 500_000

CACHE_COLUMNS = ["callsign", *ROUTE_FIELDS, "last_updated", "api_success"]

_AIRPORT_FIELDS = [
    ("iata", "iata_code"), ("icao", "icao_code"), ("name", "name"),
    ("country", "country_iso_name"), ("lat", "latitude"), ("lon", "longitude"),
]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def with_parsed_reply(replies: DataFrame) -> DataFrame:
    """Add success, outcome and the twelve route fields to reply rows.

    success: status 200 and a body whose 'response' is an object holding a
    'flightroute' object (possibly empty).  A missing or null airport gives
    NULL fields and still succeeds.  The body is parsed once per row (the
    parsed struct comes out of a generator, so it is not re-evaluated).
    """
    parsed = F.inline(
        F.array(F.struct(F.from_json(F.col("body"), ROUTE_REPLY, _PARSE_OPTIONS).alias("_j")))
    )
    j = F.col("_j")
    route = j["response"]["flightroute"]
    well_formed = F.when(j.isNotNull() & j[CORRUPT_FIELD].isNull(), F.lit(True)).otherwise(
        F.get_json_object(F.col("body"), "$").isNotNull()
    )
    success = F.coalesce((F.col("status") == 200) & j.isNotNull() & route.isNotNull(), F.lit(False))
    fields = [
        F.when(F.col("success"), route[side][src]).alias(f"{side}_{dst}")
        for side in ("origin", "destination")
        for dst, src in _AIRPORT_FIELDS
    ]
    outcome = (
        F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("http_error"))
        .when(~F.col("_well_formed"), F.lit("malformed"))
        .when(~F.col("success"), F.lit("not_found"))
        .when(F.col("origin_iata").isNull() | F.col("destination_iata").isNull(), F.lit("partial"))
        .otherwise(F.lit("success"))
    )
    return (
        replies.select("*", parsed)
        .withColumn("_well_formed", well_formed)
        .withColumn("success", success)
        .select(*replies.columns, "_well_formed", "success", *fields)
        .withColumn("outcome", outcome)
        .drop("_well_formed")
    )


def parse_route_replies(replies: DataFrame) -> DataFrame:
    """One row per reply: success and the twelve flat origin/destination fields."""
    return with_parsed_reply(replies).select(
        "reply_id", "callsign", "fetched_at", "status", "success", *ROUTE_FIELDS
    )


def route_reply_outcomes(replies: DataFrame) -> DataFrame:
    """Replies per outcome (http_error, malformed, not_found, partial, success)."""
    return (
        with_parsed_reply(replies)
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.countDistinct(F.upper("callsign")).alias("callsigns"),
        )
    )


def latest_reply_ids(replies: DataFrame, since=None, as_of=None) -> DataFrame:
    """Per upper-cased callsign, the reply with the greatest (fetched_at, reply_id).

    Only the narrow key columns are aggregated; returns (key, reply_id).
    """
    r = replies
    if as_of is not None:
        r = r.where(F.col("fetched_at") <= _ts(as_of))
    if since is not None:
        r = r.where(F.col("fetched_at") > _ts(since))
    return (
        r.groupBy(F.upper("callsign").alias("key"))
        .agg(F.max(F.struct("fetched_at", "reply_id")).alias("_m"))
        .select("key", F.col("_m.reply_id").alias("reply_id"))
    )


def _as_cache_rows(parsed: DataFrame, callsign: Column, last_updated: Column) -> DataFrame:
    return parsed.select(
        callsign.alias("callsign"),
        *ROUTE_FIELDS,
        last_updated.alias("last_updated"),
        F.coalesce(F.col("success"), F.lit(False)).alias("api_success"),
    )


def replay_route_cache(replies: DataFrame) -> DataFrame:
    """Rebuild the cache from all recorded replies; the latest reply decides each callsign."""
    latest = latest_reply_ids(replies)
    parsed = parse_route_replies(replies.join(latest.select("reply_id"), "reply_id", "left_semi"))
    return _as_cache_rows(parsed, F.upper("callsign"), F.col("fetched_at"))


def upsert_cache(cache: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace whole cache rows by callsign (type-1 upsert); other rows are unchanged."""
    kept = cache.join(rows.select("callsign"), "callsign", "left_anti")
    return kept.select(*CACHE_COLUMNS).unionByName(rows.select(*CACHE_COLUMNS))


def merge_route_cache(cache: DataFrame, replies: DataFrame, as_of) -> DataFrame:
    """Merge the replies of the day before `as_of` into the cache, replacing whole rows."""
    asof = _ts(as_of)
    latest = latest_reply_ids(replies, since=asof - F.expr("INTERVAL 1 DAY"), as_of=asof)
    parsed = parse_route_replies(replies.join(latest.select("reply_id"), "reply_id", "left_semi"))
    return upsert_cache(cache, _as_cache_rows(parsed, F.upper("callsign"), F.col("fetched_at")))


def candidate_callsigns(obs: DataFrame, as_of, since=None) -> DataFrame:
    """Distinct non-empty callsigns observed in (since, as_of]; since defaults to as_of - 24 h."""
    asof = _ts(as_of)
    lo = asof - F.expr("INTERVAL 24 HOURS") if since is None else _ts(since)
    return (
        obs.where((F.col("observed_at") > lo) & (F.col("observed_at") <= asof) & (F.col("callsign") != ""))
        .select("callsign")
        .distinct()
    )


def stale_among(candidates: DataFrame, cache: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Candidate callsigns whose cache row is missing or at least `days` old at as_of."""
    asof = _ts(as_of)
    cached = cache.select("callsign", "last_updated")
    return (
        candidates.join(cached, "callsign", "left")
        .where(
            F.col("last_updated").isNull()
            | (F.col("last_updated") <= asof - F.make_dt_interval(days=F.lit(days)))
        )
        .select("callsign", F.col("last_updated").isNotNull().alias("cached"), "last_updated")
    )


def stale_callsigns(obs: DataFrame, cache: DataFrame, as_of, since=None, days: int = 7) -> DataFrame:
    """Recent callsigns whose cache row is missing or at least `days` old."""
    return stale_among(candidate_callsigns(obs, as_of, since), cache, as_of, days)


def fetch_recorded(stale: DataFrame, replies: DataFrame, as_of) -> DataFrame:
    """Look each stale callsign up in the recorded replies (case-insensitive, latest by as_of).

    A callsign without a reply yields NULL status, body and reply_id: an
    unanswered call is a row, never a failed job.
    """
    latest = latest_reply_ids(replies, as_of=as_of)
    keyed = stale.select("callsign").withColumn("key", F.upper("callsign"))
    return (
        keyed.join(latest, "key", "left")
        .join(replies.select("reply_id", "status", "body"), "reply_id", "left")
        .select("callsign", "reply_id", "status", "body")
    )


def fetch_with(
    stale: DataFrame, fetcher: Callable[[str], tuple[int | None, str | None]], partitions: int | None = None
) -> DataFrame:
    """Call a live route service on executors: `fetcher(callsign) -> (status, body)`.

    Errors become rows with NULL status and body.  The result must be
    materialised (written or checkpointed) before it is read twice, so a
    retried stage never repeats a call that already succeeded.
    """

    def call(batches):
        for pdf in batches:
            status, body = [], []
            for cs in pdf["callsign"]:
                try:
                    s, b = fetcher(cs)
                except Exception:
                    s, b = None, None
                status.append(s)
                body.append(b)
            yield pd.DataFrame(
                {"callsign": pdf["callsign"], "reply_id": [None] * len(pdf),
                 "status": pd.array(status, dtype="Int32"), "body": body}
            )

    src = stale.select("callsign")
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(call, "callsign string, reply_id bigint, status int, body string")


def refreshed_rows(fetched: DataFrame, as_of) -> DataFrame:
    """Cache rows for fetched replies, stamped `as_of`; a missing or failed reply stores NULLs."""
    parsed = with_parsed_reply(
        fetched.select(
            "callsign", "reply_id", "status", F.coalesce(F.col("body"), F.lit("")).alias("body"),
            _ts(as_of).alias("fetched_at"),
        )
    )
    return _as_cache_rows(parsed, F.col("callsign"), F.col("fetched_at"))


def looked_up(candidates: DataFrame, cache: DataFrame, replies: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The new cache rows of the candidates that need a lookup: the rows that a refresh changes."""
    stale = stale_among(candidates, cache, as_of, days)
    return refreshed_rows(fetch_recorded(stale, replies, as_of), as_of).select(*CACHE_COLUMNS)


def refresh_for(candidates: DataFrame, cache: DataFrame, replies: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The refresh job over given candidate callsigns: stale -> lookups -> parsed replies -> upsert."""
    return upsert_cache(cache, looked_up(candidates, cache, replies, as_of, days))


def refresh_route_cache(obs: DataFrame, cache: DataFrame, replies: DataFrame, as_of, since=None, days: int = 7) -> DataFrame:
    """The refresh job: stale callsigns -> lookups -> parsed replies -> upserted cache."""
    return refresh_for(candidate_callsigns(obs, as_of, since), cache, replies, as_of, days)


def lookup_for(candidates: DataFrame, refreshed_cache: DataFrame) -> DataFrame:
    """Read-through lookup of candidate callsigns in the refreshed cache; failures absent."""
    good = refreshed_cache.where(F.col("api_success")).select("callsign", *ROUTE_FIELDS)
    return candidates.join(good, "callsign")


def lookup_routes(obs: DataFrame, refreshed_cache: DataFrame, as_of, since=None) -> DataFrame:
    """Read-through lookup: each recent callsign's route from the refreshed cache; failures absent."""
    return lookup_for(candidate_callsigns(obs, as_of, since), refreshed_cache)


def cached_route_count(cache: DataFrame) -> DataFrame:
    """Successful and failed cache entries, of any age."""
    return cache.agg(
        F.count_if(F.col("api_success")).alias("cached_routes"),
        F.count_if(~F.col("api_success")).alias("failures"),
    )


def route_plausibility(accepted: DataFrame, cache: DataFrame) -> DataFrame:
    """Per callsign and day, how far off its cached route the flight was seen at best.

    via_nm is the shortest way from origin to destination through one of the observations,
    detour its ratio to the direct way: near 1 on the right route, far above it on a wrong one.
    """
    ends = ["origin_lat", "origin_lon", "destination_lat", "destination_lon"]
    known = F.col("api_success")
    for c in ends:
        known &= F.col(c).isNotNull()
    routes = cache.where(known).select("callsign", "origin_iata", "destination_iata", *ends)
    seen = accepted.select("callsign", "date", "lat", "lon").join(broadcast_if_small(routes, ROUTE_BROADCAST_ROWS), "callsign")
    via = haversine_nm("origin_lat", "origin_lon", "lat", "lon") + haversine_nm("lat", "lon", "destination_lat", "destination_lon")
    best = seen.groupBy("callsign", "date", "origin_iata", "destination_iata", *ends).agg(F.count("*").alias("observations"), F.min(via).alias("via_nm"))
    route = haversine_nm(*ends)
    same = (F.col("origin_lat") == F.col("destination_lat")) & (F.col("origin_lon") == F.col("destination_lon"))
    return best.select(
        "callsign", "date", "origin_iata", "destination_iata", "observations", route.alias("route_nm"), "via_nm",
        F.when(~same, F.col("via_nm") / route).alias("detour"),
    )
