"""Named jobs over a data folder: each takes (spark, folder, **parameters) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs from `folder` and runs the operators with the documented
defaults (`plans.settings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import alerts as AL
from skytally.operators import encounters as EN
from skytally.operators import flights as FL
from skytally.operators import legs as LG
from skytally.operators import minutes as MI
from skytally.operators import observations as O
from skytally.operators import receivers as RX
from skytally.operators import route_history as RH
from skytally.operators import routes as RT
from skytally.operators import rules as RU
from skytally.operators import sightings as S
from skytally.operators import tracks as TK
from skytally.operators import traffic as TR
from skytally.plans import store
from skytally.plans.inputs import Inputs
from skytally.plans.maintenance import look_up_once, store_route_history
from skytally.plans.settings import DEFAULT_AS_OF, DEFAULT_DAY, DEFAULT_TZ
from skytally.sources import snapshots as snap

# ---------------------------------------------------------------- documents


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct snapshot document with its clock and validity."""
    return snap.read_snapshots(Inputs(spark, folder).documents())


def snapshot_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: parseable, aircraft present, usable aircraft count."""
    return snap.snapshot_health(Inputs(spark, folder).documents())


def quarantine_bad_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries set aside with the reason they cannot be used."""
    return snap.quarantine_bad_snapshots(Inputs(spark, folder).docs())


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Paths delivered more than once."""
    return snap.duplicate_deliveries(Inputs(spark, folder).docs())


def late_files(spark: SparkSession, folder: str, lateness: str = "10 minutes", tz: str = DEFAULT_TZ) -> DataFrame:
    """Documents that arrived long after their own clock."""
    return snap.late_files(Inputs(spark, folder).documents(), lateness, tz)


# ------------------------------------------------------------- observations


def parse_observations(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Normalised aircraft observations of every valid document."""
    return Inputs(spark, folder, tz).observations()


def accepted_observations(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Positioned observations with airline and range."""
    return Inputs(spark, folder, tz).accepted()


def callsign_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct callsigns with airline designator and observation count."""
    return O.callsign_airlines(Inputs(spark, folder).observations())


def observation_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Range of each accepted observation from its receiver."""
    return O.observation_ranges(Inputs(spark, folder).accepted())


def emergency_squawks(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Aircraft squawking 7500/7600/7700 per local day."""
    return O.emergency_squawks(Inputs(spark, folder, tz).observations())


def approx_distinct_aircraft_daily(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Estimated distinct aircraft per local day."""
    return O.approx_distinct_aircraft_daily(Inputs(spark, folder, tz).observations())


def approx_altitude_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p95 altitude per aircraft type."""
    return O.approx_altitude_percentiles(Inputs(spark, folder).accepted())


def approx_top_callsigns(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The callsigns with most observations."""
    return O.top_callsigns(Inputs(spark, folder).observations(), n)


# ----------------------------------------------------------------- sightings


def build_sightings(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, skip_nulls: bool = False) -> DataFrame:
    """One sighting per (callsign, local date)."""
    return Inputs(spark, folder, tz).sightings(skip_nulls)


def callsign_hex_conflicts(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Callsign-days flown under more than one address."""
    return S.callsign_hex_conflicts(Inputs(spark, folder, tz).accepted())


def sighting_quality_daily(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per date, sightings with gaps or missing attributes."""
    return S.sighting_quality_daily(Inputs(spark, folder, tz).sightings())


def aircraft_activity(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per aircraft address, activity over the whole history."""
    return S.aircraft_activity(Inputs(spark, folder, tz).sightings())


# ------------------------------------------------------------------- traffic


def top_airlines(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ, n: int = 10) -> DataFrame:
    """The day's most frequent airlines."""
    return TR.top_airlines(Inputs(spark, folder, tz).sightings(), day, n)


def top_types(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ, n: int = 10) -> DataFrame:
    """The day's most frequent aircraft types."""
    return TR.top_types(Inputs(spark, folder, tz).sightings(), day, n)


def rare_airlines(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, max_count: int = 3, n: int = 5) -> DataFrame:
    """All-time rarest airlines."""
    return TR.rare_airlines(Inputs(spark, folder, tz).sightings(), max_count, n)


def rare_types(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, max_count: int = 3, n: int = 5) -> DataFrame:
    """All-time rarest aircraft types with their callsigns."""
    return TR.rare_types(Inputs(spark, folder, tz).shared_sightings(), max_count, n)


def day_summary(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ) -> DataFrame:
    """Flights of the day and the largest range."""
    return TR.day_summary(Inputs(spark, folder, tz).sightings(), day)


def overall_summary(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """All-time totals."""
    return TR.overall_summary(Inputs(spark, folder, tz).sightings())


def available_dates(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Dates with sightings, newest first."""
    return TR.available_dates(Inputs(spark, folder, tz).sightings())


def flights_per_day(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ, days: int = 14) -> DataFrame:
    """Flights per date over the last fourteen days."""
    return TR.flights_per_day(Inputs(spark, folder, tz).sightings(), as_of, tz, days)


def hourly_baseline(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Expected flights per local hour."""
    return TR.hourly_baseline(Inputs(spark, folder, tz).sightings(), as_of, tz)


def hourly_profile(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Actual flights per local hour beside the baseline."""
    return TR.hourly_profile(Inputs(spark, folder, tz).shared_sightings(), day, as_of, tz)


def traffic_vs_baseline(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hours departing most from the baseline."""
    return TR.traffic_vs_baseline(Inputs(spark, folder, tz).shared_sightings(), day, as_of, tz)


def rolling_airlines(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ, n: int = 7) -> DataFrame:
    """Hourly series of the last 24 hours for the top airlines."""
    return TR.rolling_airlines(Inputs(spark, folder, tz).sightings(), as_of, tz, n)


def rolling_types(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ, n: int = 7) -> DataFrame:
    """Hourly series of the last 24 hours for the top aircraft types."""
    return TR.rolling_types(Inputs(spark, folder, tz).sightings(), as_of, tz, n)


def type_mix_by_airline(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Flights per airline and aircraft type."""
    return TR.type_mix_by_airline(Inputs(spark, folder, tz).sightings())


def airline_daily_trend(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Flights per airline and local day."""
    return TR.airline_daily_trend(Inputs(spark, folder, tz).shared_sightings())


def live_aircraft(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ, minutes: int = 5, limit: int = 100) -> DataFrame:
    """Aircraft seen in the last five minutes."""
    return TR.live_aircraft(Inputs(spark, folder, tz).sightings(), as_of, tz, minutes, limit)


# -------------------------------------------------------------- flights


def _cache(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).table("route_cache")


def flights_for_day(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ) -> DataFrame:
    """The day's flights with cached route, newest first."""
    return FL.flights_for_day(Inputs(spark, folder, tz).sightings(), _cache(spark, folder), day)


def flights_by_type(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ, n: int = 10) -> DataFrame:
    """Drill-down per top aircraft type."""
    return FL.flights_by_type(Inputs(spark, folder, tz).shared_sightings(day=day), _cache(spark, folder), day, n)


def flights_by_airline(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ, n: int = 10) -> DataFrame:
    """Drill-down per top airline."""
    return FL.flights_by_airline(Inputs(spark, folder, tz).shared_sightings(day=day), _cache(spark, folder), day, n)


def airport_movements(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ) -> DataFrame:
    """The day's origins and destinations, one row each."""
    return FL.airport_movements(Inputs(spark, folder, tz).sightings(), _cache(spark, folder), day)


def top_airports(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ, n: int = 10) -> DataFrame:
    """The day's busiest airports."""
    return FL.top_airports(Inputs(spark, folder, tz).sightings(), _cache(spark, folder), day, n)


def flights_by_airport(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ, n: int = 10) -> DataFrame:
    """Drill-down per top airport."""
    return FL.flights_by_airport(Inputs(spark, folder, tz).shared_sightings(day=day), _cache(spark, folder), day, n)


def route_pairs_top(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ, n: int = 10) -> DataFrame:
    """The day's most frequent origin-destination pairs."""
    return FL.route_pairs_top(Inputs(spark, folder, tz).sightings(), _cache(spark, folder), day, n)


def flight_board(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ) -> DataFrame:
    """Display form of the day's flight table."""
    return FL.flight_board(flights_for_day(spark, folder, day, tz), tz)


def search_flights(spark: SparkSession, folder: str, text: str = "orb", day: str = DEFAULT_DAY, tz: str = DEFAULT_TZ) -> DataFrame:
    """Free-text search over the flight board."""
    return FL.search_flights(flight_board(spark, folder, day, tz), text)


# ---------------------------------------------------------------- routes


def parse_route_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Route replies parsed into success and twelve route fields."""
    return RT.parse_route_replies(Inputs(spark, folder).table("route_replies"))


def route_reply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Route service replies per outcome."""
    return RT.route_reply_outcomes(Inputs(spark, folder).table("route_replies"))


def replay_route_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The route cache rebuilt from all recorded replies."""
    return RT.replay_route_cache(Inputs(spark, folder).table("route_replies"))


def merge_route_cache(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The route cache after merging the last day's replies."""
    i = Inputs(spark, folder)
    return RT.merge_route_cache(i.table("route_cache"), i.table("route_replies"), as_of)


def stale_callsigns(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, since: str | None = None, days: int = 7) -> DataFrame:
    """Recent callsigns needing a route lookup."""
    i = Inputs(spark, folder)
    return RT.stale_callsigns(i.observations(), i.table("route_cache"), as_of, since, days)


def fetch_routes(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, since: str | None = None, days: int = 7,
                 ledger: str | None = None) -> DataFrame:
    """One recorded reply per stale callsign; with the `ledger` of an earlier run no lookup is repeated."""
    i = Inputs(spark, folder)
    stale = RT.stale_callsigns(i.observations(), i.table("route_cache"), as_of, since, days)
    ledger = ledger or store.run_folder(spark, "route_lookups")
    return look_up_once(spark, stale.checkpoint(), lambda todo: RT.fetch_recorded(todo, i.table("route_replies"), as_of), ledger, as_of, days)


def refresh_route_cache(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, since: str | None = None, days: int = 7) -> DataFrame:
    """The route cache after a refresh run at as_of."""
    i = Inputs(spark, folder)
    return RT.refresh_route_cache(i.observations(), i.table("route_cache"), i.table("route_replies"), as_of, since, days)


def lookup_routes(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, since: str | None = None, days: int = 7) -> DataFrame:
    """Routes of the recent callsigns from the refreshed cache."""
    i = Inputs(spark, folder)
    # The recent callsigns feed both the refresh and the lookup: derive them once.
    recent = RT.candidate_callsigns(i.observations(), as_of, since).checkpoint()
    refreshed = RT.refresh_for(recent, i.table("route_cache"), i.table("route_replies"), as_of, days)
    return RT.lookup_for(recent, refreshed)


def cached_route_count(spark: SparkSession, folder: str) -> DataFrame:
    """Successful and failed route cache entries."""
    return RT.cached_route_count(_cache(spark, folder))


# ---------------------------------------------------------------- alerts


def match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every (observation, enabled rule) match."""
    i = Inputs(spark, folder)
    return AL.match_rules(i.observations(), i.table("alert_rules"))


def suppress_recent_matches(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """Matches not already alerted in stored history within the cooldown."""
    i = Inputs(spark, folder)
    matches = AL.match_rules(i.observations(), i.table("alert_rules"))
    return AL.suppress_recent_matches(matches, i.table("alert_history"), minutes)


def alert_cooldown(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """Matches that fire under the cooldown replayed over all matches."""
    i = Inputs(spark, folder)
    return AL.alert_cooldown(AL.match_rules(i.observations(), i.table("alert_rules")), minutes)


def _alert_log(i: Inputs, minutes: int = 30, raw: bool = False) -> DataFrame:
    if not raw:
        matches = AL.match_rules(i.observations(), i.table("alert_rules"))
        return AL.alert_log_rows(matches, i.table("alert_history"), minutes)
    # Messages need the fields as sent: carry them through the match, so the
    # snapshots are parsed once.
    obs = O.normalize(O.explode_aircraft(i.documents()), i.tz, raw=True).withColumn(
        "raw_squawk", F.col("squawk")
    )
    matches = AL.match_rules(obs, i.table("alert_rules"), keep=AL.RAW_FIELDS)
    return AL.alert_log_rows(matches, i.table("alert_history"), minutes, keep=AL.RAW_FIELDS)


def alert_log(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """History rows of the alerts that fire, counting stored history."""
    return _alert_log(Inputs(spark, folder), minutes)


def alert_messages(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, minutes: int = 30) -> DataFrame:
    """Notification title and body per fired alert."""
    i = Inputs(spark, folder, tz)
    return AL.alert_messages(_alert_log(i, minutes, raw=True), None, i.table("alert_rules"), tz)


def alert_outbox(spark: SparkSession, folder: str, enabled: bool = True, tz: str = DEFAULT_TZ, minutes: int = 30) -> DataFrame:
    """Push notifications to queue for fired alerts."""
    i = Inputs(spark, folder, tz)
    log = _alert_log(i, minutes, raw=True)
    messages = AL.alert_messages(log, None, i.table("alert_rules"), tz)
    return AL.alert_outbox(messages, log, enabled)


def recent_alerts(spark: SparkSession, folder: str, rule_id: int = 0, limit: int = 50) -> DataFrame:
    """The latest stored alerts with rule names."""
    i = Inputs(spark, folder)
    return AL.recent_alerts(i.table("alert_history"), i.table("alert_rules"), rule_id, limit)


def alert_totals(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All stored alerts and those of the last 24 hours."""
    return AL.alert_totals(Inputs(spark, folder).table("alert_history"), as_of)


def alerts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts per current rule type."""
    i = Inputs(spark, folder)
    return AL.alerts_by_type(i.table("alert_history"), i.table("alert_rules"))


def alert_rate_by_rule_day(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Alerts per rule and local day."""
    return AL.alert_rate_by_rule_day(Inputs(spark, folder).table("alert_history"), tz)


def dedup_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Alert history with replayed writes collapsed."""
    return AL.dedup_alert_history(Inputs(spark, folder).table("alert_history"))


def apply_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The rule table after the change log."""
    i = Inputs(spark, folder)
    return RU.apply_rule_changes(i.table("alert_rules"), i.table("rule_changes"))


def rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Rules newest first with the number enabled."""
    return RU.rule_catalog(apply_rule_changes(spark, folder))


# ---------------------------------------------------------------- tracks


def position_log(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """One position row per accepted observation."""
    return TK.position_log(Inputs(spark, folder, tz).accepted())


def recent_positions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, hours: int = 2) -> DataFrame:
    """Positions of the last two hours."""
    return TK.recent_positions(position_log(spark, folder), as_of, hours)


def track_points(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, hours: int = 2, limit: int = 50, newest: bool = False) -> DataFrame:
    """Per callsign, up to 50 points of the last two hours."""
    return TK.track_points(recent_positions(spark, folder, as_of, hours), limit, newest)


def _latest_observations(i: Inputs, as_of: str) -> DataFrame:
    latest_docs = TK.latest_documents(i.documents(), as_of)
    return O.normalize(O.explode_aircraft(latest_docs), i.tz).select(*O.OBSERVATION_COLUMNS)


def attach_tracks(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, hours: int = 2, limit: int = 50, newest: bool = False) -> DataFrame:
    """Aircraft of each receiver's latest snapshot with their recent track."""
    i = Inputs(spark, folder)
    tracks = TK.track_arrays(track_points(spark, folder, as_of, hours, limit, newest))
    return TK.attach_tracks(_latest_observations(i, as_of), tracks)


def enhanced_snapshot(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, hours: int = 2, limit: int = 50) -> DataFrame:
    """Each receiver's latest snapshot as JSON with tracks embedded."""
    i = Inputs(spark, folder)
    tracks = TK.track_arrays(track_points(spark, folder, as_of, hours, limit))
    return TK.enhanced_snapshot(_latest_observations(i, as_of), tracks)


def cooldown_hot_keys(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """The cooldown over a stored match log, with the matches that each alert suppressed."""
    return AL.match_log_cooldown(Inputs(spark, folder).table("rule_matches"), minutes)


def range_alerts(spark: SparkSession, folder: str, min_range: float = 200.0, start: str = "06:00:00", end: str = "22:00:00",
                 minutes: int = 30, tz: str = DEFAULT_TZ) -> DataFrame:
    """Alerts for aircraft seen unusually far away, by day only."""
    i = Inputs(spark, folder, tz)
    return AL.range_alerts(O.ranged_observations(i.documents(), i.table("receivers"), tz), tz, min_range, start, end, minutes)


# ------------------------------------------------------------- receivers


def receiver_outages(spark: SparkSession, folder: str, minutes: int = 10) -> DataFrame:
    """Silences of each receiver that are longer than the threshold."""
    return RX.receiver_outages(Inputs(spark, folder).documents(), minutes)


def feed_health_daily(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, lateness: str = "10 minutes") -> DataFrame:
    """Per receiver and day, how well the feed delivered."""
    return RX.feed_health_daily(Inputs(spark, folder).docs(), tz, lateness)


def receiver_range_daily(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per receiver and day, its reach."""
    return RX.receiver_range_daily(Inputs(spark, folder, tz).accepted())


def receiver_range_by_bearing(spark: SparkSession, folder: str) -> DataFrame:
    """Farthest observation per receiver and 10-degree bearing sector."""
    i = Inputs(spark, folder)
    return RX.receiver_range_by_bearing(i.accepted(), i.table("receivers"))


def receiver_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots, entries and accepted observations per receiver and UTC hour."""
    return RX.receiver_hourly_volume(Inputs(spark, folder).documents())


def airport_daily_trend(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Movements, departures and arrivals per airport and local day over the whole history."""
    return FL.airport_daily_trend(Inputs(spark, folder, tz).sightings(), _cache(spark, folder))


def flight_durations(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """How long each airline's flights stayed in sight, per local day."""
    return TR.flight_durations(Inputs(spark, folder, tz).sightings())


# --------------------------------------------------------------- network


def flight_legs(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, minutes: int = 30) -> DataFrame:
    """The actual flights of every aircraft over all receivers, parted by long silences."""
    return LG.flight_legs(Inputs(spark, folder, tz).accepted(), tz, minutes)


def minute_tracks(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """Where every aircraft was at each whole minute of its flights, over all receivers, for replays and comparisons."""
    return MI.minute_tracks(Inputs(spark, folder).accepted(), minutes)


def close_encounters(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, miles: float = 5.0, feet: int = 1000) -> DataFrame:
    """Pairs of aircraft that came close to each other in the air, per day."""
    return EN.close_encounters(Inputs(spark, folder, tz).accepted(), tz, miles, feet)


def route_plausibility(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Cached routes against where the flights were seen, to find wrong ones."""
    return RT.route_plausibility(Inputs(spark, folder, tz).accepted(), _cache(spark, folder))


def routes_as_known(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, history: str | None = None) -> DataFrame:
    """Every flight with the route known on its day, so that later lookups don't rewrite old reports.

    The routes that changed since the last run are added to the table `history`.
    """
    i = Inputs(spark, folder, tz)
    days = RH.daily_routes(RT.parse_route_replies(i.table("route_replies")), tz).checkpoint()
    store_route_history(spark, days, history or store.run_folder(spark, "route_history"))
    return RH.routes_as_known(i.sightings(), days)
