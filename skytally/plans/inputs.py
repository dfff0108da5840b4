"""Shared inputs of the jobs: the tables of one data folder and the derived flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.sizing import spread, spread_partitions
from skytally.operators import observations as O
from skytally.operators import sightings as S
from skytally.operators.traffic import on_day
from skytally.plans import store
from skytally.plans.settings import DEFAULT_TZ
from skytally.sources import snapshots as snap
from skytally.sources.tables import read_table


class Inputs:
    """Lazily built DataFrames over the tables of `folder`."""

    def __init__(self, spark: SparkSession, folder: str, tz: str = DEFAULT_TZ):
        # Instants are stored and compared in UTC and local time comes from `tz`;
        # date and hour extraction read the session zone, so it must be UTC.
        if spark.conf.get("spark.sql.session.timeZone") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.folder = folder
        self.tz = tz
        # Kept by `store_sightings` or by the collector; a date depends on its zone.
        self.sightings_table = f"{folder}/sightings/{tz.replace('/', '-')}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def raw_docs(self) -> DataFrame:
        return self.table("snapshot_docs")

    def docs(self) -> DataFrame:
        """Every delivery; a table stored in few large row groups is spread over all cores."""
        return spread(self.raw_docs())

    def documents(self) -> DataFrame:
        """First deliveries, parsed.  Only the bodies that survive the repeat check are spread."""
        raw = self.raw_docs()
        firsts = snap.first_deliveries(raw)
        parts = spread_partitions(raw)
        if parts:
            firsts = firsts.repartition(parts)
        return snap.with_parsed_body(firsts)

    def observations(self) -> DataFrame:
        return O.parse_observations(self.documents(), self.tz)

    def accepted(self) -> DataFrame:
        return O.accepted_observations(self.documents(), self.table("receivers"), self.tz)

    def has_sightings(self) -> bool:
        """Whether sightings of this time zone are stored."""
        return store.exists(self.spark, self.sightings_table)

    def store_sightings(self, table: str | None = None) -> None:
        """Roll the snapshots up once and keep the sightings by date, for all reports that follow."""
        partials = S.sighting_partials(self.accepted())
        table = table or self.sightings_table
        store.write_batch(partials, table, store.last_batch(self.spark, table) + 1, ("date",))
        self.sightings_table = table

    def sightings(self, skip_nulls: bool = False) -> DataFrame:
        """Daily sightings: the stored ones where the folder holds them, else rolled up from all snapshots."""
        if not self.has_sightings():
            return S.build_sightings(self.accepted(), skip_nulls)
        stored = store.read_days(self.spark, self.sightings_table, S.PARTIAL_SCHEMA)
        return S.finalize(stored.where("callsign is not null"), skip_nulls)

    def shared_sightings(self, skip_nulls: bool = False, day=None) -> DataFrame:
        """Sightings written once to the checkpoint folder, for reports that read them in
        several branches (each branch would otherwise re-parse every snapshot); only those of `day` if given."""
        rows = self.sightings(skip_nulls)
        if day is not None:
            rows = on_day(rows, day)
        return rows if self.has_sightings() else rows.checkpoint(eager=True)
