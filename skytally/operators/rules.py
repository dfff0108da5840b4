"""Rule management: apply an ordered change log of inserts, updates and deletes.

The log is replayed declaratively with window functions per rule id (no
per-row driver loop): the presence of an id before each change is the last
presence-setting event before it (a valid insert sets it, a delete clears
it); an insert is accepted only for an absent id with non-empty name, type
and value; the final fields are those of the last accepted insert (or the
base row), patched by the later non-NULL update fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.ordering import ranked

RULE_COLUMNS = ["id", "name", "type", "value", "enabled", "created_at"]


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def _replayed(rules: DataFrame, changes: DataFrame) -> DataFrame:
    base = rules.select(
        F.lit(0).cast("bigint").alias("change_seq"), F.lit("base").alias("op"), *RULE_COLUMNS[:5],
        F.col("created_at").alias("changed_at"),
    )
    log = changes.select("change_seq", "op", "id", "name", "type", "value", "enabled", "changed_at")
    events = base.unionByName(log)
    valid_insert = (F.col("op") == "insert") & _nonempty("name") & _nonempty("type") & _nonempty("value")
    sets = (
        F.when(F.col("op") == "base", F.lit(True))
        .when(F.col("op") == "delete", F.lit(False))
        .when(valid_insert, F.lit(True))
    )
    by_id = Window.partitionBy("id").orderBy("change_seq")
    before = by_id.rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn(
        "present_before", F.coalesce(F.last(sets, ignorenulls=True).over(before), F.lit(False))
    )
    return events.withColumn(
        "accepted",
        F.when(F.col("op") == "base", F.lit(True))
        .when(F.col("op") == "insert", valid_insert & ~F.col("present_before"))
        .when(F.col("op").isin("update", "delete"), F.col("present_before"))
        .otherwise(F.lit(False)),
    )


def rejected_inserts(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Inserts the rule editor refuses: missing fields or an id already present."""
    ev = _replayed(rules, changes)
    return ev.where((F.col("op") == "insert") & ~F.col("accepted")).select(
        "change_seq", "id", "name", "type", "value",
        F.when(F.col("present_before"), F.lit("id_exists")).otherwise(F.lit("missing_field")).alias("reason"),
    )


def apply_rule_changes(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """The rule table after replaying the change log in change_seq order."""
    ev = _replayed(rules, changes).where(F.col("accepted"))
    by_id = Window.partitionBy("id").orderBy("change_seq")
    ev = ev.withColumn(
        "present_after",
        F.last(
            F.when(F.col("op").isin("base", "insert"), F.lit(True)).when(F.col("op") == "delete", F.lit(False)),
            ignorenulls=True,
        ).over(by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    )
    start = F.max(F.when(F.col("op").isin("base", "insert"), F.col("change_seq"))).over(Window.partitionBy("id"))
    current = ev.where(F.col("present_after")).withColumn("_start", start).where(
        (F.col("change_seq") >= F.col("_start")) & (F.col("op") != "delete")
    )

    def latest(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("change_seq"))).alias(c)

    return current.groupBy("id").agg(
        latest("name"), latest("type"), latest("value"),
        F.coalesce(
            F.max_by(F.col("enabled"), F.when(F.col("enabled").isNotNull(), F.col("change_seq"))),
            F.lit(True),
        ).alias("enabled"),
        F.max_by(
            F.col("changed_at"), F.when(F.col("op").isin("base", "insert"), F.col("change_seq"))
        ).alias("created_at"),
    ).select(*RULE_COLUMNS)


def rule_catalog(rules_now: DataFrame) -> DataFrame:
    """Rules newest first with the number enabled in every row."""
    numbered = ranked(rules_now, [F.desc("created_at"), F.asc("id")], "row_no")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return numbered.withColumn(
        "n_enabled", F.count_if(F.col("enabled")).over(everything)
    ).select("row_no", *RULE_COLUMNS, "n_enabled")
