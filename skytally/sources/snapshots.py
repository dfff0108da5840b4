"""Snapshot documents: delivery dedup, validation, clock and feed health.

A snapshot document is one JSON file a receiver delivered.  The same path can
be delivered more than once; the delivery with the smallest doc_id is the
document, later ones are repeats.  Bodies are parsed once with a declared
schema (`from_json`, permissive), so malformed files become invalid rows and
never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import local_date, strip_ws
from skytally.functions.sizing import broadcast_if_small, fits
from skytally.schemas import AIRCRAFT, CORRUPT_FIELD, SNAPSHOT

# Repeats are removed with a broadcast anti-join while there are at most this
# many of them; beyond it the documents are semi-joined to the first
# deliveries with a shuffle on the (unique) doc_id.
REPEAT_BROADCAST_ROWS = 2_000_000

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def first_deliveries(docs: DataFrame) -> DataFrame:
    """Keep, per path, only the delivery with the smallest doc_id.

    Only the narrow (path, doc_id) columns are aggregated.  While the repeats
    are few enough to broadcast (checked by a count), bodies are not
    shuffled at all; beyond that the anti-join shuffles on the unique doc_id.
    """
    repeats = repeat_ids(docs)
    side = F.broadcast(repeats) if fits(repeats, REPEAT_BROADCAST_ROWS) else repeats
    return docs.join(side, "doc_id", "left_anti")


def repeat_ids(docs: DataFrame) -> DataFrame:
    """doc_id of every delivery whose path was delivered with a smaller doc_id (narrow columns only)."""
    ids = docs.select("path", "doc_id")
    firsts = ids.groupBy("path").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return ids.select("doc_id").join(firsts, "doc_id", "left_anti")


def with_repeat_flag(docs: DataFrame) -> DataFrame:
    """Add `is_repeat`: a smaller doc_id was delivered under the same path.

    The flag is joined on the unique doc_id (repeats broadcast after a count),
    so deliveries are never grouped by path and a path copied many times
    cannot skew a task.
    """
    repeats = repeat_ids(docs).withColumn("is_repeat", F.lit(True))
    side = F.broadcast(repeats) if fits(repeats, REPEAT_BROADCAST_ROWS) else repeats
    return docs.join(side, "doc_id", "left").withColumn(
        "is_repeat", F.coalesce(F.col("is_repeat"), F.lit(False))
    )


def with_parsed_body(docs: DataFrame) -> DataFrame:
    """Parse `body` and add is_json, valid, n_aircraft, observed_at, clock_from_file, aircraft.

    is_json: the body is a JSON object.  valid: it has an 'aircraft' array.
    observed_at: the snapshot's 'now' cut to whole seconds, else the file time
    cut to seconds (clock_from_file).

    The body is parsed exactly once per row: the parsed struct and the aircraft
    are produced by generators (`inline` of a one-element array), which
    predicates and projections above them cannot inline back into the scan.
    """
    parsed = F.inline(F.array(F.struct(F.from_json(F.col("body"), SNAPSHOT, _PARSE_OPTIONS).alias("_j"))))
    j = F.col("_j")
    is_json = (
        # An empty or blank body parses to NULL.
        F.when(j.isNull(), F.lit(False))
        .when(j[CORRUPT_FIELD].isNull(), F.lit(True))
        # A field of an unexpected type also sets the corrupt column; only
        # then check well-formedness separately.
        .otherwise(F.json_object_keys(F.col("body")).isNotNull())
    )
    # An element that is no object spoils the typed array: then each element is parsed on its own.
    elements = F.from_json(F.get_json_object("body", "$.aircraft"), "array<string>")
    one_by_one = F.when(
        F.col("is_json") & F.get_json_object("body", "$.aircraft").startswith("["),
        F.transform(elements, lambda e: F.from_json(e, AIRCRAFT)),
    )
    valid = F.coalesce(F.col("is_json") & F.col("aircraft").isNotNull(), F.lit(False))
    now = F.when(F.col("valid"), j["now"])
    return (
        docs.select("*", parsed)
        .withColumn("is_json", is_json)
        .select("*", F.inline(F.array(F.struct(F.coalesce(j["aircraft"], one_by_one).alias("aircraft")))))
        .withColumn("valid", valid)
        .withColumn("n_aircraft", F.when(F.col("valid"), F.size("aircraft")).otherwise(0))
        .withColumn("clock_from_file", now.isNull())
        .withColumn(
            "observed_at",
            F.when(now.isNotNull(), F.timestamp_seconds(F.floor(now))).otherwise(
                F.date_trunc("second", F.col("file_time"))
            ),
        )
        .withColumn("aircraft", F.when(F.col("valid"), F.col("aircraft")))
        .drop("_j")
    )


def documents(docs: DataFrame) -> DataFrame:
    """First deliveries with their parsed body (see `with_parsed_body`)."""
    return with_parsed_body(first_deliveries(docs))


def read_snapshots(documents: DataFrame) -> DataFrame:
    """One row per distinct snapshot document with its clock and validity (from `documents`)."""
    return documents.select(
        "doc_id", "receiver_id", "path", "observed_at", "clock_from_file", "valid",
        F.col("n_aircraft").cast("int").alias("n_aircraft"),
    )


def accepted_count(aircraft: Column) -> Column:
    """Elements with a non-empty stripped callsign and non-zero numeric lat and lon."""
    return F.size(
        F.filter(
            aircraft,
            lambda a: (F.coalesce(strip_ws(a["flight"]), F.lit("")) != "")
            & F.coalesce((a["lat"] != 0) & (a["lon"] != 0), F.lit(False)),
        )
    )


def snapshot_health(documents: DataFrame) -> DataFrame:
    """Per document: is it JSON, does it hold an aircraft array, how many usable aircraft."""
    return documents.select(
        "doc_id",
        "receiver_id",
        "is_json",
        F.col("valid").alias("has_aircraft"),
        F.col("n_aircraft").cast("int").alias("n_aircraft"),
        F.when(F.col("valid"), accepted_count(F.col("aircraft"))).otherwise(0).cast("int").alias(
            "n_accepted"
        ),
        F.col("valid").alias("healthy"),
    )


def classify_deliveries(docs: DataFrame) -> DataFrame:
    """Every delivery with `reason`: NULL when usable, else the first rejection reason."""
    flagged = with_parsed_body(with_repeat_flag(docs))
    reason = (
        F.when(F.col("is_repeat"), F.lit("duplicate_path"))
        .when(~F.col("is_json"), F.lit("not_json"))
        .when(~F.col("valid"), F.lit("no_aircraft"))
    )
    return flagged.withColumn("reason", reason)


def quarantine_bad_snapshots(docs: DataFrame) -> DataFrame:
    """Deliveries that cannot be used, with the reason (repeats, non-JSON, no aircraft array)."""
    return (
        classify_deliveries(docs)
        .where(F.col("reason").isNotNull())
        .select("doc_id", "receiver_id", "path", "file_time", "reason")
    )


def split_quarantine(docs: DataFrame, quarantine_path: str) -> DataFrame:
    """Append rejected deliveries to the quarantine table; return the usable ones unchanged."""
    classified = classify_deliveries(docs).persist()
    (
        classified.where(F.col("reason").isNotNull())
        .select("doc_id", "receiver_id", "path", "file_time", "reason")
        .write.mode("append")
        .parquet(quarantine_path)
    )
    return classified.where(F.col("reason").isNull()).select(*docs.columns)


def duplicate_deliveries(docs: DataFrame) -> DataFrame:
    """Paths delivered more than once, with their first/last delivery and body identity.

    Counting uses the narrow columns only; bodies are digested (md5 and sha1)
    just for the repeated paths, found through a size-checked semi-join.
    """
    repeated = (
        docs.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.min("file_time").alias("first_arrival"),
            F.max("file_time").alias("last_arrival"),
        )
        .where(F.col("deliveries") > 1)
    )
    digest = F.struct(F.md5("body"), F.sha1("body"))
    bodies = (
        docs.join(broadcast_if_small(repeated.select("path")), "path", "left_semi")
        .groupBy("path")
        .agg(F.min(digest).alias("_lo"), F.max(digest).alias("_hi"))
    )
    return repeated.join(bodies, "path").select(
        "path", "deliveries", "first_doc_id", "last_doc_id", "first_arrival", "last_arrival",
        (F.col("_lo") == F.col("_hi")).alias("same_body"),
    )


def late_files(documents: DataFrame, lateness: str = "10 minutes", tz: str = "Europe/Berlin") -> DataFrame:
    """Documents whose own clock is more than `lateness` before their arrival."""
    return documents.where(
        ~F.col("clock_from_file")
        & (F.col("file_time") > F.col("observed_at") + F.expr(f"INTERVAL {lateness}"))
    ).select(
        "doc_id",
        "receiver_id",
        "observed_at",
        "file_time",
        F.floor(
            (F.unix_micros(F.col("file_time")) - F.unix_micros(F.col("observed_at"))) / 1_000_000
        ).cast("bigint").alias("delay_seconds"),
        local_date("observed_at", tz).alias("date"),
        local_date("file_time", tz).alias("arrival_date"),
    )


def file_id(path: Column) -> Column:
    """A file's document id: 63 bits of its path's hash.  Files landing in the same second stay apart."""
    return F.xxhash64(path).bitwiseAND((1 << 63) - 1)


def read_snapshot_files(spark: SparkSession, path, receiver_id: int | None = None) -> DataFrame:
    """Read landed snapshot JSON files as delivery rows (doc_id, receiver_id, path, file_time, body).

    Each file is one document (whole-text read, no schema inference), named by `file_id`.
    """
    raw = spark.read.format("text").option("wholetext", True).load(path if isinstance(path, (str, list)) else str(path))
    rows = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("value").alias("body"),
    )
    return rows.select(
        file_id(F.col("path")).alias("doc_id"),
        F.lit(receiver_id).cast("bigint").alias("receiver_id"),
        "path",
        "file_time",
        "body",
    )
