"""Streaming sources of snapshot deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.schemas import TABLES
from skytally.sources.snapshots import file_id


def delivery_stream(
    spark: SparkSession, folder: str, pattern: str = "snapshot_docs*.parquet", files_per_trigger: int | None = 1000
) -> DataFrame:
    """Delivery rows (doc_id, receiver_id, path, file_time, body) from Parquet tables landing in `folder`.

    A table is a file, or a folder of part files, whose name matches `pattern`.
    `files_per_trigger` bounds a micro-batch (also when a backlog is drained
    with `availableNow`), so a batch's file list stays small.
    """
    reader = spark.readStream.schema(TABLES["snapshot_docs"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def snapshot_file_stream(spark: SparkSession, folder: str, receiver_id: int | None = None,
                         files_per_trigger: int | None = 10_000) -> DataFrame:
    """Delivery rows from raw snapshot JSON files landing in `folder` (one file per document)."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.load(folder)
    return raw.select(
        file_id(F.col("_metadata.file_path")).alias("doc_id"),
        F.lit(receiver_id).cast("bigint").alias("receiver_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("value").alias("body"),
    )
