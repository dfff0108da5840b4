"""Size-checked broadcasting.

A side is broadcast only after counting it against a row bound; beyond the
bound the join is left to a shuffle (sort-merge, with AQE skew handling).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default bound for broadcasting a narrow side (ids or a few short columns).
BROADCAST_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows.

    A plain distributed count (partial counts per task); a `limit` would pull
    up to the bound into a single partition first.
    """
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """`broadcast(df)` when its row count is within the bound, else `df` unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df


def spread_partitions(scan: DataFrame) -> int | None:
    """Cores to spread a scan over when it yields fewer partitions than that, else None."""
    if scan.isStreaming:
        return None
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return cores if scan.rdd.getNumPartitions() < cores else None


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A large table arrives in many splits and is returned unchanged; a table
    stored as one big row group would otherwise be parsed by a single task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: How much of a table of packed JSON one task reads; unpacked it is several times as much.
SPLIT_BYTES = 32 << 20
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_splits(spark: SparkSession, most: int = SPLIT_BYTES) -> Iterator[None]:
    """Tables scanned within are read in splits of at most `most` bytes, so a larger table takes more tasks, not larger ones."""
    before = spark.conf.get(SPLIT_SETTING)
    number, unit = re.match(r"(\d+)(\w?)", before).groups()
    size = int(number) << {"k": 10, "m": 20, "g": 30, "t": 40}.get(unit.lower(), 0)
    spark.conf.set(SPLIT_SETTING, min(size, most))
    try:
        yield
    finally:
        spark.conf.set(SPLIT_SETTING, before)


def even_partitions(scan: DataFrame) -> int | None:
    """Tasks to deal a scan's rows over when one of its own holds over a quarter more than its share, else None.

    Parquet is read in whole row groups: where these are larger than a split, one task reads all
    of a group, and the tasks of its other splits find nothing.  Rows are counted without reading them.
    """
    parts = scan.rdd.getNumPartitions()
    shares = scan.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"))
    most, total = shares.agg(F.max("n"), F.sum("n")).first()
    return parts if total and most > 1.25 * ceil(total / parts) else None
