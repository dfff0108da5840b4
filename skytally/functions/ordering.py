"""Ranking helpers: for small, already limited results and for lists of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Number the rows 1..n in `order` (ties get distinct numbers).

    Only for results whose size is bounded by a limit or by the calendar:
    the window has no partition key, so it runs in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_within(df: DataFrame, keys, order, name: str = "row_no") -> DataFrame:
    """Number the rows 1..n within each group of `keys` in `order`."""
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")
    )


def numbered_by_time(df: DataFrame, keys, time: str, order, name: str = "row_no") -> DataFrame:
    """Number the rows 1..n within each group of `keys`, newest `time` first, then by `order`.

    For groups too large for one task: rows are counted per minute, and only
    the rows of a minute are sorted together.  `time` spans a day, so the
    minutes' counts are few enough to broadcast.  Rows without keys or time drop out.
    """
    # Stored once: the counts and the numbering read the same rows.
    df = df.withColumn("_minute", F.date_trunc("minute", time)).checkpoint()
    minutes = df.groupBy(*keys, "_minute").agg(F.count("*").alias("_n"))
    newer = Window.partitionBy(*keys).orderBy(F.desc("_minute")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = minutes.select(*keys, "_minute", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_ahead"))
    within = Window.partitionBy(*keys, "_minute").orderBy(F.desc(time), *order)
    placed = df.withColumn("_place", F.row_number().over(within)).join(F.broadcast(ahead), [*keys, "_minute"])
    return placed.withColumn(name, (F.col("_ahead") + F.col("_place")).cast("int")).drop("_minute", "_ahead", "_place")
