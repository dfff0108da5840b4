"""Helpers shared by the text operators: stored intermediate tables and free column names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: With this setting Spark deletes a query's shuffle files as soon as the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: A table of ids or a few short columns is broadcast up to so many rows; beyond, joins shuffle.
SMALL = 200_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from `spark.checkpoint.dir`."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def stored(df: DataFrame, stem: str) -> DataFrame:
    """`df` written as a Parquet table in the shared folder and read back.

    Cuts the lineage: what follows reads files that survive a lost executor. Shuffle files
    of the finished step are deleted before the next one starts, so that steps don't add up
    on the disks; those of earlier counts and the like go when the driver collects garbage.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{stem}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def with_lists(df: DataFrame, column: str) -> DataFrame:
    """`df`, stored and hinted for a broadcast when the lists in `column` hold few enough items together."""
    df = stored(df, column)
    items = df.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(df) if items <= SMALL else df


def free_names(df: DataFrame, *stems: str) -> list[str]:
    """For each stem a column name that `df` does not have yet, in any case of its letters."""
    taken = {c.lower() for c in df.columns}
    names = []
    for stem in stems:
        name = stem
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names
