"""Storage layout of the jobs' tables: a folder of pieces per table, and merged pieces beside them.

Every batch writes its own folder, `batch_id=<n>`, and never touches another, so a replayed
batch rewrites what it wrote and adds nothing twice.  A batch reads the state of the batches
before it.  There are three kinds of tables:

* appended rows (observations, positions, alerts): all pieces together are the table;
* changed rows of a keyed table (route cache, last alerts): each key's newest row counts;
* whole days (sightings, reports): each date's newest piece counts.

Maintenance merges pieces into `merged/<n>.<k>`, so that readers list only the pieces after
batch n.  It holds all rows up to then; of a table of whole days only those days that changed
since the last merge.  Old pieces are not read again, but readers that still
use them keep them: their removal is left to the storage retention policy.

Everything lives under the shared folder the cluster names in `spark.checkpoint.dir` (or an
explicit root).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGED = "merged"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: `spark.checkpoint.dir` of this session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/skytally/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def numbered(spark: SparkSession, folder: str) -> dict[tuple[int, int], str]:
    """Folders inside `folder` that are named by a number (`batch_id=3`, `v=3`, `3.1`), in order."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return {}
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        number = re.fullmatch(r"(?:\w+=)?(\d+)(?:\.(\d+))?", name)
        if number:
            found[int(number[1]), int(number[2] or 0)] = f"{folder}/{name}"
    return dict(sorted(found.items()))


def newest_complete(spark: SparkSession, folder: str, before: int | None = None) -> tuple[tuple[int, int], str] | None:
    """The highest numbered folder that Spark finished writing, as (number, path)."""
    for number, path in reversed(numbered(spark, folder).items()):
        if (before is None or number[0] < before) and exists(spark, f"{path}/_SUCCESS"):
            return number, path
    return None


def last_batch(spark: SparkSession, table: str) -> int:
    """Number of the newest batch that a table holds, -1 without one."""
    return max((n for n, _ in [*numbered(spark, table), *numbered(spark, f"{table}/{MERGED}")]), default=-1)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by=()) -> None:
    """Write one batch's rows as its own piece; Spark splits large partitions over tasks."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/batch_id={batch_id}")


def write_merged(df: DataFrame, table: str, upto: int, partition_by=()) -> str:
    """Write `df` as what all pieces up to batch `upto` hold; returns its path.  Existing folders stay as they are."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    k = max((k for n, k in numbered(df.sparkSession, f"{table}/{MERGED}") if n == upto), default=-1) + 1
    path = f"{table}/{MERGED}/{upto}.{k}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def _with(schema, name: str) -> T.StructType:
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    return T.StructType([*st.fields, T.StructField(name, T.LongType())])


def last_merge(spark: SparkSession, table: str, before: int | None = None) -> int:
    """Number of the newest batch that is merged, -1 without one."""
    merged = newest_complete(spark, f"{table}/{MERGED}", before)
    return merged[0][0] if merged else -1


def read_pieces(spark: SparkSession, table: str, schema, after: int, before: int | None = None) -> DataFrame:
    """The rows of the pieces of batches in between, with their batch_id."""
    full = _with(schema, "batch_id")
    pieces = [p for (n, _), p in numbered(spark, table).items() if n > after and (before is None or n < before)]
    rows = spark.read.schema(full).option("basePath", table).parquet(*pieces) if pieces else spark.createDataFrame([], full)
    return rows.select(*full.names)


def read_batches(spark: SparkSession, table: str, schema, before: int | None = None, every_merge: bool = False) -> DataFrame:
    """The rows of the newest merge and all pieces after it (optionally only of batches < before) with their batch_id."""
    newest = newest_complete(spark, f"{table}/{MERGED}", before)
    rows = read_pieces(spark, table, schema, newest[0][0] if newest else -1, before)
    merges = {} if not newest else {newest[0]: newest[1]} if not every_merge else {
        number: path for number, path in numbered(spark, f"{table}/{MERGED}").items() if number <= newest[0]}
    for (n, _), path in merges.items():
        rows = rows.unionByName(spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(n).cast("long")))
    return rows


def read_changes(spark: SparkSession, table: str, schema, keys: Sequence[str], before: int | None = None,
                 start: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
    """The newest row of each key of a table of changes.

    `start` holds the rows from before the first batch; `only`, a table of keys, limits what is merged.
    """
    rows = read_batches(spark, table, schema, before)
    if start is not None:
        rows = rows.unionByName(start.withColumn("batch_id", F.lit(-1).cast("long")))
    if only is not None:
        rows = rows.join(only, list(keys), "left_semi")
    columns = [c for c in rows.columns if c != "batch_id"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row")).select("_row.*")


def read_days(spark: SparkSession, table: str, schema, before: int | None = None) -> DataFrame:
    """The rows of each date's newest piece."""
    return newest_days(read_batches(spark, table, schema, before, every_merge=True))


def newest_days(rows: DataFrame) -> DataFrame:
    """Of rows with date and batch_id those of each date's newest batch."""
    newest = rows.select("date", "batch_id").distinct().groupBy("date").agg(F.max("batch_id").alias("batch_id"))
    # One row per calendar day: bounded.
    return rows.join(F.broadcast(newest), ["date", "batch_id"], "left_semi").drop("batch_id")
