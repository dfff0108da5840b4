"""The cooldown: an event fires unless its key fired, or has a stored alert, shortly before.

Each decision depends on the last event that fired, so it is no `lag`.  Time is
cut into buckets as long as the cooldown.  At most one event fires in a bucket,
and all that matters of the rest are its distinct times, so every bucket of a
key becomes one row before the shuffle.  A key that never pauses has 48 rows a
day at thirty minutes, which one task folds in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONG_AGO = -(2**62)


def fired_in_bucket(times: np.ndarray, alerts: np.ndarray, last: int, gap: int) -> tuple[int | None, int]:
    """The time that fires in one bucket, if any, and the last alert up to the bucket's end.

    `times` are those of events, `alerts` those of stored alerts, both sorted; `last`
    is the last alert before the bucket.
    """
    fired = None
    at = np.searchsorted(times, last + gap)
    while at < len(times):
        t = int(times[at])
        stored = np.searchsorted(alerts, t, "right")
        if stored and alerts[stored - 1] > last:
            last = int(alerts[stored - 1])
        if t - last >= gap:
            fired = last = t
            break
        at = np.searchsorted(times, last + gap)
    if len(alerts):
        last = max(last, int(alerts[-1]))
    return fired, last


def fired_times(events: DataFrame, keys: Sequence[str], minutes: int, alerts: DataFrame | None = None) -> DataFrame:
    """(keys, t) of the times at which a key fires; `events` and stored `alerts` have the keys and t in microseconds."""
    gap = minutes * 60 * 1_000_000
    rows = events.select(*keys, "t", F.lit(True).alias("event"))
    if alerts is not None:
        rows = rows.unionByName(alerts.select(*keys, "t", F.lit(False).alias("event")))
    buckets = rows.where("t is not null").groupBy(*keys, F.floor(F.col("t") / gap).alias("bucket")).agg(
        F.sort_array(F.collect_set(F.when(F.col("event"), F.col("t")))).alias("times"),
        F.sort_array(F.collect_set(F.when(~F.col("event"), F.col("t")))).alias("alerts"),
    )
    ordered = buckets.repartition(*keys).sortWithinPartitions(*keys, "bucket")
    n = len(keys)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last = None, LONG_AGO
        for batch in batches:
            fired, at = [], []
            for i, own in enumerate(zip(*(batch.column(k).to_pylist() for k in range(n)), strict=True)):
                if own != key:
                    key, last = own, LONG_AGO
                times, stored = (batch.column(c)[i].values.to_numpy() for c in ("times", "alerts"))
                t, last = fired_in_bucket(times, stored, last, gap)
                if t is not None:
                    fired.append(t)
                    at.append(i)
            chosen = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(chosen) for k in range(n)), pa.array(fired, pa.int64())], [*keys, "t"]
            )

    kinds = ", ".join(f"{k} {events.schema[k].dataType.simpleString()}" for k in keys)
    return ordered.select(*keys, "times", "alerts").mapInArrow(fold, f"{kinds}, t bigint")


def fired_on_arrival(events: DataFrame, last: DataFrame, keys: Sequence[str], minutes: int) -> DataFrame:
    """(doc_id, seq, rule_id) of the events that fire when they are judged in order of arrival.

    An event fires when its key has not fired, or `minutes` or more before it; one that is
    earlier than the last fired one never does.  `last` has the keys and last_fired.  All
    events of a document have one time, so only the first of a key counts, and the rows of a
    key stream through one task.
    """
    gap = minutes * 60 * 1_000_000
    first = events.groupBy(*keys, "doc_id").agg(F.min("seq").alias("seq"), F.min(F.unix_micros("observed_at")).alias("t"))
    known = last.select(*keys, F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("int").alias("seq"), F.unix_micros("last_fired").alias("t"))
    ordered = first.unionByName(known).repartition(*keys).sortWithinPartitions(*keys, F.col("doc_id").asc_nulls_first())
    n = len(keys)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last_fired = None, LONG_AGO
        for batch in batches:
            at = []
            for i, (*own, doc_id, t) in enumerate(zip(*(c.to_pylist() for c in batch.select([*range(n), "doc_id", "t"]).columns), strict=True)):
                if own != key:
                    key, last_fired = own, LONG_AGO
                if doc_id is None:
                    last_fired = t
                elif t - last_fired >= gap:
                    last_fired = t
                    at.append(i)
            yield batch.select(["doc_id", "seq", "rule_id"]).take(pa.array(at, pa.int64()))

    return ordered.select(*keys, "doc_id", "seq", "t").mapInArrow(judge, "doc_id long, seq int, rule_id long")


def fired_events(events: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], minutes: int,
                 alerts: DataFrame | None = None) -> DataFrame:
    """The rows of `events` that fire, with all their columns; of rows at one time the first by `order` does.

    Read `events` from a stored table: it is used twice.
    """
    timed = events.withColumn("_t", F.unix_micros(time))
    fired = fired_times(timed.withColumn("t", F.col("_t")), keys, minutes, alerts)
    fired = fired.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("t").alias("_fired"))
    same = F.col("_t") == F.col("_fired")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    tied = timed.join(fired, same, "left_semi")
    first = tied.groupBy(*keys, "_t").agg(F.min_by(F.struct(*events.columns), F.struct(*order)).alias("_first"))
    return first.select("_first.*")


def with_suppressed(fired: DataFrame, events: DataFrame, keys: Sequence[str], time: str, order: str, minutes: int) -> DataFrame:
    """`fired` with the number of events that each row's cooldown suppressed.

    Events are counted per bucket, so only bucket counts of a key meet in one task.
    """
    gap = minutes * 60 * 1_000_000
    bucket = F.floor(F.unix_micros(time) / gap)
    place = F.struct(F.col(time), F.col(order))
    marks = fired.select(*(F.col(k).alias(f"_{k}") for k in keys), bucket.alias("_in"), place.alias("_mark"), F.struct(*fired.columns).alias("_row"))
    same = F.col("_bucket") == F.col("_in")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    counted = events.withColumn("_bucket", bucket).withColumn("_place", place).join(marks, same, "left").groupBy(*keys, "_bucket").agg(
        F.count("*").alias("_n"), F.count_if(F.col("_place") < F.col("_mark")).alias("_before"), F.first("_row").alias("_row"),
    )
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy("_bucket")
    earlier = F.coalesce(F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = counted.select(*keys, "_bucket", "_row", (earlier + F.col("_before")).alias("_at"), F.sum("_n").over(by_key).alias("_all"))
    placed = placed.where("_row is not null")
    following = F.coalesce(F.lead("_at").over(running), F.col("_all"))
    return placed.select("_row", (following - F.col("_at") - 1).alias("suppressed")).select("_row.*", "suppressed")
