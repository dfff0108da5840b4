"""Mixing sources to target weights by entropy balancing, with built-in functions only.

The mix asks for a number of words from each source. Among all rates that meet it and take
no document more than `most` times, the ones closest to taking every document once (least
relative entropy over documents) are min(most, exp(tilt * size)), with one tilt per source.
The tilts minimise a convex dual. Every Newton step needs sums over all documents, which
Spark gathers from the counts of documents by source and size.

Rates are then rounded into whole copies: first those of documents that are large against
their source's target; the rest is balanced again, to what these leave of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.quality import word_count
from skytally.llm.shared import free_names, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
#: Times that a document may be taken at most.
MOST = 2
#: Newton steps end when every source is this close to its target, as a share of it.
NEAR = 1e-4
#: Steps between two looks at how close the sources are, and looks at most.
STEPS, LOOKS = 4, 15
#: A document above this share of its source's target is rounded before the others.
LARGE = 0.01
#: Documents of one source and size are ranked in at least so many parts, and more beyond so many documents.
PARTS, PART_ROWS = 16, 1_000_000
#: Rates are added up as whole millionths, so that sums don't depend on their order.
UNIT = 1_000_000


def _mark(source: Column) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Per source its size and target, from rows of (source, source_size).

    Sources take the weights in turn, in code point order, null last. Together the
    targets are `share` of all words. A target stops at `most` times its source; what
    is over goes to the others by weight. One row per source goes through a window.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * float(most)
    weighted = sizes.withColumn("place", F.row_number().over(ordered) - 1).select(
        "source", "source_size", cap.alias("cap"),
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int")).alias("weight"),
    )
    # Sources fill up in the order of cap / weight; the level is where the first one stays below its cap.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / rest).withColumn("free", F.col("level") * F.col("weight") <= F.col("cap"))
    level = level.withColumn("level", F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"])
    return level.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))

def newton_step(cells: DataFrame, state: DataFrame, most: int = MOST) -> DataFrame:
    """One step for every source: from (mark, goal, tilt, low, high, miss) to the same with the next tilt.

    `cells` counts documents: (mark, size, n). low and high enclose the answer; a step that
    leaves them halves them instead. A source that is near its goal keeps its tilt.
    """
    top = math.log(most)
    lift = F.col("tilt") * F.col("size")
    taken = F.col("n") * F.col("size") * F.exp(F.least(lift, F.lit(top)))
    sums = cells.join(state.drop("miss"), "mark").groupBy("mark", "goal", "tilt", "low", "high").agg(
        F.sum(taken).alias("words"), F.sum(F.when(lift < top, taken * F.col("size")).otherwise(0.0)).alias("slope"))
    below = F.col("words") < F.col("goal")
    sums = sums.withColumns({
        "miss": F.abs(F.col("words") / F.col("goal") - 1),
        "low": F.when(below, F.col("tilt")).otherwise(F.col("low")),
        "high": F.when(below, F.col("high")).otherwise(F.col("tilt")),
        "next": F.when(F.col("slope") > 0, F.col("tilt") + F.log(F.col("goal") / F.col("words")) * F.col("words") / F.col("slope")),
    })
    inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
    tilt = F.when(F.col("miss") <= NEAR, F.col("tilt")).when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)
    return sums.select("mark", "goal", tilt.alias("tilt"), "low", "high", "miss")


def balanced(cells: DataFrame, goals: DataFrame, most: int = MOST) -> DataFrame:
    """`cells` (mark, size, n) with the rate, in units, that brings each source to its goal in (mark, goal).

    A goal beyond `most` times the source takes every document `most` times; one of 0 or less takes none.
    """
    top = math.log(most)
    sizes = cells.groupBy("mark").agg(F.sum(F.col("n") * F.col("size")).alias("total"))
    full = F.col("total") * float(most)
    state = goals.join(sizes, "mark").where("goal > 0 and total > 0").select(
        "mark", F.least("goal", full).alias("goal"),
        F.when(F.col("goal") >= full * (1 - NEAR), top).otherwise(0.0).alias("tilt"),
        F.least(F.lit(0.0), F.log(F.col("goal") / F.col("total"))).alias("low"), F.lit(top).alias("high"), F.lit(1.0).alias("miss"),
    )
    for _ in range(LOOKS):
        for _ in range(STEPS):
            state = newton_step(cells, state, most)
        state = stored(state, "tilts")
        if state.where(F.col("miss") > NEAR).isEmpty():
            break
    rate = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(top)))
    return cells.join(state.select("mark", "tilt"), "mark", "left").select(
        "mark", "size", "n", F.when(F.col("tilt").isNotNull(), F.round(rate * UNIT)).otherwise(0).cast("long").alias("rate"))


def rounded(cells: DataFrame) -> DataFrame:
    """`cells` (mark, size, n, rate) with the whole copies that all documents of a cell get together.

    Systematic selection from the largest size down: copies so far stay within half a copy
    of the rates so far, so a source's words stay within half of its largest document.
    """
    own = F.col("n") * F.col("rate")
    # About eight classes to a doubling of the size: no task sorts all sizes of a source.
    classed = cells.withColumns({"class": F.floor(F.log2(F.col("size").cast("double")) * 8).cast("int"), "own": own})
    before = Window.partitionBy("mark").orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = classed.groupBy("mark", "class").agg(F.sum("own").alias("sum")).select(
        "mark", "class", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("mark", "class").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = classed.withColumn("reached", F.sum("own").over(inside)).join(ahead, ["mark", "class"])
    half = UNIT // 2
    copies = F.expr(f"(ahead + reached + {half}) div {UNIT} - (ahead + reached - own + {half}) div {UNIT}")
    return reached.select("mark", "size", "n", "rate", copies.alias("copies"))


def mix_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """(key, size, source_size, target, rate, copies) for every document.

    A document without words (null and empty texts too) has size 0 and no copies. A null source
    is a source of its own. Documents of one source and size differ by at most one copy; which
    of them get it follows from a hash of their keys, so reruns agree for distinct keys.
    An empty table gives an empty plan.
    """
    rows = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes")
    parts = PARTS + rows.count() // PART_ROWS
    rows = rows.select("key", "source", "size", _mark(F.col("source")).alias("mark"), F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))
    counts = stored(rows.groupBy("source", "mark", "size", "part").agg(F.count("*").alias("n")), "counts")
    sizes = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    goals = stored(source_targets(sizes, weights, share, most).withColumn("mark", _mark(F.col("source"))).drop("source"), "targets")

    cells = stored(counts.where("size > 0").groupBy("mark", "size").agg(F.sum("n").alias("n")), "cells")
    large = cells.join(goals, "mark").where(F.col("size") > F.col("target") * LARGE).select("mark", "size", "n")
    first = balanced(cells, goals.select("mark", F.col("target").alias("goal")), most)
    large = stored(rounded(first.join(large.select("mark", "size"), ["mark", "size"])), "large")
    spent = large.groupBy("mark").agg(F.sum(F.col("size") * F.col("copies")).alias("spent"))
    left = goals.join(spent, "mark", "left").select("mark", (F.col("target") - F.coalesce("spent", F.lit(0))).alias("goal"))
    rest = cells.join(large.select("mark", "size"), ["mark", "size"], "left_anti")
    planned = large.unionByName(rounded(balanced(rest, left, most)))

    before = Window.partitionBy("mark", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("mark", "size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    given = ahead.join(planned, ["mark", "size"], "left").join(goals, "mark")
    inside = Window.partitionBy("mark", "size", "part").orderBy(F.xxhash64("key"), "key")
    ranked = rows.select("key", "mark", "size", "part", F.row_number().over(inside).alias("place"))
    # The copies of a cell are spread evenly over its documents.
    copies = F.expr("(ahead + place) * copies div n - (ahead + place - 1) * copies div n")
    return ranked.join(given, ["mark", "size", "part"]).select(
        F.col("key").alias(key), "size", "source_size", "target", (F.coalesce("rate", F.lit(0)) / UNIT).alias("rate"),
        F.coalesce(copies, F.lit(0)).cast("long").alias("copies"),
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of `docs`. `key` must be unique."""
    taken, copies, copy = free_names(docs, "_taken", "_copies", "_copy")
    plan = mix_plan(docs, key, **options).where("copies > 0").select(F.col(key).alias(taken), F.col("copies").alias(copies))
    repeated = docs.join(plan, docs[key] == plan[taken])
    return repeated.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), copies))).select(*docs.columns)
