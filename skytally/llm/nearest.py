"""Exact nearest vectors by inner product: a Voronoi join of queries and vectors.

One more coordinate gives every vector the same length.  Then the largest inner product is
the smallest distance, and the triangle inequality holds.  Vectors belong to the cell of
their nearest pivot.  The cells' summaries bound how far a query's matches can be, so a query
is sent only to the cells that may hold one.  Cells are packed into blocks that fit into
memory, a large cell is split over several, and each block answers its queries on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.shared import stored

#: Numbers in one block of vectors, and in one table of scores.
BLOCK_NUMBERS, SCORE_NUMBERS = 1 << 25, 1 << 21
#: Queries and vectors are compared in pieces of so many vectors.
PIECE = 4096
#: Largest squared length whose partial sums single and double precision hold exactly.
SINGLE, DOUBLE = 1 << 24, 1 << 49
#: Stands for a query's own row, behind all others.
NEVER = np.iinfo(np.int64).max


class Cells(NamedTuple):
    """Pivots, and for each one's cell the nearest and farthest vector, its closest members and its blocks."""

    pivots: np.ndarray
    longest: float
    low: np.ndarray
    high: np.ndarray
    close: np.ndarray
    close_ids: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray


def matrix(column: pa.Array, width: int, kind: type = np.float64) -> np.ndarray:
    """Arrow lists of numbers as rows of a matrix; short ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width).astype(kind)
    out = np.zeros((len(lengths), width), kind)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def distances(vectors: np.ndarray, extra: np.ndarray | float, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Distances from vectors, lengthened by `extra`, to the pivots, lengthened to `longest`."""
    own = (vectors**2).sum(1) + extra**2
    pivot_extra = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))
    products = vectors @ pivots.T + np.multiply.outer(extra * np.ones(len(vectors)), pivot_extra)
    return np.sqrt(np.maximum(own[:, None] + longest - 2 * products, 0))


def blocks_for(queries: np.ndarray, ids: np.ndarray, cells: Cells, k: int) -> list[np.ndarray]:
    """For each query the blocks that may hold one of its `k` best matches.

    The closest members of all cells give an upper bound for the distance of the k-th match;
    a cell whose every member must be farther holds none.
    """
    to_pivot = distances(queries, 0.0, cells.pivots, cells.longest)
    slack = 1e-6 * (1 + np.sqrt(cells.longest))
    out = []
    for own, distance in zip(ids, to_pivot, strict=True):
        reach = np.where(cells.close_ids == own, np.inf, distance[:, None] + cells.close).ravel()
        bound = np.partition(reach, k - 1)[k - 1] if len(reach) >= k else np.inf
        nearest = np.maximum(distance - cells.high, cells.low - distance)
        chosen = np.flatnonzero((nearest <= bound + slack) & (cells.blocks > 0))
        out.append(np.unique(np.concatenate(
            [np.arange(cells.first_block[c], cells.first_block[c] + cells.blocks[c]) for c in chosen] or [np.empty(0, np.int64)])))
    return out


def best_in_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query row, id, score) of each query's `k` best among vectors sorted by id; ties go to the smaller id."""
    found = []
    for at in range(0, len(ids), PIECE):
        part = ids[at : at + PIECE]
        scores = queries @ vectors[at : at + PIECE].T
        scores = scores.astype(np.int64) if scores.dtype != object else scores
        # One number holds the score and, for ties, the place from the end.
        order = -(scores * PIECE + (PIECE - 1 - np.arange(len(part))))
        low, high = np.searchsorted(part, own), np.searchsorted(part, own, "right")
        for row in np.flatnonzero(low < high):
            order[row, low[row] : high[row]] = NEVER
        take = np.argpartition(order, k, 1)[:, :k] if len(part) > k and order.dtype != object else np.argsort(order, 1)[:, :k]
        row, take = np.repeat(np.arange(len(queries)), take.shape[1]), take.ravel()
        other = order[row, take] != NEVER
        row, take = row[other], take[other]
        found.append((row, part[take], scores[row, take]))
    row, match, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((match, -score, row))
    row, match, score = row[order], match[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], match[place < k], score[place < k]


def _summaries(assigned: DataFrame, k: int) -> tuple[list, list]:
    """Of each cell: size, nearest and farthest member, and the members closest to its pivot."""
    sizes = assigned.groupBy("cell").agg(F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high")).collect()
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "id"))
    return sizes, assigned.select("cell", "distance", "id", rank.alias("rank")).where(F.col("rank") <= k + 1).collect()


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, pivots: int = 128, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """(query_id, rank, id, score): each query's `k` vectors with the highest inner product, ties by smaller id.

    Both tables have a whole-number `id` and `vector`, an array of whole numbers of 32 bits.
    A vector with the query's id is the query's own and no match.  Short vectors end in zeros;
    null vectors and those with null components take no part.  Of queries with one id the one
    with the smallest vector asks.  Queries without a match are left out.  `pivots` vectors are gathered, and a few numbers for each one's cell.
    """
    spark = vectors.sparkSession
    whole = lambda df: df.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())).select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<int>").alias("vector"))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    vectors = whole(vectors)
    queries = whole(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    n, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(squared)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    query_width, query_longest = queries.agg(F.max(F.size("vector")), F.max(squared)).first()
    width = max(width, query_width or 0, 1)
    largest = max(longest, query_longest or 0.0)
    kind = np.float32 if largest < SINGLE else np.float64 if largest < DOUBLE else object

    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").toArrow().column(0).combine_chunks()
    centres = matrix(chosen, width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(1), width)
            distance = distances(rows, np.sqrt(np.maximum(longest - (rows**2).sum(1), 0)), centres, longest)
            cell = distance.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance[np.arange(len(cell)), cell])], ["id", "vector", "cell", "distance"])

    assigned = stored(vectors.mapInArrow(assign, "id long, vector array<int>, cell int, distance double"), "cells")
    sizes, members = _summaries(assigned, k)
    low, high, count = np.full(len(centres), np.inf), np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    for s in sizes:
        count[s.cell], low[s.cell], high[s.cell] = s.n, s.low, s.high
    close, close_ids = np.full((len(centres), k + 1), np.inf), np.zeros((len(centres), k + 1), np.int64)
    for m in members:
        close[m.cell, m.rank - 1], close_ids[m.cell, m.rank - 1] = m.distance, m.id
    # Small inputs are cut finer, so that all cores have work.
    room = max(1, min(block_numbers // width, max(PIECE, n // (2 * spark.sparkContext.defaultParallelism))))
    parts = -(-count // room)
    first, block, filled = np.zeros(len(centres), np.int64), 0, 0
    for c in range(len(centres)):
        if filled and filled + count[c] > room:
            block, filled = block + 1, 0
        first[c] = block
        if parts[c] > 1:
            block, filled = block + parts[c], 0
        else:
            filled += count[c]
    cells = Cells(centres, longest, low, high, close, close_ids, first, parts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, ids = batch.column(2).to_numpy(), batch.column(0).to_numpy()
            part = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % cells.blocks[cell]
            block = cells.first_block[cell] + part
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(np.zeros(len(ids), bool)), *batch.columns[:2]], ["block", "asks", "id", "vector"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                targets = blocks_for(matrix(rows.column(1), width), rows.column(0).to_numpy(), cells, k)
                index = pa.array(np.repeat(np.arange(rows.num_rows), [len(t) for t in targets]))
                block = pa.array(np.concatenate(targets))
                yield pa.RecordBatch.from_arrays(
                    [block, pa.array(np.ones(len(block), bool)), rows.column(0).take(index), rows.column(1).take(index)], ["block", "asks", "id", "vector"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, rows = None, [], []
        for batch in batches:
            blocks, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(blocks) | np.diff(asks.astype(np.int8))) + 1
            for a, b in zip([0, *edges], [*edges, len(blocks)], strict=True):
                part = batch.slice(a, b - a)
                if not asks[a]:
                    if blocks[a] != current:
                        current, ids, rows = blocks[a], [], []
                    ids.append(part.column(2).to_numpy())
                    rows.append(matrix(part.column(3), width, kind))
                    continue
                if blocks[a] != current:  # no vectors in this block
                    continue
                if len(ids) > 1:
                    ids, rows = [np.concatenate(ids)], [np.concatenate(rows)]
                step = max(1, SCORE_NUMBERS // PIECE)
                for q in range(0, part.num_rows, step):
                    some = part.slice(q, step)
                    own = some.column(2).to_numpy()
                    row, match, score = best_in_block(matrix(some.column(3), width, kind), own, rows[0], ids[0], k)
                    yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(match), pa.array(score.astype(np.int64))], ["query_id", "id", "score"])

    fields = "block long, asks boolean, id long, vector array<int>"
    both = assigned.mapInArrow(place, fields).unionByName(queries.mapInArrow(send, fields))
    dealt = both.repartition("block").sortWithinPartitions("block", "asks", "id")
    found = dealt.mapInArrow(answer, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
