"""Benchmark items inside documents, found by SimHash over windows of the items' size.

Every item has a 64-bit fingerprint of its weighted shingles. Documents are read in
windows as long as an item, wherever they share a shingle with one. Fingerprints are cut
into one block more than the bits that may differ, so fingerprints within the radius
agree in a block; these are looked up and their windows compared shingle by shingle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.words import byte_parts, shingles_of, words_of

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Fingerprints of windows this similar differ in 10 bits on average, and hardly ever in more than this.
RADIUS = 21
#: Items are searched in blocks of so many; each block reads the documents once.
BLOCK_ITEMS = 20_000
BITS = np.arange(64, dtype=np.uint64)
EDGES = np.linspace(0, 64, RADIUS + 2).astype(int)


class Index(NamedTuple):
    """Items by their shingles (sorted, with item and offset), and by the blocks of their fingerprints."""

    ids: list[int]
    sets: list[tuple[np.ndarray, np.ndarray]]
    lengths: np.ndarray
    prints: np.ndarray
    shingles: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    blocks: dict[tuple[int, int], list[int]]


def fingerprint(shingles: np.ndarray, weights: np.ndarray) -> np.uint64:
    """Each bit is the weighted majority of that bit over the shingles."""
    votes = (((shingles[:, None] >> BITS) & np.uint64(1)).astype(np.int64) * 2 - 1) * weights[:, None]
    return (np.uint64(1) << BITS)[votes.sum(0) > 0].sum(dtype=np.uint64)


def _blocks(value: np.uint64) -> list[tuple[int, int]]:
    return [(k, (int(value) >> int(a)) & ((1 << int(b - a)) - 1)) for k, (a, b) in enumerate(zip(EDGES[:-1], EDGES[1:], strict=True))]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over joint weight of two shingle sets with counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / (a[1].sum() + b[1].sum() - both))


def index_of(ids: list[int], texts: list[str | None]) -> Index:
    """Items with fewer words than a shingle are left out: they would match by chance."""
    kept, sets, lengths, prints, rows, blocks = [], [], [], [], [], defaultdict(list)
    for _, data, offsets in byte_parts(pa.array(texts, pa.string()), 1 << 40):
        words = words_of(data, offsets)
        at, hashes = shingles_of(words, SHINGLE_WORDS)
        for i, n in enumerate(np.diff(words.rows)):
            if n < SHINGLE_WORDS:
                continue
            own = hashes[at[i] : at[i + 1]]
            sets.append(np.unique(own, return_counts=True))
            prints.append(fingerprint(*sets[-1]))
            for block in _blocks(prints[-1]):
                blocks[block].append(len(kept))
            rows += [(h, len(kept), k) for k, h in enumerate(own)]
            kept.append(ids[i])
            lengths.append(n)
    rows.sort()
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return Index(kept, sets, np.array(lengths, np.int64), np.array(prints, np.uint64), np.array(columns[0], np.uint64),
                 np.array(columns[1], np.int64), np.array(columns[2], np.int64), dict(blocks))


def matches(hashes: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, float]]:
    """(item, first word, words, similarity) of the best window for each item found in one text's shingles."""
    low, high = np.searchsorted(index.shingles, hashes, "left"), np.searchsorted(index.shingles, hashes, "right")
    windows = {
        (max(0, p - int(index.offset[r])), int(index.lengths[index.item[r]]))
        for p in np.flatnonzero(high > low) for r in range(low[p], high[p])
    }
    best: dict[int, tuple[int, int, float]] = {}
    for start, length in sorted(windows):
        own = np.unique(hashes[start : start + length - SHINGLE_WORDS + 1], return_counts=True)
        value = fingerprint(*own)
        near = {i for block in _blocks(value) for i in index.blocks.get(block, ())}
        for i in near:
            if int(value ^ index.prints[i]).bit_count() <= RADIUS:
                found = similarity(own, index.sets[i])
                if found >= MIN_SIMILARITY and found > best.get(i, (0, 0, 0.0))[2]:
                    best[i] = (start, length, found)
    yield from ((i, *x) for i, x in sorted(best.items()))


def benchmark_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item_id, first_word, n_words, similarity) for each document and item in it, at its best window.

    The items are the query set: each block of them is broadcast and read against all
    documents. Null and empty texts match nothing; without items the result is empty.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id long, first_word long, n_words long, similarity double"
    items = items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text"))
    blocks = ceil(items.count() / BLOCK_ITEMS)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(index_of([r["id"] for r in rows], [r["text"] for r in rows]))
        found = found.unionByName(docs.select(key, text).mapInArrow(_searcher(shared, key), schema))
    return found


def _searcher(shared, key: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Index = shared.value
        likely = np.zeros(1 << 20, bool)
        likely[index.shingles >> np.uint64(44)] = True
        for batch in batches:
            rows, out = [], []
            for first, data, offsets in byte_parts(batch.column(1)):
                at, hashes = shingles_of(words_of(data, offsets), SHINGLE_WORDS)
                hits = np.flatnonzero(likely[hashes >> np.uint64(44)])
                hits = hits[np.isin(hashes[hits], index.shingles)]
                for i in np.unique(np.searchsorted(at, hits, "right") - 1):
                    for item, start, length, score in matches(hashes[at[i] : at[i + 1]], index):
                        rows.append(first + i)
                        out.append((index.ids[item], start, length, score))
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                [key, "item_id", "first_word", "n_words", "similarity"],
            )

    return search


def decontaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without any benchmark item in them; rows with a null key stay."""
    found = benchmark_matches(docs, items, key, text).select(F.col(key)).distinct()
    return docs.join(found, key, "left_anti").select(*docs.columns)
