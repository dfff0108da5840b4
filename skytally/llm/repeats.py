"""Exact repeats of 50 bytes and more, removed everywhere but in the first document.

Every string of 50 bytes has an anchor, the smallest hash of its 24-byte pieces, which
equal strings share. Neighbouring strings with one anchor form a segment. Only segments
whose anchor stands in another document are followed up: equal segments are one class
owned by its first document; where an anchor has several classes, their single strings
are compared too. Texts themselves move only to be cut and to list those strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.shared import stored, with_lists
from skytally.llm.words import BASE, byte_parts, prefix_hashes

LENGTH, PIECE = 50, 24
HALF = (LENGTH - PIECE) // 2
WILD = np.uint32(0xFFFFFFFF)
SEGMENT = ["anchor", "hash", "id", "at", "n", "sides"]
SEGMENT_TYPES = [np.int64, np.int64, np.int64, np.int32, np.int32, np.uint32]
STRING, STRING_TYPES = ["string", "class", "owner", "k"], [np.int64, np.int64, np.int64, np.int32]
#: Text whose segments make up one bucket, and segments that are packed together.
BUCKET_BYTES, PACKED = 1 << 26, 1 << 20


def slid(x: np.ndarray, span: int, pick: Callable) -> np.ndarray:
    """`pick` (np.minimum or np.maximum) over each `span` neighbouring numbers."""
    width = 1
    while width * 2 <= span:
        x = pick(x[:-width], x[width:])
        width *= 2
    return pick(x[: len(x) - (span - width)], x[span - width :])


def segments_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, strings, anchor, hash, sides) of every segment: runs of starts whose strings have the same anchor.

    A string has half of its other bytes, or more, on one side of its anchor.  `sides` are short
    hashes of the anchor with that many bytes before it and after it, 0 where the text ends
    sooner: segments that agree in neither have no string in common.  It is WILD where the
    anchor stands in a segment more than once.
    """
    n = len(data)
    none = np.empty(0, np.int64)
    if n < LENGTH:
        return none, none, none.view(np.uint64), none.view(np.uint64), none.astype(np.uint32)
    between, span = prefix_hashes(data), LENGTH - PIECE + 1
    pieces = between(slice(0, n - PIECE + 1), slice(PIECE, n + 1))
    low = slid(pieces, span, np.minimum)
    new = np.ones(len(low), bool)
    new[1:] = low[1:] != low[:-1]
    edges = np.concatenate([offsets[:-1], offsets[1:] - LENGTH + 1])  # where a text's strings begin and end
    new[edges[(edges >= 0) & (edges < len(low))]] = True
    first = np.flatnonzero(new)
    stop, text = np.append(first[1:], len(low)), np.searchsorted(offsets, first, "right") - 1
    whole = first + LENGTH <= offsets[text + 1]
    first, stop, text = first[whole], stop[whole], text[whole]
    anchor = low[first]
    # Only pieces that are the smallest of some string can be anchors; two zeros follow the last one.
    padded = np.zeros(len(pieces) + span - 1, np.uint64)
    padded[span - 1 : span - 1 + len(low)] = low
    places = np.flatnonzero(slid(padded, span, np.maximum) == pieces)
    values, places = np.append(pieces[places], np.zeros(2, np.uint64)), np.append(places, [2 * n, 2 * n])
    # An anchor that stands in a segment once lies in its first string and in its last.
    k = np.searchsorted(places, stop - 1)
    left = np.arange(len(first))
    while len(left := left[(values[k[left]] != anchor[left]) & (places[k[left]] < first[left] + span)]):
        k[left] += 1
    at = places[k]
    once = at < first + span
    once &= (values[k + 1] != anchor) | (places[k + 1] >= stop - 1 + span)
    once &= (values[k - 1] != anchor) | (places[k - 1] < first)
    sides = np.zeros((len(first), 2), np.uint16)
    for side, (before, after) in enumerate(((HALF, PIECE), (0, PIECE + HALF))):
        inside = np.flatnonzero(once & (at - before >= offsets[text]) & (at + after <= offsets[text + 1]))
        sides[inside, side] = (between(at[inside] - before, at[inside] + after) >> np.uint64(48)).clip(1, 65534)
    sides = sides.view(np.uint32).ravel()
    sides[~once] = WILD
    return first, stop - first, anchor, between(first, stop + LENGTH - 1), sides


def met(group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are in a group with another document's, and two rows of different documents of each such group."""
    order = np.argsort(group)
    g, d = group[order], doc[order]
    first = np.flatnonzero(np.append(True, g[1:] != g[:-1])[: len(g)])
    sizes = np.diff(np.append(first, len(g)))
    other = np.flatnonzero(d != np.repeat(d[first], sizes))
    groups, one = np.unique(np.searchsorted(first, other, "right") - 1, return_index=True)
    many = np.zeros(len(first), bool)
    many[groups] = True
    out = np.zeros(len(g), bool)
    out[order] = np.repeat(many, sizes)
    return out, order[np.concatenate([first[groups], other[one]])]


def shared_rows(anchor: np.ndarray, sides: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which segments may share a string with another document's; and rows that stand for them, with their sides."""
    known = np.zeros(len(anchor), bool)
    # Most anchors stand in one document: only the others' sides are looked at.
    rows = np.flatnonzero(met(anchor, doc)[0])
    anchor, sides, doc = anchor[rows], sides[rows], doc[rows]
    # With a wild segment every other one of its anchor counts.
    wild = np.isin(anchor, anchor[sides == WILD])
    marks = []
    for side in (*sides.view(np.uint16).reshape(-1, 2).T, wild):
        some = np.flatnonzero(side)
        found, few = met(anchor[some] + side[some] * np.uint64(BASE), doc[some])
        known[rows[some[found]]] = True
        marks.append(some[few])
    marks = np.concatenate(marks)
    return known, rows[marks], np.where(wild[marks], WILD, sides[marks]).astype(np.uint32)


def packed(bucket: np.ndarray, known: np.ndarray, names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket and value of `known`, with the columns' numbers as compressed bytes."""
    key = 2 * bucket + known
    order = np.argsort(key.astype(np.uint16) if key.max(initial=0) < 1 << 16 else key, kind="stable")
    bucket, known, columns = bucket[order], known[order], [c[order] for c in columns]
    edges = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (known[1:] != known[:-1]))) if len(bucket) else np.empty(0, np.int64)
    bounds = np.append(edges, len(bucket))
    blobs = [pa.array([zstandard.compress(c[i:j].tobytes(), 1) for i, j in zip(bounds, bounds[1:])], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(bucket[edges].astype(np.int32)), pa.array(known[edges]), *blobs], ["bucket", "known", *names])


def met_in_buckets(rows: DataFrame, names: list[str], types: list[type], decide: Callable, out: list[str]) -> DataFrame:
    """The columns `out` of packed rows: known ones as they are, the others of a bucket together through `decide`."""
    kinds = [pa.from_numpy_dtype(np.dtype(types[names.index(c)])) for c in out]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own = None, []

        def result(columns: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(columns[names.index(c)], k) for c, k in zip(out, kinds, strict=True)], out)

        def bucket() -> pa.RecordBatch:
            return result(decide([np.concatenate(x) for x in zip(*own, strict=True)]))

        for batch in batches:
            for i in range(batch.num_rows):
                columns = [np.frombuffer(zstandard.decompress(batch.column(k + 2)[i].as_buffer()), t) for k, t in enumerate(types)]
                if batch.column(1)[i].as_py():
                    yield result(columns)
                    continue
                if batch.column(0)[i].as_py() != current and own:
                    yield bucket()
                    own.clear()
                current = batch.column(0)[i].as_py()
                own.append(columns)
        if own:
            yield bucket()

    schema = ", ".join(f"{c} {'int' if k == pa.int32() else 'long'}" for c, k in zip(out, kinds, strict=True))
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, schema)


def _dealt(parts: list[tuple[np.ndarray, ...]], buckets: int, turn: int) -> pa.RecordBatch:
    """Segments (columns SEGMENT) packed into one row for each bucket of anchors.

    Those that meet another document's here are known to be shared: they go to the buckets in
    turn, and only a few that stand for them to their own bucket, without strings.  So a
    passage that the whole corpus has fills no bucket.
    """
    anchor, value, doc, at, n, sides = (np.concatenate(x) for x in zip(*parts, strict=True))
    known, marks, mark_sides = shared_rows(anchor, sides, doc)
    rows = np.concatenate([np.arange(len(anchor)), marks])
    strings, sides = np.concatenate([n, np.zeros(len(marks), n.dtype)]), np.concatenate([sides, mark_sides])
    known = np.concatenate([known, np.zeros(len(marks), bool)])
    bucket = np.where(known, (np.arange(len(rows)) // 4096 + turn) % buckets, (anchor[rows] % np.uint64(buckets)).astype(np.int64))
    return packed(bucket, known, SEGMENT, [anchor[rows], value[rows], doc[rows], at[rows], strings, sides])


def _shared_segments(texts: DataFrame) -> DataFrame:
    """(anchor, hash, id, at, n) of every segment that may share a string with another text.

    Segments travel packed by bucket of anchors, once, and a task looks at one bucket at a time.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        gathered = turn = 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in byte_parts(batch.column(1)):
                at, n, anchor, value, sides = segments_of(data, offsets)
                text = np.searchsorted(offsets, at, "right") - 1
                parts.append((anchor, value, ids[first + text], (at - offsets[text]).astype(np.int32), n.astype(np.int32), sides))
                gathered += len(at)
                if gathered >= PACKED:
                    yield _dealt(parts, buckets, turn)
                    parts, gathered, turn = [], 0, turn + 1
        if parts:
            yield _dealt(parts, buckets, turn)

    def decide(columns: list[np.ndarray]) -> list[np.ndarray]:
        kept = shared_rows(columns[0], columns[5], columns[2])[0] & (columns[4] > 0)
        return [c[kept] for c in columns]

    rows = texts.where("id is not null").select("id", "text").mapInArrow(cut, f"bucket int, known boolean, {', '.join(f'{c} binary' for c in SEGMENT)}")
    return met_in_buckets(rows, SEGMENT, SEGMENT_TYPES, decide, SEGMENT[:5])


def not_first(string: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which rows have a string that a smaller owner has too."""
    if not len(string):
        return np.zeros(0, bool)
    order = np.argsort(string)
    s, o = string[order], owner[order]
    first = np.flatnonzero(np.append(True, s[1:] != s[:-1]))
    out = np.zeros(len(s), bool)
    out[order] = o > np.repeat(np.minimum.reduceat(o, first), np.diff(np.append(first, len(s))))
    return out


def _owned_earlier(places: DataFrame) -> DataFrame:
    """(class, k): the single strings of the segments at `places` (id, text, segments) that another class has from an earlier document.

    Strings meet packed by bucket.  Of equal ones that stand together only those of the first document go there.
    """
    buckets = 16 * int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        string, name, owner, k = (np.concatenate(x) for x in zip(*parts, strict=True))
        known = not_first(string, owner)
        bucket = (string.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        bucket[known] = np.arange(known.sum()) // 4096 % buckets
        return packed(bucket, known, STRING, [string, name, owner, k])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        gathered = 0
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column(2)[i].values
                name, at, n = (rows.field(f).to_numpy(zero_copy_only=False) for f in ("class", "at", "n"))
                between = prefix_hashes(np.frombuffer(batch.column(1)[i].as_buffer(), np.uint8))
                k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                starts = np.repeat(at, n) + k
                owner = np.full(len(k), batch.column(0)[i].as_py(), np.int64)
                parts.append((between(starts, starts + LENGTH).view(np.int64), np.repeat(name, n), owner, k.astype(np.int32)))
                gathered += len(k)
                if gathered >= PACKED:
                    yield dealt(parts)
                    parts, gathered = [], 0
        if parts:
            yield dealt(parts)

    def decide(columns: list[np.ndarray]) -> list[np.ndarray]:
        later = not_first(columns[0], columns[2])
        return [c[later] for c in columns]

    rows = places.select("id", "text", "segments").mapInArrow(split, f"bucket int, known boolean, {', '.join(f'{c} binary' for c in STRING)}")
    return met_in_buckets(rows, STRING, STRING_TYPES, decide, ["class", "k"])


def repeated_ranges(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ranges): for each document with repeats, the starts [first, last] whose strings stand in a document before it."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    places = stored(_shared_segments(texts), "segments")
    classes = places.groupBy("anchor", "hash").agg(F.min(F.struct("id", "at", "n")).alias("first"))
    classes = stored(classes.select("anchor", "hash", "first.*", F.monotonically_increasing_id().alias("class")), "classes")
    several = classes.groupBy("anchor").count().where("count > 1").select("anchor")
    compared = classes.join(several, "anchor").groupBy("id").agg(F.collect_list(F.struct("class", "at", "n")).alias("segments"))
    compared = with_lists(compared, "segments")
    # Strings that another class has from an earlier document; all others belong to the first document of their class.
    earlier = _owned_earlier(texts.select("id", F.col("text").cast("binary").alias("text")).join(compared, "id"))
    earlier = stored(earlier.groupBy("class").agg(F.collect_list("k").alias("earlier")), "earlier")
    owned = stored(classes.join(earlier, "class", "left").select("anchor", "hash", F.col("id").alias("owner"), "earlier"), "owned")
    verdicts = places.join(owned, ["anchor", "hash"]).where((F.col("owner") < F.col("id")) | F.col("earlier").isNotNull())
    single = F.transform("earlier", lambda k: F.struct((F.col("at") + k).alias("first"), (F.col("at") + k).alias("last")))
    whole = F.array(F.struct(F.col("at").alias("first"), (F.col("at") + F.col("n") - 1).alias("last")))
    ranges = verdicts.select("id", F.explode(F.when(F.col("owner") < F.col("id"), whole).otherwise(single)).alias("range"))
    return ranges.groupBy("id").agg(F.collect_list("range").alias("ranges"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept): each text's bytes without those of strings that an earlier document has.

    `key` is a unique whole number. A null text is empty. What is cut is judged on the texts
    as given, so `kept` may end within a character.
    """
    ranges = with_lists(repeated_ranges(docs, key, text), "ranges")
    joined = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).join(ranges, "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, own in zip(batch.column(1), batch.column(2), strict=True):
                body = body.as_py() or b""
                if not own.is_valid:
                    rows.append((len(body), 0, 0, body))
                    continue
                edge = np.zeros(len(body) + 1, np.int64)
                np.add.at(edge, own.values.field("first").to_numpy(), 1)
                np.add.at(edge, own.values.field("last").to_numpy() + LENGTH, -1)
                gone = np.cumsum(edge)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(body), int(gone.sum()), spans, np.frombuffer(body, np.uint8)[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True))],
                [key, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return joined.mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")
