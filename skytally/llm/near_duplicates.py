"""Near-duplicate documents by circulant MinHash, with links confirmed on full shingle sets.

Two fixed permutations of 64-bit integers make the whole signature: the first scatters
the shingles, the second orders them, shifted by one place for each coordinate. Bands
of coordinates bring alike documents together. Documents with equal sets are one class
from the start. In every band, classes are first compared with a few others, which joins
most groups. Where a band still holds several groups, every pair of classes across them
that can reach the threshold is compared, found by the rare shingles that both must share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.sizing import broadcast_if_small
from skytally.llm.shared import SMALL, stored
from skytally.llm.words import byte_parts, mixed, shingles_of, words_of

SHINGLE_WORDS = 5
#: Least similarity in percent: 100 * intersection >= percent * union.
MIN_PERCENT = 80
BANDS, BAND_ROWS = 24, 4
#: Further bands that order a band's classes, by their distance from it.
OTHERS = {"other1": 3, "other2": 7, "other3": 12, "other4": 16}
#: Shingles are counted in so many slots to put rare ones first; any order finds the same links.
SLOTS = 1 << 20
#: A shingle's classes are dealt out in parts of about so many.
PART_CLASSES = 1000
FIRST, SECOND = np.uint64(0xD1B54A32D192ED03), np.uint64(0x8CB92BA72F3D8DD7)


def signature(shingles: np.ndarray, starts: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of `size` coordinates for each run of shingle hashes that begins at `starts`."""
    scattered = mixed(shingles ^ FIRST)
    out = np.empty((len(starts), size), np.uint64)
    for k in range(size):
        out[:, k] = np.minimum.reduceat(mixed((scattered + np.uint64(k)) ^ SECOND), starts)
    return out


def _distinct_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, sorted distinct shingle hashes) of each text."""
    rows, hashes = shingles_of(words_of(data, offsets), size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
    lengths = np.array([len(s) for s in sets], np.int64)
    return np.concatenate([[0], np.cumsum(lengths)]), np.concatenate(sets) if sets else hashes


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, n, key, bands): the set's size, two hashes that stand for the set, and one hash for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_parts(batch.column(1)):
                rows, hashes = _distinct_sets(data, offsets, shingle_words)
                n, some = np.diff(rows), np.flatnonzero(np.diff(rows) > 0)
                keys, bands = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), BANDS), np.uint64)
                if len(some):
                    starts = rows[some]
                    keys[0, some] = np.add.reduceat(mixed(hashes ^ FIRST), starts)
                    keys[1, some] = np.add.reduceat(mixed(hashes ^ SECOND), starts)
                    coordinates = signature(hashes, starts)
                    for b in range(BANDS):
                        mix = np.full(len(some), b + 1, np.uint64)
                        for k in range(BAND_ROWS):
                            mix = mixed(mix ^ coordinates[:, b * BAND_ROWS + k])
                        bands[some, b] = mix
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(n), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)), lists],
                    ["id", "n", "key1", "key2", "bands"],
                )

    return docs.mapInArrow(sign, "id long, n long, key1 long, key2 long, bands array<long>")


def _sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, set): the sorted distinct shingle hashes of each text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_parts(batch.column(1), 1 << 20):
                rows, hashes = _distinct_sets(data, offsets, shingle_words)
                lists = pa.ListArray.from_arrays(rows.astype(np.int32), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows) - 1), lists], ["id", "set"])

    return docs.mapInArrow(collect, "id long, set array<long>")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b), component being the smallest id that links lead to.

    Every round points each id at the smallest id next to it and then at that one's own
    pointer, so long chains shrink quickly; it ends when a round changes nothing.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    state = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    state = stored(state, "components")
    while True:
        near = edges.join(state.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = state.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = state.select(F.col("id").alias("component"), F.col("component").alias("further"))
        new = stored(lower.join(jump, "component", "left").select("id", F.least("component", F.coalesce("further", "component")).alias("component"), "old"), "components")
        state = new.select("id", "component")
        if new.where("old <> component").isEmpty():
            return state


def _proposals(members: DataFrame, first: bool, min_percent: int) -> DataFrame:
    """(a, b): in each band, classes of different groups to compare.

    `members` has (band, id, n, component and one column for each of OTHERS). At `first`
    each class meets the smallest of its band. Later it meets its neighbours in several
    orders, which put classes side by side that agree in two further bands: so the most
    alike ones meet in bands of any size.
    """
    own, band = F.struct("id", "n", "component"), Window.partitionBy("band")
    orders = [band.orderBy(a, b, "id") for a, b in zip(OTHERS, [*list(OTHERS)[1:], next(iter(OTHERS))], strict=True)]
    met = [F.first(own).over(band.orderBy("id"))] if first else [F.lag(own).over(o) for o in orders]
    near = members.select("id", "n", "component", F.array(*met).alias("met")).select("id", "n", "component", F.explode("met").alias("o"))
    sizes = F.least("n", F.col("o")["n"]) * 100 >= F.greatest("n", F.col("o")["n"]) * min_percent
    other = near.where((F.col("o")["component"] != F.col("component")) & sizes)
    return other.select(F.least("id", F.col("o")["id"]).alias("a"), F.greatest("id", F.col("o")["id"]).alias("b")).distinct()


def _rarest(sets: DataFrame, min_percent: int) -> DataFrame:
    """(shingle, at, id, n, component): the first shingles of each of `sets` (id, component, set), rare ones first.

    There are so many that two sets which reach `min_percent` have one in common.
    """
    slot = F.col("shingle").bitwiseAND(F.lit(SLOTS - 1))
    counts = sets.select(F.explode("set").alias("shingle")).groupBy(slot.alias("slot")).count().toArrow()
    weights = np.zeros(SLOTS, np.int64)
    weights[counts["slot"].to_numpy()] = counts["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(weights)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            shingles = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(n)), n)
            shingles = shingles[np.lexsort((shingles, shared.value[shingles & (SLOTS - 1)], row))]
            at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            keep = at <= (n + (-min_percent * n // 100))[row]
            row = pa.array(row[keep])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[keep]), pa.array(at[keep]), batch.column(0).take(row), pa.array(n).take(row), batch.column(1).take(row)],
                ["shingle", "at", "id", "n", "component"],
            )

    return sets.select("id", "component", "set").mapInArrow(pick, "shingle long, at long, id long, n long, component long")


def _open_pairs(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """(a, b): all pairs of classes from different groups that can still be alike, among bands with several groups.

    Only classes outside a shingle's largest group look for partners, so a group of any size costs no pairs within it.
    """
    several = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")
    left = stored(members.join(several, "band", "left_semi").select("id", "component").distinct(), "open")
    rare = stored(_rarest(stored(sets.join(left, "id"), "open-sets"), min_percent), "rare")
    groups = rare.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"), F.sum("count").alias("classes"))
    parts = F.ceil(F.col("classes") / PART_CLASSES)
    met = stored(rare.join(groups.where("groups > 1").select("shingle", "main", parts.alias("parts")), "shingle"), "met")
    own = met.where("component <> main").select(
        "shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), *(F.col(c).alias(f"own_{c}") for c in ("at", "id", "n", "component")))
    others = met.select("shingle", F.pmod(F.xxhash64("id"), "parts").alias("part"), "at", "id", "n", "component")
    # Before the first shingle in common nothing is shared, so what follows it bounds the intersection.
    most = F.least(F.col("n") - F.col("at"), F.col("own_n") - F.col("own_at"))
    alike = most * (100 + min_percent) >= (F.col("n") + F.col("own_n")) * min_percent
    pairs = own.join(others, ["shingle", "part"]).where((F.col("component") != F.col("own_component")) & alike)
    return pairs.select(F.least("id", "own_id").alias("a"), F.greatest("id", "own_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every document; one of each component, that with the smallest key, is kept.

    `key` is a unique whole number. Words end at ASCII white space and ignore the case of A-Z.
    A text with fewer words than a shingle is one shingle; one without words has none and stays alone.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(_signatures(texts, shingle_words), "signatures")
    # Equal sets are one class, named by its smallest id; partial minima meet, not the documents.
    alone = F.when(F.col("n") == 0, F.col("id"))
    classes = signed.groupBy("n", "key1", "key2", alone.alias("alone")).agg(F.min("id").alias("class"), F.min("bands").alias("bands"))
    classes = stored(classes, "classes")
    banded = classes.where("n > 0").select(F.col("class").alias("id"), "n", "bands", F.posexplode("bands").alias("at", "band")).select(
        "id", "n", "band", *(F.get("bands", (F.col("at") + step) % BANDS).alias(name) for name, step in OTHERS.items()))
    shared = banded.groupBy("band").count().where("count > 1").select("band")
    members = stored(banded.join(shared, "band"), "bands")
    wanted = broadcast_if_small(stored(members.select("id").distinct(), "wanted"), SMALL)
    sets = stored(_sets(texts.join(wanted, "id", "left_semi"), shingle_words), "sets")

    groups, links, compared = None, None, None
    for propose in (
        lambda m: _proposals(m, True, min_percent), lambda m: _proposals(m, False, min_percent), lambda m: _open_pairs(m, sets, min_percent),
    ):
        labelled = members.withColumn("component", F.col("id")) if groups is None else members.join(groups, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        pairs = propose(labelled)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        compared = pairs if compared is None else compared.union(pairs)
        left = sets.select(F.col("id").alias("a"), F.col("set").alias("x"))
        right = sets.select(F.col("id").alias("b"), F.col("set").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        met = pairs.join(left, "a").join(right, "b").select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("sum"))
        found = stored(met.where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * min_percent).select("a", "b"), "links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = smallest_reachable(links)
    named = classes.select("n", "key1", "key2", F.when(F.col("n") == 0, F.col("class")).alias("alone"), F.col("class").alias("id"))
    if groups is not None:
        named = named.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    else:
        named = named.withColumn("component", F.col("id"))
    own = signed.where("n > 0").select("id", "n", "key1", "key2").join(named.where("n > 0").select("n", "key1", "key2", "component"), ["n", "key1", "key2"])
    result = own.select("id", "n", "component").union(signed.where("n = 0").select("id", "n", F.col("id").alias("component")))
    return result.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents of `docs` that stand for their group."""
    dropped = near_duplicates(docs, key, text, **options).where("not kept").select(F.col(key))
    return docs.join(broadcast_if_small(stored(dropped, "dropped"), SMALL), key, "left_anti").select(*docs.columns)
