"""The tree of shared beginnings of conversations: one node for each distinct run of first turns.

Conversations are sorted by their turns, so those with a common beginning are neighbours, and
how far neighbours agree is the depth at which their branches part.  Within a block of sorted
conversations, union-find joins neighbours from the deepest agreement upwards; every join
makes a branching node.  Nodes that reach over the edge of a block are few: only those on the
way to its first and its last conversation.  Each block says what it adds to them, and the
parts are summed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.shared import SMALL, stored

#: Bytes that stand for a turn.
MARK = 16
#: A block has up to two to this power conversations.
BLOCK_BITS = 16


class PrefixTree(NamedTuple):
    """The nodes, and the members that end at those which reach over a block's edge, in parts."""

    nodes: DataFrame
    spread_ends: DataFrame


class Edges(NamedTuple):
    """How many first turns a block's first and last conversation share with their neighbours outside; -1 without one."""

    before: int
    after: int


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of first turns that two keys have in common."""
    low, high = 0, min(len(a), len(b)) // MARK
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * MARK] == b[: middle * MARK]:
            low = middle
        else:
            high = middle - 1
    return low


class Branch:
    """A component of neighbouring conversations with its topmost node."""

    __slots__ = ("depth", "first", "last", "children", "ending", "smallest", "made", "saved")

    def __init__(self, depth: int, first: int, last: int, children: list[Branch]):
        self.depth, self.first, self.last, self.children = depth, first, last, children


def joined(keys: list[bytes]) -> Branch:
    """The tree of sorted keys, contracted to its branching nodes and the ends of keys."""
    agree = [shared_turns(a, b) for a, b in zip(keys, keys[1:])]
    tops = [Branch(len(k) // MARK, i, i, []) for i, k in enumerate(keys)]
    leader = list(range(len(keys)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i in sorted(range(len(agree)), key=lambda i: (-agree[i], i)):
        depth, a, b = agree[i], find(i), find(i + 1)
        left, right = tops[a], tops[b]
        if left.depth > depth:
            left = Branch(depth, left.first, left.last, [left])
        # The right side may already have its node at this depth: one of the two takes in the other's branches.
        left.children += right.children if right.depth == depth else [right]
        left.last = right.last
        leader[b] = a
        tops[a] = left
    return tops[find(0)]


NODE = "node binary, above binary, conv_id long, parent_conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"


def nodes_of(ids: list[int], keys: list[bytes], lengths: list[list[int]], edges: Edges) -> Iterator[tuple]:
    """Rows of NODE for a block of conversations, sorted by key and id.

    A node that reaches over the block's edge has a name, `node`, by which its parts meet; so
    has each child of such a node, `above`.  All counts are additive: what a node adds once is
    counted where it stands first, a leaf where its last member stands.
    """
    top = joined(keys)
    if top.depth:
        top = Branch(0, top.first, top.last, [top])
    last = len(keys) - 1
    agree = [shared_turns(a, b) for a, b in zip(keys, keys[1:])] + [edges.after]
    leaves = [0]
    for key, shared in zip(keys, agree, strict=True):
        leaves.append(leaves[-1] + (shared < len(key) // MARK))
    # Parents first; what children add up to goes the other way.
    order, stack = [], [(top, None)]
    while stack:
        branch, parent = stack.pop()
        order.append((branch, parent))
        stack += [(child, branch) for child in branch.children]
    for branch, _ in reversed(order):
        # Members that end here stand before all others, smallest id first.
        branch.ending = ids[branch.first : min((c.first for c in branch.children), default=branch.last + 1)]
        branch.smallest = min([*branch.ending[:1], *(c.smallest for c in branch.children)])

    def spread(branch: Branch, depth: int) -> bool:
        return (branch.first == 0 and depth <= edges.before) or (branch.last == last and depth <= edges.after)

    for branch, parent in reversed(order):
        n, key, texts = branch.last + 1 - branch.first, keys[branch.first], lengths[branch.first]
        n_children, saved = sum(c.made for c in branch.children), sum(c.saved for c in branch.children)
        n_leaves, ends = leaves[branch.last + 1] - leaves[branch.first], branch.ending
        start = parent.depth if parent else -1
        for depth in range(branch.depth, start, -1):
            made = not (branch.first == 0 and depth <= edges.before)
            if depth:
                saved += (n - made) * texts[depth - 1]
            wider = parent if parent and depth - 1 == start else branch
            name = above = None
            if spread(branch, depth):
                name = hashlib.md5(key[: depth * MARK]).digest()
            if depth and spread(wider, depth - 1):
                above = hashlib.md5(key[: (depth - 1) * MARK]).digest()
            yield name, above, branch.smallest, wider.smallest if depth and not above else None, depth, n, n_children, n_leaves, saved, ends
            n_children, ends = int(made), []
        branch.made, branch.saved = n_children, saved


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, key, lengths): each conversation's turns as marks, one after the other, and their texts' lengths."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    given = turns.select("conv_id", F.struct("turn", mark.alias("mark"), F.length(text).alias("length")).alias("row"))
    if conversations is not None:
        given = given.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = given.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join("rows.mark", "")).alias("key"), F.col("rows.length").alias("lengths"))


def _edges(placed: DataFrame) -> dict[int, Edges]:
    """For each block, how far it agrees with the blocks beside it; two keys of every block are gathered."""
    ends = placed.groupBy("block").agg(F.min_by("key", "place").alias("first"), F.max_by("key", "place").alias("last")).orderBy("block").collect()
    agree = [-1, *(shared_turns(bytes(a["last"]), bytes(b["first"])) for a, b in zip(ends, ends[1:])), -1]
    return {row.block: Edges(agree[i], agree[i + 1]) for i, row in enumerate(ends)}


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_bits: int = BLOCK_BITS) -> PrefixTree:
    """The nodes of the tree of `turns` (conv_id, turn, role, text).

    A node is a run of first turns (role and text) that some conversation begins with; the root
    has none.  Turns go by number, null first; those with one number in a fixed order.  Null
    roles and texts are empty.  `conversations` may name conv_ids without turns, which are
    members of the root.  Without conversations there is no node.

    Nodes have conv_id (the smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves, saved_tokens (characters that members need not repeat, over the
    subtree) and ends (members without further turns, ascending).  Where a node's members lie in
    several blocks, ends is null, and spread_ends has them in parts (conv_id, depth, ends).
    """
    ordered = _keys(turns, conversations).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("block", F.shiftright("place", block_bits)), "places")
    edges = _edges(placed)
    fields = [f.split() for f in NODE.split(", ")]
    kinds = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "array<long>": pa.list_(pa.int64())}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: int | None = None
        ids, keys, lengths, out = [], [], [], []

        def written() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[]] * len(fields)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])

        def block() -> Iterator[pa.RecordBatch]:
            for row in nodes_of(ids, keys, lengths, edges[current]):
                out.append(row)
                if len(out) == 10_000:
                    yield written()
            for column in (ids, keys, lengths):
                column.clear()

        for batch in batches:
            for number, conv_id, key, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number != current and ids:
                    yield from block()
                current = number
                ids.append(conv_id)
                keys.append(key)
                lengths.append(own)
        if ids:
            yield from block()
        yield written()

    dealt = placed.repartition("block").sortWithinPartitions("place").select("block", "conv_id", "key", "lengths")
    parts = stored(dealt.mapInArrow(grow, NODE), "nodes")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    met = parts.where("node is not null").groupBy("node").agg(
        F.min("above").alias("above"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *(F.sum(c).alias(c) for c in sums))
    met = stored(met, "spread-nodes")
    named = met.select(F.col("node").alias("above"), F.col("conv_id").alias("named"))
    if met.count() <= SMALL:
        named = F.broadcast(named)
    whole = parts.where("node is null").unionByName(met, allowMissingColumns=True).join(named, "above", "left")
    nodes = whole.select("conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"), *sums, "ends")
    ends = parts.where(F.col("node").isNotNull() & (F.size("ends") > 0)).select("node", "ends")
    return PrefixTree(nodes, ends.join(met.select("node", "conv_id", "depth"), "node").select("conv_id", "depth", "ends"))


def end_digests(spread_ends: DataFrame) -> DataFrame:
    """(conv_id, depth, digest): SHA-256 of a node's ends as text, joined by commas.  Parts stream through in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, out = None, None, []
        for batch in batches:
            for *own, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = ",".join(map(str, ends)).encode()
                if own == node:
                    running.update(b"," + text)
                    continue
                if node:
                    out.append((*node, running.hexdigest()))
                node, running = own, hashlib.sha256(text)
        if node:
            out.append((*node, running.hexdigest()))
        columns = list(zip(*out, strict=True)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string()), strict=True)], ["conv_id", "depth", "digest"])

    ordered = spread_ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ends")[0])
    return ordered.select("conv_id", "depth", "ends").mapInArrow(digest, "conv_id long, depth int, digest string")
