"""Chat transcripts from reply trees.

Messages name the one they answer. Self-joins whose reach doubles each time walk from
every leaf to its root, so a thread of n turns takes log2(n) joins. Each root keeps its
best branches by score, and each branch becomes one conversation in a turn template.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.shared import stored

HEAD, BREAK, END = "### ", ":\n", "</turn>"
#: Control strings, and the mark of an escaped one, get a backslash before them inside texts.
TEXT_CONTROLS = re.compile(r"\\|###|</turn>")
ROLE_CONTROLS = re.compile(r"\\|###|</turn>|:\n")
ESCAPED = re.compile(r"\\(\\|###|</turn>|:\n)")
TURN = re.compile(r"### ((?:\\(?:\\|###|</turn>|:\n)|(?!:\n)[^\\])*):\n((?:\\(?:\\|###|</turn>)|(?!</turn>)[^\\])*+)</turn>\n", re.S)
LEARNED_ROLE = "assistant"


class Turn(NamedTuple):
    role: str
    text: str


def escaped(text: str, controls: re.Pattern = TEXT_CONTROLS) -> str:
    return controls.sub(lambda m: "\\" + m[0], text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def formatted(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the ranges (code points) whose tokens count for the loss: the assistant's texts."""
    out, mask, n = [], [], 0
    for role, text in turns:
        head, body = f"{HEAD}{escaped(role, ROLE_CONTROLS)}{BREAK}", escaped(text)
        if role == LEARNED_ROLE:
            mask.append((n + len(head), n + len(head) + len(body)))
        out.append(f"{head}{body}{END}\n")
        n += len(out[-1])
    return "".join(out), mask


def parsed(conversation: str) -> list[Turn]:
    """The turns of a formatted conversation; the inverse of `formatted`."""
    turns, done = [], 0
    while done < len(conversation):
        turn = TURN.match(conversation, done)
        if not turn:
            raise ValueError(f"no turn begins at character {done}")
        turns.append(Turn(unescaped(turn[1]), unescaped(turn[2])))
        done = turn.end()
    return turns


def branches(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, depth) for each message on the way from a leaf (depth 0) up to its root.

    `messages` has (tree, node, parent): node is unique in its tree, parent null or unknown for
    a root. Messages in a circle of answers have no root; their branches are left out.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
    jumps = nodes.join(known, ["tree", "parent"], "left_semi").join(sizes, "tree").select("tree", "node", F.col("parent").alias("up"), "size")
    answered = known.where("parent is not null").join(nodes.select("tree", "parent"), ["tree", "parent"], "left_semi").select("tree", F.col("parent").alias("node"))
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("depth"))
    reach = 1
    while True:
        # No branch is longer than its tree, which also ends the walk around a circle.
        jumps = stored(jumps.where(F.col("size") > reach), "jumps")
        if jumps.isEmpty():
            break
        above = paths.join(jumps, ["tree", "node"]).where(F.col("depth") + reach < F.col("size"))
        above = above.select("tree", "leaf", F.col("up").alias("node"), (F.col("depth") + reach).alias("depth"))
        paths = stored(paths.unionByName(above), "branches")
        further = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = jumps.join(further, ["tree", "up"]).select("tree", "node", F.col("top").alias("up"), "size")
        reach *= 2
    roots = nodes.join(known, ["tree", "parent"], "left_anti").select("tree", "node")
    rooted = paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def best_branches(messages: DataFrame, per_root: int = 1) -> DataFrame:
    """(tree, leaf, node, depth) of the branches with the highest mean score under each root; ties go to the smallest leaf.

    `messages` also has score; null counts as 0.
    """
    paths = stored(branches(messages), "paths")
    scores = messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"))
    graded = paths.join(scores, ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.max_by("node", "depth").alias("root"))
    rank = F.row_number().over(Window.partitionBy("tree", "root").orderBy(F.desc("score"), "leaf"))
    return paths.join(graded.withColumn("rank", rank).where(F.col("rank") <= per_root).select("tree", "leaf"), ["tree", "leaf"])


def conversations(messages: DataFrame, per_root: int = 1) -> DataFrame:
    """(tree, leaf, conversation, mask) with one formatted conversation for each chosen branch.

    `messages` has (tree, node, parent, role, text, score). A null role or text is empty.
    A conversation is one string, so its turns meet in one row.
    """
    chosen = best_branches(messages, per_root)
    turns = chosen.join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    joined = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("depth")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    kinds = {f.name: f.dataType.simpleString() for f in joined.schema}
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [formatted([Turn(t["role"], t["text"]) for t in x.as_py()]) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r[0] for r in rows], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in r[1]] for r in rows], span)],
                ["tree", "leaf", "conversation", "mask"],
            )

    return joined.select("tree", "leaf", "turns").mapInArrow(
        write, f"tree {kinds['tree']}, leaf {kinds['leaf']}, conversation string, mask array<struct<start:long,end:long>>")


def threads(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn answers the one before it.

    Rows of one conversation go by turn (null last), then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return rows.withColumn("node", F.row_number().over(order).cast("long")).select(
        F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def digests(formatted_rows: DataFrame) -> DataFrame:
    """What the conversations say when read back: turns, learned text and lengths, as digests to compare with the source."""
    kind = formatted_rows.schema["tree"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation, mask in zip(batch.column(1), batch.column(2), strict=True):
                text = conversation.as_py()
                turns = parsed(text)
                loss = "".join(unescaped(text[m["start"] : m["end"]]) for m in mask.as_py())
                rows.append((len(turns), _sha256("".join(f"{t.role}\n{t.text}\n" for t in turns)), len(loss), _sha256(loss), len(text)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    return formatted_rows.select("tree", "conversation", "mask").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
