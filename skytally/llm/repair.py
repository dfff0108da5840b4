"""Repairs the turn structure of damaged conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn.  Each row is kept, given another role or deleted, and turns without text
are inserted where a speaker is missing.  Depth-first branch and bound finds the edits: it
tries them in the order of their initials, cuts every prefix that cannot beat the best
solution found so far, and ends when no prefix is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an edit costs; a kept or reroled row whose text breaks off adds TRUNCATED.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

LAST_CHARACTER = regex.compile(r"[^\x20\x09-\x0D]", regex.REVERSE)
SOUND_PAIRS = ("su", "ua", "au")
#: Places in a sound conversation: before its first turn, after a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
MAY_END = (START, ASSISTANT)
FOLLOWING = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
SPOKEN = {"u": "user", "a": "assistant"}


class Row(NamedTuple):
    initial: str
    fault: str | None


def faults_of(turns: list[tuple[str, str]]) -> list[Row]:
    """Each turn's role initial and its first fault: blank, duplicate (role and text seen earlier) or truncated."""
    rows, seen = [], set()
    for role, text in turns:
        last = LAST_CHARACTER.search(text)
        if not last:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if last[0] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append(Row(role[:1], fault))
    return rows


def suffix_bounds(rows: list[Row]) -> list[int]:
    """For every place in `rows`, a cost that no repair of the rows from there on can undercut.

    Each row counts with its own cheapest edit.  Two neighbours that may not follow each other
    need one more edit at least; pairs do not overlap, so their costs add up.
    """
    bounds = [0] * (len(rows) + 1)
    after, after_breaks = "", False  # the next row that no pair has used yet; "" is the end
    paired = False
    for i in range(len(rows) - 1, -1, -1):
        initial, fault = rows[i]
        breaks = fault == "truncated"
        if fault in ("blank", "duplicate"):
            bounds[i] = bounds[i + 1] + DELETE
            continue
        own = TRUNCATED if breaks else KEEP
        if initial not in ("s", "u", "a"):
            bounds[i] = bounds[i + 1] + (DELETE if breaks else min(DELETE, REROLE))
            paired = True
            continue
        sound = initial == "a" if after == "" else initial + after in SOUND_PAIRS
        extra = 0
        if not sound and not paired:
            extra = min(INSERT, REROLE, DELETE - TRUNCATED if breaks or after_breaks else DELETE)
        bounds[i] = bounds[i + 1] + own + extra
        after, after_breaks, paired = initial, breaks, extra > 0
    return bounds


def search(rows: list[Row], bounds: list[int], limit: int) -> tuple[int, str] | None:
    """(cost, audit) of the cheapest repair that costs at most `limit`, the first in ASCII order of equally cheap ones.

    Edits are tried in the order of their initials, so prefixes come up in ASCII order: one
    that arrives where an earlier one was, at no lower cost, is worse and is cut.
    """
    least = [[limit + 1] * 4 for _ in range(len(rows) + 1)]
    best = None
    audit: list[str] = []
    stack = [(0, "", 0, START, 0)]  # length of the audit before the edit, the edit, rows done, place, cost
    while stack:
        before, edit, done, place, cost = stack.pop()
        if cost + bounds[done] > limit or cost >= least[done][place]:
            continue
        least[done][place] = cost
        audit[before:] = edit
        length = before + len(edit)
        if done == len(rows) and place in MAY_END:
            best, limit = (cost, "".join(audit)), cost - 1
            continue
        speaker, following = FOLLOWING[place]
        if done < len(rows) and rows[done].fault not in ("blank", "duplicate"):
            initial, fault = rows[done]
            own = cost + (TRUNCATED if fault == "truncated" else 0)
            stack.append((length, "R", done + 1, following, own + REROLE))
            if initial == speaker or (initial == "s" and place == START):
                stack.append((length, "K", done + 1, SYSTEM if initial == "s" else following, own + KEEP))
        stack.append((length, "I", done, following, cost + INSERT))
        if done < len(rows):
            stack.append((length, "D", done + 1, place, cost + DELETE))
    return best


def cheapest_edits(rows: list[Row]) -> tuple[int, str]:
    """(cost, audit): the cheapest repair and its edits' initials in order.

    The search first allows little more than the lower bound, which cuts nearly everything,
    and then ever more until there is a repair; deleting all rows is always one.
    """
    bounds, slack = suffix_bounds(rows), INSERT
    while not (best := search(rows, bounds, bounds[0] + slack)):
        slack *= 2
    return best


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of `audit`."""
    out, place, rows = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        speaker, following = FOLLOWING[place]
        if edit == "K" and role[:1] == "s":
            following = SYSTEM
        out.append((role if edit == "K" else SPOKEN[speaker], text))
        place = following
    return out


REPAIR_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role:string,text:string>>"
)


def repaired(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults, the cheapest edits that repair it, and its turns after them.

    `rows` has conv_id, turn, role and text; rows go by turn, null first, and those of one
    turn by role and text.  A null role or text is empty.  `conversations` may name more
    conv_ids: one without rows has no faults and no turns.  gaps counts missing turn numbers,
    illegal the neighbours that may not follow each other.  A conversation is one document,
    so its rows meet in one task.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    given = rows.select("conv_id", row.alias("row"))
    if conversations is not None:
        given = given.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    grouped = given.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    kind = grouped.schema["conv_id"].dataType.simpleString()
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for conversation in batch.column(1):
                own = conversation.as_py()
                numbers = {r["turn"] for r in own} - {None}
                turns = [(r["role"], r["text"]) for r in own]
                found = faults_of(turns)
                cost, audit = cheapest_edits(found)
                out.append((
                    max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    *(sum(f.fault == name for f in found) for name in ("blank", "duplicate", "truncated")),
                    sum(a.initial + b.initial not in SOUND_PAIRS for a, b in zip(found, found[1:])),
                    cost, audit, [{"role": r, "text": t} for r, t in edited(turns, audit)],
                ))
            columns = list(zip(*out, strict=True)) or [[]] * len(names)
            types = [pa.int64()] * 6 + [pa.string(), turn_type]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["conv_id", *names])

    return grouped.mapInArrow(repair, f"conv_id {kind}, {REPAIR_SCHEMA}")
