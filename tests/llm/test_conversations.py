"""Repair of conversations and their prefix tree against plain versions; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from skytally.llm import prefix_tree, repair
from skytally.llm.repair import FOLLOWING, MAY_END, START, SYSTEM, Row

TURNS = "conv_id long, turn long, role string, text string"


def plain_repair(rows: list[Row]) -> tuple[int, str]:
    """The cheapest repair by a search that always follows the best (cost, audit) so far."""
    heap, done = [(0, "", 0, START)], set()
    while True:
        cost, audit, i, place = heapq.heappop(heap)
        if i == len(rows) and place in MAY_END:
            return cost, audit
        if (i, place) in done:
            continue
        done.add((i, place))
        speaker, following = FOLLOWING[place]
        heapq.heappush(heap, (cost + 3, audit + "I", i, following))
        if i == len(rows):
            continue
        initial, fault = rows[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, place))
        if fault in ("blank", "duplicate"):
            continue
        cost += 3 if fault == "truncated" else 0
        heapq.heappush(heap, (cost + 3, audit + "R", i + 1, following))
        if initial == speaker:
            heapq.heappush(heap, (cost, audit + "K", i + 1, following))
        if initial == "s" and place == START:
            heapq.heappush(heap, (cost, audit + "K", i + 1, SYSTEM))


def test_cheapest_edits_are_those_of_a_plain_search():
    pick = random.Random(3)
    for _ in range(5000):
        rows = [Row(pick.choice("suauax"), pick.choice([None] * 4 + ["blank", "duplicate", "truncated"])) for _ in range(pick.randint(0, 9))]
        assert repair.cheapest_edits(rows) == plain_repair(rows)


def test_long_conversation_is_repaired():
    pick = random.Random(4)
    rows = [Row("ua"[i % 2] if pick.random() > 0.1 else "u", None) for i in range(1000)]
    assert repair.cheapest_edits(rows) == plain_repair(rows)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye"),
        (2, None, None, None), (2, 3, "system", "Be kind."),
        (3, 0, "assistant", "Well?"),
    ]
    df = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as turns", "2 as audit")
    ids = spark.createDataFrame([(1,), (4,)], "conv_id long")
    got = {r.conv_id: r for r in repair.repaired(df, ids).collect()}
    assert set(got) == {1, 2, 3, 4}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (2, 0, 1, 1, 1, 8, "KKDD")
    assert [tuple(t) for t in first.turns] == [("user", "Hi."), ("assistant", "Hello.")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].turns) == (0, 1, "DD", [])
    assert (got[3].audit, [tuple(t) for t in got[3].turns]) == ("IK", [("user", ""), ("assistant", "Well?")])
    assert (got[4].cost, got[4].audit, got[4].turns) == (0, "", [])


def test_repair_of_an_empty_table(spark):
    assert repair.repaired(spark.createDataFrame([], TURNS)).count() == 0


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(own) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found_tree(tree: prefix_tree.PrefixTree) -> set[tuple]:
    digests = {(r.conv_id, r.depth): r.digest for r in prefix_tree.end_digests(tree.spread_ends).collect()}
    out = [(*r[:7], digests.get((r.conv_id, r.depth)) or hashlib.sha256(",".join(map(str, r.ends or [])).encode()).hexdigest()) for r in tree.nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends").collect()]
    assert len(out) == len(set(out))
    return set(out)


def test_tree_equals_a_plain_one_in_blocks_of_any_size(spark):
    pick = random.Random(5)
    talk = {c: [(pick.choice(["user", "assistant"]), "x" * pick.randint(0, 2)) for _ in range(pick.randint(0, 5))] for c in range(150)}
    talk |= {c: [("user", "same"), ("assistant", "again")] for c in range(200, 260)}
    rows = [(c, i, *turn) for c, turns in talk.items() for i, turn in enumerate(turns)]
    turns, ids = spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talk], "conv_id long")
    for bits in (1, 3, 16):
        assert found_tree(prefix_tree.prefix_tree(turns, ids, bits)) == plain_tree(talk)


def test_tree_of_nulls_and_of_nothing(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 0, "", ""), (2, 1, "user", "a")]
    tree = found_tree(prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS)))
    assert {t[:4] for t in tree} == {(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 2)}
    assert not found_tree(prefix_tree.prefix_tree(spark.createDataFrame([], TURNS)))
