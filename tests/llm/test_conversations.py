"""Conversation tries and repairs against plain versions, on short conversations made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from geozones.llm import conversation_repair, joined_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every distinct beginning with its counts, by walking all conversations."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [out[child] for child in children[node]]
        ends = [c for c in members[node] if len(conversations[c]) == len(node)]
        parent = members[node[:-1]][0] if node else None
        leaves = sum(b[5] for b in below) or 1
        saved = (len(members[node]) - 1) * words + sum(b[6] for b in below)
        out[node] = (members[node][0], len(node), parent, len(members[node]), len(below), leaves, saved, ends)
    return sorted(out.values(), key=lambda r: r[:2])


def trie_rows(spark, conversations, shard_rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_SHARD_ROWS", shard_rows)
    rows = [(c, k, *turn, "x") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA), ids)
    at = defaultdict(list)
    for r in ends.collect():
        at[r.node_a, r.node_b].append(r.conv_id)
    return sorted(((*r[2:], sorted(at[r[0], r[1]])) for r in nodes.collect()), key=lambda r: r[:2])


def test_trie_equals_brute_force(spark, monkeypatch):
    pick = random.Random(5)
    conversations = {
        c: [(("user", "assistant")[k % 2], pick.choice(["a", "b c", "b  c d\n", ""])) for k in range(pick.randrange(7))] for c in range(150)
    }
    conversations[7] = [("user", "a")] * 120
    conversations[8] = [("user", "a")] * 121
    assert trie_rows(spark, conversations, 1 << 18, monkeypatch) == brute_trie(conversations)


def test_shards_cut_conversations():
    """Sums don't depend on where the rows are cut."""
    import pyarrow as pa

    names = [*prefix_trie.NODE, "parent_a", "parent_b", "depth", "leaf", "saved"]
    rows = [(100 * c * (d > 1) + d, 0, 100 * c * (d > 2) + d - 1, 0, d, int(d == 9), d + c) for c in range(4) for d in range(9, -1, -1)]
    table = pa.table({n: pa.array(v, pa.int64()) for n, v in zip(names, zip(*rows))})

    def sums(cut: int) -> dict:
        total, carried = defaultdict(lambda: np.zeros(2, int)), np.zeros(2, np.int64)
        for first in range(0, len(rows), cut):
            found, carried = prefix_trie._shard_sums(table.slice(first, cut), carried)
            for a, b, *values in zip(*[c.to_pylist() for c in found.columns]):
                total[a, b] += values
        assert not carried.any()
        return {k: tuple(v) for k, v in total.items()}

    whole = sums(len(rows))
    assert whole[0, 0] == (4, sum(r[6] for r in rows))
    assert all(sums(cut) == whole for cut in (1, 3, 7, 10, 13))


def test_slots_are_minimal_and_checked():
    keys = np.random.default_rng(2).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(np.concatenate([keys, keys[:100]]))
    assert sorted(table.find(keys)) == list(range(5000))
    assert (table.find(keys + np.uint64(1)) == -1).all()


def test_trie_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [df.count() for df in prefix_trie.build_trie(empty)] == [0, 0]
    odd = spark.createDataFrame([(1, None, None, None, "x"), (1, 0, "user", "a", "x"), (2, 5, "", "", None), (None, 1, "user", "b", None)], SCHEMA)
    nodes, _ = prefix_trie.build_trie(odd)
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in nodes.collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]


def brute_repair(symbols: list[int]) -> tuple[int, str]:
    """Least (cost, edits) over all ways, one turn at a time from the front."""
    best = {conversation_repair._START: (0, "")}

    def relax(table, state, cost, edits):
        table[state] = min(table.get(state, (10**9, "")), (cost, edits))

    def insert(table):
        for _ in range(2):
            for state, (cost, edits) in list(table.items()):
                relax(table, {0: 2, 1: 2, 2: 3, 3: 2}[state], cost + 3, edits + "I")

    for symbol in symbols:
        insert(best)
        after: dict = {}
        for state, (cost, edits) in best.items():
            relax(after, state, cost + 4, edits + "D")
            if symbol < 8:
                cut, initial = 3 * (symbol % 2), "sua?"[symbol // 2]
                relax(after, {0: 2, 1: 2, 2: 3, 3: 2}[state], cost + 3 + cut, edits + "R")
                to = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}.get((state, initial))
                if to is not None:
                    relax(after, to, cost + cut, edits + "K")
        best = after
    insert(best)
    return min(best[s] for s in (0, 3) if s in best)


def test_cheapest_edits_equal_brute_force():
    for n in range(4):
        for symbols in itertools.product(range(9), repeat=n):
            assert conversation_repair.cheapest_edits(np.array(symbols, np.uint8)) == brute_repair(list(symbols))
    pick = random.Random(4)
    for _ in range(4000):
        symbols = pick.choices(range(9), k=pick.randrange(4, 40))
        assert conversation_repair.cheapest_edits(np.array(symbols, np.uint8)) == brute_repair(symbols)


def test_repaired_conversations(spark):
    # Made-up turns with deliberate faults: a missing role, a repeated turn, an empty one, a cut-off one.
    rows = [
        (1, 0, "system", "Be brief.", "x"),
        (1, 1, "user", "Hello.", "x"),
        (1, 2, "user", "Hello.", "x"),
        (1, 5, "assistant", "Good day.", None),
        (2, None, "assistant", "Yes.", None),
        (2, 3, None, "And then", None),
        (3, 0, "user", " \n", "x"),
        (None, 0, "user", "Nobody's.", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = conversation_repair.plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (2, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 0, 0, 1, 1, 7, "IKD"), 3: (0, 1, 0, 0, 0, 4, "D")}
    repaired = conversation_repair.repair_conversations(turns, plans).collect()
    by_id = defaultdict(list)
    for r in repaired:
        by_id[r.conv_id].append((r.turn, r.role, r.text))
    assert by_id[1] == [(0, "system", "Be brief."), (1, "user", "Hello."), (2, "assistant", "Good day.")]
    assert by_id[2] == [(0, "user", ""), (1, "assistant", "Yes.")] and 3 not in by_id
    assert conversation_repair.plan_repairs(turns.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 20_000])
def test_digest_of_numbers(spark, n):
    import hashlib

    rows = spark.range(n).selectExpr("id % 2 AS g", "id")
    found = {r.g: r.sha256 for r in joined_digests.digest_numbers(rows, ["g"], "id").collect()}
    assert found == {g: hashlib.sha256(",".join(map(str, range(g, n, 2))).encode()).hexdigest() for g in range(min(n, 2))}
