"""The prefix trie against a plain recount with dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.llm import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows = []

    def visit(node: tuple) -> tuple[int, int]:
        below = [visit(child) for child in children.get(node, [])]
        leaves = sum(x for x, _ in below) or 1
        saved = sum(x for _, x in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if members:
        visit(())
    return sorted(rows, key=str)


def result(trie) -> list[tuple]:
    return sorted(((*(r[c] for c in COLUMNS),) for r in trie.collect()), key=str)


def invented(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    convs: dict[int, list[tuple[str, str]]] = {}
    for conv in rng.sample(range(10 * count), count):
        start = convs[rng.choice(list(convs))] if convs and rng.random() < 0.7 else []
        turns = start[:rng.randrange(len(start) + 1)] if rng.random() < 0.8 else list(start)
        convs[conv] = turns + [(rng.choice(("user", "assistant")), rng.choice(("ja", "né", "no", "so", ""))) for _ in range(rng.randrange(4))]
    return convs


def frame(spark, convs):
    rows = [(conv, [{"role": r, "text": t} for r, t in turns]) for conv, turns in convs.items()]
    raw = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>")
    return raw.select("conv_id", F.transform("turns", lambda t: prefix_trie.turn_key(t["role"], t["text"])).alias("turns"))


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 40])
def test_nodes_equal_a_plain_recount(spark, shard_turns):
    convs = invented(3, 300)
    # One conversation that many have, one very long one and its copy, and some without turns.
    convs |= {5000 + i: [("user", "same"), ("assistant", "same too")] for i in range(150)}
    convs |= {conv: [("user", str(i // 3)) for i in range(500)] for conv in (6000, 6001)}
    convs |= {7000 + i: [] for i in range(60)}
    assert result(prefix_trie.build_trie(frame(spark, convs), shard_turns)) == plain_trie(convs)


def test_rows_become_conversations(spark):
    rows = [(2, 1, "user", "hi", 0), (2, None, "system", None, 0), (2, 2, None, "yo", 0), (2, 2, None, "yo", 0),
            (1, 7, "system", "", 0), (1, 8, "user", "hi", 0), (3, None, None, None, 0)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    convs = {2: [("system", ""), ("user", "hi"), ("", "yo"), ("", "yo")], 1: [("system", ""), ("user", "hi")], 3: [("", "")]}
    assert result(prefix_trie.prefix_trie(messages)) == plain_trie(convs)
    assert prefix_trie.prefix_trie(messages.limit(0)).collect() == []


def test_order_puts_equal_beginnings_together():
    rng = np.random.default_rng(4)
    rows = [np.repeat(rng.integers(0, 2, (rng.integers(0, 12), 1)), 2, axis=1) for _ in range(400)]
    convs = rng.permutation(400)
    order, shared = prefix_trie.in_order(convs, np.cumsum([0, *map(len, rows)]), np.concatenate(rows))
    assert order.tolist() == sorted(range(400), key=lambda r: (rows[r].ravel().tolist(), convs[r]))
    pairs = [(rows[a].tolist(), rows[b].tolist()) for a, b in zip(order, order[1:])]
    assert shared[1:].tolist() == [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in pairs]
