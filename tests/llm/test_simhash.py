"""SimHash components against a plain recount and brute force over all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from millwright.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int]) -> list[int]:
    """Number of the first value that each value is connected to by steps of up to four bits."""
    found = list(range(len(values)))
    for i, x in enumerate(values):
        for j in range(i):
            if (x ^ values[j]).bit_count() <= 4 and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = [low if f == high else f for f in found]
    return found


def test_every_word_has_one_home_among_the_anchors():
    home, offsets, near = simhash.anchor_tables()
    assert (np.bitwise_count(home) <= 3).all()
    weights = np.bitwise_count(near)
    assert np.add.reduceat((weights <= 3).astype(int), offsets[:-1]).tolist() == [1] * 2048
    words = np.random.default_rng(3).integers(0, 1 << 23, 1000).astype(np.uint32)
    assert not simhash.remainders(words ^ home[simhash.remainders(words)]).any()


def test_fingerprints_equal_a_plain_recount(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\r\n", "One", "Élan ÉLAN two", "a b c d", "a b c d " * 50, "x y z q", "long " * 70_000 + "end"]
    texts += [" ".join(rng.choice("alpha beta Gamma delta".split()) for _ in range(rng.randrange(1, 60))) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in simhash.components(docs).collect()}
    assert got == {i: f"{plain_fingerprint(t):016x}" for i, t in enumerate(texts)}


def linked(spark, values: list[int], block: int) -> list[int]:
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    distinct = spark.createDataFrame([(v,) for v in sorted(set(signed))], "bits long")
    found = {r.doc_id: r.class_id for r in simhash.connect(simhash.fingerprint_links(distinct, block)).collect()}
    classes = [found.get(v, v) for v in signed]
    return [classes.index(c) for c in classes]


def test_components_equal_brute_force_at_every_block_size(spark):
    rng = random.Random(11)
    values = [0, (1 << 64) - 1]
    for size in (1, 2, 5, 40):
        x = rng.getrandbits(64)
        for _ in range(size):
            values.append(x)
            # Steps of up to six bits make chains, pairs at the threshold and pairs just beyond it.
            for bit in rng.sample(range(64), rng.randrange(7)):
                x ^= 1 << bit
    values += [values[-1] ^ 0b1111, values[-1] ^ 0b11111 << 40]
    # A dense group whose members share most anchors.
    values += [sum(1 << b for b in rng.sample(range(8), 3)) << 20 for _ in range(60)]
    want = plain_components(values)
    for block in (8192, 4):
        assert linked(spark, values, block) == [want.index(c) for c in want]


def test_copies_nulls_repeats_and_clashing_columns(spark):
    same = "the same made up words in the same made up order"
    rows = [(7, same, 1), (3, same.upper(), 2), (3, same.upper(), 2), (None, same, 3), (5, None, 4), (6, "", 5), (9, "quite another text than those above", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.components(docs).collect())
    assert got == [(0, 3), (3, 3), (3, 3), (5, 5), (6, 5), (7, 3), (9, 9)]
    assert simhash.components(docs.limit(0)).collect() == []
