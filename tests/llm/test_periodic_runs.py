"""Periodic runs against brute force over all periods and starts. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from millwright.llm import periodic_runs


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def plain_collapse(words: list[bytes], runs) -> str:
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def repetitive(rng: random.Random, size: int) -> str:
    out: list[str] = []
    while len(out) < size:
        block = [rng.choice("ab" if rng.random() < 0.3 else "abcdefgh") for _ in range(rng.choice((1, 2, 3, 7, 16, 17, 33, 40)))]
        out += block * rng.randrange(1, 9) + block[:rng.randrange(len(block) + 1)]
    return " ".join(out)


def check(spark, texts: list[str | None], tile: int = periodic_runs.TILE) -> None:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic_runs.collapse_runs(docs, tile).collect():
        words = (texts[row.doc_id] or "").encode().split()
        want = plain_runs(words)
        assert (row.n_words, [(r.start, r.period, r.length) for r in row.runs]) == (len(words), want), row.doc_id
        assert row.collapsed_text == plain_collapse(words, want)


def test_runs_equal_brute_force(spark):
    rng = random.Random(7)
    edges = [None, "", " \n\t", "w", "w " * 23, "w " * 24, "w\n" * 25 + "end", "a b c d e f g h " * 3, "a b c d e f g h i " * 3, "a b " * 30 + "a c " * 30,
             "no break " * 30, " ".join(map(str, range(500)))]
    check(spark, edges + [repetitive(rng, rng.randrange(20, 400)) for _ in range(150)])


def test_long_documents_are_stitched_from_tiles(spark):
    # With tiles of 128 words, these documents have dozens of tiles on several scales.
    rng = random.Random(8)
    unique = [str(i) for i in range(700)]
    texts = [repetitive(rng, rng.randrange(300, 3000)) for _ in range(25)]
    texts += [" ".join(unique * 3), " ".join(unique[:100] * 9 + unique), "same " * 2000, " ".join(unique[:333] * 4 + unique[:20])]
    scales = spark.range(1).select(periodic_runs.tiles(F.lit(2100), 128).alias("t")).first().t
    assert max(t.scale for t in scales) >= 3
    check(spark, texts, 128)


def test_common_stretches_of_hashes():
    rng = np.random.default_rng(1)
    flat = rng.integers(0, 2, 300).astype(np.uint64)
    levels = periodic_runs.hash_levels(flat)
    left = rng.integers(0, 299, 500)
    right = np.array([rng.integers(x + 1, 300) for x in left])
    onwards = [next((k for k in range(300) if y + k >= 300 or flat[x + k] != flat[y + k])) for x, y in zip(left, right)]
    backwards = [next((k for k in range(300) if x - k < 1 or flat[x - k - 1] != flat[y - k - 1])) for x, y in zip(left, right)]
    assert periodic_runs.common(levels, left, right).tolist() == onwards
    assert periodic_runs.common(levels, left, right, backwards=True).tolist() == backwards


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(1, "x y " * 20, 0), (1, "x y " * 20, 0), (1, "another text", 0), (None, "z " * 30, 0), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id or 0, r.n_words, len(r.runs), r.collapsed_text) for r in periodic_runs.collapse_runs(docs).collect())
    assert got == [(0, 0, 0, ""), (0, 30, 1, "z"), (1, 2, 0, "another text"), (1, 40, 1, "x y"), (1, 40, 1, "x y")]
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
