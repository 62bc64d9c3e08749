"""Deduplication and decontamination against brute-force versions on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.llm import decontamination, line_dedup, near_dedup, substring_dedup
from millwright.llm.repeats import Repeated, repeated_keys
from millwright.llm.sketch import contains, found_cells, opened

SCHEMA = "doc_id long, text string, rank string, mark int"  # extra columns with names that the operators use themselves


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rng.randint(0, 99)) for _ in range(size))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: shared passages, near copies, repeated rows, nulls, empty and very long texts."""
    rng = random.Random(7)
    shared = [sentence(rng, 30) for _ in range(4)]
    texts = []
    for _ in range(60):
        lines = [sentence(rng, rng.randint(1, 25)) for _ in range(rng.randint(1, 5))] + rng.sample(shared, rng.randint(0, 2))
        texts.append("\n".join(rng.sample(lines, len(lines))))
    for text in texts[:20]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", "  \n\t ", "one two", "one two", texts[3], " ".join([shared[0]] * 400)]
    rows = [(i, t, "r", 1) for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[6], None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_lines_are_removed_if_an_earlier_line_is_near(corpus):
    got = {(r.doc_id, r.text, r.lines_removed) for r in line_dedup.dedup_lines(corpus).collect()}
    docs = sorted({(r.doc_id is None, r.doc_id or 0, r.text) for r in corpus.collect() if r.text is not None})
    seen, want = [], set()
    for none, doc_id, text in docs:
        kept, removed = [], 0
        for line in text.split("\n"):
            parts = line.split()
            if not parts:
                kept.append(line)
                continue
            near = any(parts == s or max(len(parts), len(s)) >= line_dedup.MIN_WORDS and line_dedup.within_one_word(parts, s) for s in seen)
            seen.append(parts)
            removed += near
            kept += [] if near else [line]
        want.add((None if none else doc_id, "\n".join(kept) if any(k.split() for k in kept) else "", removed))
    assert {g for g in got if g[1] is not None} == want
    assert line_dedup.dedup_lines(corpus).count() == corpus.count()


def test_repeated_passages_are_removed_from_later_documents(corpus):
    first, want = {}, {}
    last = substring_dedup.LAST
    for doc_id, text in sorted({(last if r.doc_id is None else r.doc_id, r.text or "") for r in corpus.collect()}):
        found = words(text)
        gone = [False] * len(found)
        for i in range(len(found) - 12):
            if first.setdefault(tuple(found[i:i + 13]), doc_id) < doc_id:
                gone[i:i + 13] = [True] * 13
        want[doc_id] = (len(found), sum(gone), " ".join(w for w, g in zip(found, gone) if not g))
    for cells in (1 << 12, 1 << 8):  # a sketch that is far too small changes nothing
        result = substring_dedup.remove_repeats(corpus, cells).collect()
        assert len(result) == corpus.count()
        assert {last if r.doc_id is None else r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in result} == want


def test_classes_are_the_components_of_all_similar_pairs(corpus):
    texts = {r.doc_id: words(r.text) for r in corpus.collect() if r.doc_id is not None}
    bags = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or {tuple(w)} for i, w in texts.items() if w}
    label = {i: i for i in texts}
    for _ in texts:
        for a in bags:
            for b in bags:
                if label[a] < label[b] and len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b]):
                    label[b] = label[a]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(corpus).collect()}
    assert got == label


def test_copies_that_only_resemble_their_source_share_its_class(spark):
    """Made-up copies, each with ten words of its own: about 0.85 similar to the source, 0.72 to each other."""
    rng = random.Random(11)
    source = sentence(rng, 600).split()
    texts = [" ".join(source)]
    for i in range(300):
        copy = source[:]
        for k, at in enumerate(rng.sample(range(5, 595, 6), 10)):
            copy[at] = f"own{i}x{k}"
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    texts += [sentence(rng, 50) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (near_dedup.BLOCK, 40):
        got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs, block).collect()}
        assert got == {i: 0 if i <= 300 else i for i in range(306)}


def test_similarity_is_never_above_its_bound():
    rng = np.random.default_rng(6)
    bags = [rng.integers(0, 30, n).astype(np.uint32) for n in (1, 5, 20, 40)] + [np.arange(n, dtype=np.uint32) for n in (1, 20, 25)]
    bound = near_dedup.highest_similarity(bags, bags)
    for i, a in enumerate(bags):
        for j, b in enumerate(bags):
            assert near_dedup.similarity(a, b) <= bound[i, j] + 1e-12
            if i > 3 < j:
                assert near_dedup.similarity(a, b) == bound[i, j]


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(3)
    items = [sentence(rng, 20) for _ in range(5)]
    edited = items[1].replace("a", "o", 2).upper()
    docs = [(0, sentence(rng, 50), "x"), (1, f"intro {items[0]} end", "x"), (2, f"{edited}\n{items[2]}", "x"), (3, None, "x"), (4, "", "x"), (4, items[3], None)]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "short")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_ids_x string"), bench).collect()
    assert sorted((r.doc_id, r.item_ids, r.distances) for r in found) == [
        (0, [], []), (1, [0], [0]), (2, [1, 2], [2, 0]), (3, [], []), (4, [], []), (4, [3], [0])]


def test_short_items_need_word_borders_and_columns_keep_their_names(spark):
    bench = spark.createDataFrame([(1, "What is the capital  of France?"), (2, "two words"), (3, " ")], "item_id long, text string")
    texts = ["He asked: what is the capital\nof France? Nobody knew.", "what is the capitol of france?", "Two words.", "sixtytwo words", "two wordsmiths, then two words", None]
    docs = spark.createDataFrame([(t, i, "kept", 5) for i, t in enumerate(texts)], ["text", "item_ids", "a.b", "leaks"])
    found = decontamination.find_leaks(docs, bench)
    assert found.columns == ["text", "a.b", "leaks", "item_ids", "distances"]
    assert [(r["a.b"], r.leaks, r.item_ids) for r in found.collect()] == [("kept", 5, ids) for ids in ([1], [], [2], [], [2], [])]


def test_bit_parallel_distance_equals_the_table_method():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 25))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontamination.best_distance(item, text) == min(row)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (line_dedup.dedup_lines, lambda d: substring_dedup.remove_repeats(d, 1 << 12), near_dedup.near_duplicates,
                lambda d: decontamination.find_leaks(d, spark.createDataFrame([], "item_id long, text string"))):
        assert run(none).where(F.lit(True)).isEmpty()


def test_the_sketch_misses_no_key_that_occurs_often_enough(spark):
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 3000, 4000)
    table = spark.createDataFrame([(int(k),) for k in keys], "k long").repartition(3)
    for cells in (1 << 8, 1 << 16):
        for times in (1, 2):
            found = opened(found_cells(table, lambda b: b.column("k").to_numpy().view(np.uint64), cells, times))
            known, n = np.unique(keys, return_counts=True)
            assert contains(found, known[n >= times].view(np.uint64)).all()
    assert contains(found, known[n < 2].view(np.uint64)).mean() < 0.05


def test_the_filter_of_repeated_keys_grows_with_them(spark):
    rng = np.random.default_rng(5)
    for n in (3000, 60_000):
        keys = rng.integers(0, n, n)
        table = spark.createDataFrame([(int(k),) for k in keys], "k long").repartition(3)
        filters = repeated_keys(table, lambda b: b.column("k").to_numpy().view(np.uint64), 8, 1 << 20)
        known, times = np.unique(keys.view(np.uint64), return_counts=True)
        found = Repeated(filters)
        assert found.contains(known[times > 1]).all()
        assert found.contains(known[times < 2]).mean() < 0.05
        assert sum(map(len, filters)) < 2 * (times > 1).sum()
