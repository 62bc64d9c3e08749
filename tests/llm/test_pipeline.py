"""The stages of the corpus pipeline on small made-up tables with repeated ids, nulls and odd column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

NAMES = ["doc_id", "text", "n_chars", "lines_removed", "item_ids", "kept", "a.b"]


def prose(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rng.randint(0, 99)) for _ in range(size))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(4)
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(rng, 20)), (2, "a short question?")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def frame(spark, texts: list[tuple[int | None, str | None]]):
    rows = [(i, t, len(t or ""), 7, "own", True, "dot") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars int, lines_removed int, item_ids string, kept boolean, `a.b` string")


def kept(stage, spark, folder, texts) -> list[tuple]:
    result = stage(spark, frame(spark, texts), folder)
    assert result.columns == NAMES
    rows = result.collect()
    assert all(tuple(r)[3:] == (7, "own", True, "dot") and r.n_chars == len(r.text or "") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_quality_judges_rows_that_share_an_id_by_their_own_text(spark, folder):
    rng = random.Random(1)
    good = [(i, prose(rng, 40)) for i in range(20)]
    odd = [(3, "too short"), (4, None), (5, ""), (6, "same same " * 40)]
    assert kept(corpus_pipeline.drop_low_quality, spark, folder, [*good, *odd, (None, good[0][1])]) == sorted([*good, (None, good[0][1])], key=str)


def test_repeated_lines_go_and_lengths_follow(spark, folder):
    line = "one line of plain words that stands here"
    texts = [(1, f"{line}\nfirst"), (2, f"second\n{line}"), (3, line), (4, None), (5, "")]
    assert kept(corpus_pipeline.drop_repeated_lines, spark, folder, texts) == sorted([(1, f"{line}\nfirst"), (2, "second"), (4, None), (5, "")], key=str)


def test_one_document_of_each_class_stays(spark, folder):
    rng = random.Random(2)
    texts = [prose(rng, 60) for _ in range(4)]
    near = texts[0] + " end"
    rows = [(5, texts[0]), (2, near), (2, texts[1]), (9, texts[1]), (7, texts[2]), (7, texts[2]), (None, texts[3]), (8, texts[3]), (1, None), (3, "")]
    want = [(2, near), (2, texts[1]), (7, texts[2]), (None, texts[3]), (1, None), (3, "")]
    assert kept(corpus_pipeline.drop_near_duplicates, spark, folder, rows) == sorted(want, key=str)


def test_contaminated_documents_go(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    texts = [(1, f"before {item} after"), (2, "clean"), (2, "Is it A SHORT question?"), (None, None)]
    assert kept(corpus_pipeline.drop_contaminated, spark, folder, texts) == sorted([(2, "clean"), (None, None)], key=str)


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    rng = random.Random(3)
    docs = [(i, prose(rng, 40)) for i in range(20)]
    frame(spark, [*docs, (30, docs[4][1] + " more"), (31, None)]).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(20)) and len(packed) == 20
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, [(1, "x")]).limit(0), folder).isEmpty()
