"""Scores, counts, packing and archives on small made-up texts, by recount, round trip or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import zlib
from base64 import b32encode
from collections import Counter

import numpy as np
import pytest

from millwright.llm import language_id, packing, quality, token_counts, toxicity, warc

ODD = [None, "", " \n\t", "!!! ??? 123", "x " * 30_000]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices("the cat sat on a warm mat and saw some birds in trees".split(), k=40)) for _ in range(60)]
    bad = [" ".join(f"zq{rng.randint(0, 9)}|" for _ in range(40)) for _ in range(20)]
    texts = good + bad + ODD + ["a b\na b\n\nc"]
    docs = spark.createDataFrame([(i, t, 0, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, bucket int, ratio double")
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    rows = {r.doc_id: r for r in quality.score_quality(docs, trusted).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = (text or "").split()
        spans = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        times = Counter(spans)
        repeated = {k + j for k, s in enumerate(spans) if times[s] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(found), sum(map(len, found)), len(repeated), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert not (r.kept and r.base_failed)
    assert all(rows[i].kept for i in range(60) if not rows[i].base_failed)
    assert not any(rows[i].kept for i in range(60, len(texts)))


def test_quality_tells_texts_apart_among_many_ngrams(spark):
    """Made-up words: two kinds of text, of which only one is trusted, with about 2 million distinct word pairs."""
    word = "concat(if(id % 4 = 0, 'bad', 'good'), pmod(xxhash64(id, i), 30000))"
    docs = spark.range(4000).selectExpr("id as doc_id", f"array_join(transform(sequence(1, 500), i -> {word}), ' ') as text")
    trusted = docs.where("doc_id % 4 = 1").select("doc_id")
    kept = {r.doc_id for r in quality.score_quality(docs, trusted).where("kept").collect()}
    assert kept == {i for i in range(4000) if i % 4}


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    sounds = {"aa": ["ka", "no", "mi", "ru"], "bb": ["sch", "ung", "ein", "er"], None: ["zz"]}
    make = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(12))
    rows = [(make(lang), lang) for lang in ("aa", "bb", None) for _ in range(40)]
    model = file("piece_bpe_32k.model")
    languages, chances = language_id.learn(spark.createDataFrame(rows + [(None, "aa")], "text string, lang string"), model)
    assert languages == ["aa", "bb"]
    tests = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(99 + i, t, "und" if i < 4 else None) for i, t in enumerate(ODD)]
    found = language_id.identify(spark.createDataFrame([t[:2] for t in tests], "doc_id long, text string"), languages, chances, model).collect()
    got = {r.doc_id: r for r in found}
    assert all(got[i].lang_pred == lang for i, _, lang in tests if lang) and all(0 <= r.score <= 1 for r in found)


def test_forward_sums_all_segmentations():
    lattice = language_id.Lattice(["a", "b", "ab", "ba"])
    chances = np.array([[0.3], [0.2], [0.1], [0.4], [0.01], [0.0]])
    order, lengths, edges = lattice.find(["aba", "b"])
    reach = language_id.forward(edges, chances.__getitem__, 2, 1)
    assert reach[lengths, np.arange(2), 0].tolist() == pytest.approx([0.3 * 0.2 * 0.3 + 0.1 * 0.3 + 0.3 * 0.4, 0.2])


def test_the_forward_sum_covers_every_piece_of_the_vocabulary():
    """Brute force over all segmentations, with the longest pieces and words made of them."""
    pieces = language_id.vocabulary(file("piece_bpe_32k.model"))
    longest = sorted(pieces, key=len)[-40:]
    assert len(longest[-1]) > 12
    rng = np.random.default_rng(8)
    lattice, chance = language_id.Lattice(pieces), {p: c for p, c in zip(pieces, rng.random(len(pieces)))}
    table = np.array([*chance.values(), 0.001, 0.0])[:, None]
    words = longest + [longest[i] + "xq" + longest[-1][:4] for i in range(5)] + ["a", "\u4e00b"]

    def total(word: str) -> float:
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[start] * chance.get(word[start:end], 0.001 if end - start == 1 else 0) for start in range(end)))
        return sums[-1]

    order, lengths, edges = lattice.find(words)
    reach = language_id.forward(edges, table.__getitem__, len(words), 1)
    assert reach[lengths, np.arange(len(words)), 0].tolist() == pytest.approx([total(words[i]) for i in order])


def test_severity_rises_with_telling_words(spark):
    rng = random.Random(5)
    plain = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(900):
        grade = i % 3
        rows.append((i, " ".join(rng.sample(plain, 15) + ["bad"] * (grade > 0) + ["worse"] * (grade > 1)), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    weights, cuts = toxicity.learn(docs.drop("grade"), docs.select("doc_id", "grade"))
    assert len(cuts) == 2 and cuts[0] <= cuts[1]
    new = [(0, "w1 w2 w3"), (1, "w1 bad w3"), (2, "w4 bad worse")] + [(3 + i, t) for i, t in enumerate(ODD)]
    got = {r.doc_id: r for r in toxicity.rate(spark.createDataFrame(new, "doc_id long, text string"), weights, cuts).collect()}
    assert got[0].severity < 0.5 < got[1].severity < 1.5 < got[2].severity
    assert [got[i].toxic for i in range(8)] == [False, True, True] + [False] * 5


def test_edited_counts_equal_counts_of_the_edited_text(spark):
    counter = token_counts.PreTokenCounter(file("byte_bpe_50k.tiktoken"))
    rng = random.Random(6)
    parts = ["the", "'re", "'s", " ", "  ", "\n", "12", "!", "é", "\t", " word", "'"]
    rows = []
    for i in range(200):
        text = "".join(rng.choices(parts, k=rng.randint(0, 400)))
        edits = [(a := rng.randint(-2, 500), a + rng.randint(0, 9), rng.choice([None, "", "x y", "'"])) for _ in range(rng.randint(0, 4))]
        rows.append((i, text, edits))
    rows += [(900 + i, t, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,end:long,replacement:string>>")
    for r in token_counts.count_edited(docs, file("byte_bpe_50k.tiktoken")).collect():
        assert r.n_tokens == len(counter.encoding.encode_ordinary(r.edited_text))
        assert r.n_edits or r.n_tokens == r.n_tokens_before


def test_pieces_fill_sequences_and_keep_all_tokens(spark):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    texts = [" ".join(rng.choices(["Hello", "world!", "naïve", "don't", "x\ty"], k=rng.randint(0, 300))) for _ in range(60)] + ODD + [ODD[1]]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file("word_bpe_49k.json"), 256).collect()
    tokenizer = Tokenizer.from_file(file("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.length for r in own] == [min(256, len(ids) - k) for k in range(0, len(ids), 256)]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own]
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(bins) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_archive_round_trip(spark, scratch_dir):
    trap = "a\r\n\r\nWARC/1.0\r\nWARC-Type: revisit\r\nContent-Length: 9\r\n\r\n"
    html = ["<p>x</p>", None, "", "<p>x</p>", trap, "é" * 50_000, "<p>x</p>", "end\r\n\r\n"]
    urls = ["http://b.example.org/1", None, "x", "http://a.example.org/?q=1#f", "http://b.example.org/1", "http://c.example.com", "HTTP://A.example.org:80/", "http://a\r\n/"]
    at = dt.datetime(2025, 1, 1)
    pages = spark.createDataFrame([(i, u, h, at) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, captured_at timestamp")
    warc.write_archive(pages.repartition(3), f"{scratch_dir}/records")
    records = warc.read_archive(spark, f"{scratch_dir}/records")
    warc.write_runs(records, f"{scratch_dir}/runs")
    rows = warc.merged_captures(spark, f"{scratch_dir}/runs").collect()
    payloads = {r.page_id: r.payload for r in records.collect()}
    assert len(rows) == len(html)
    for r in rows:
        own = (html[r.page_id] or "").encode()
        holder = max(i for i, h in enumerate(html) if (h or "") == (html[r.page_id] or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(own), b32encode(hashlib.sha1(own).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if holder == r.page_id else ("revisit", holder))
        assert payloads[r.page_id] == (own.decode() if holder == r.page_id else None)
    order = [(r.url_key, r.captured_at, r.page_id) for r in sorted(rows, key=lambda r: (r.range, r.place))]
    assert order == sorted(order)


def test_archives_take_less_room_than_their_pages(spark, scratch_dir):
    html = [f"<p>{i}</p>" + "<li>An item of a long list</li>" * 2000 for i in range(20)]
    pages = spark.createDataFrame([(i, None, h, None) for i, h in enumerate(html)], "page_id long, url string, html string, captured_at timestamp")
    warc.write_archive(pages, f"{scratch_dir}/records")
    size = sum(os.path.getsize(f"{scratch_dir}/records/{f}") for f in os.listdir(f"{scratch_dir}/records"))
    assert size < sum(map(len, html)) / 10
    assert {r.page_id: r.payload for r in warc.read_archive(spark, f"{scratch_dir}/records").collect()} == dict(enumerate(html))


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(9)
    for count in range(9):
        runs = [sorted((rng.randint(0, 9), i) for _ in range(rng.randint(0, 6))) for i in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert quality.score_quality(none, none.select("doc_id")).isEmpty()
    assert packing.pack(none, file("word_bpe_49k.json")).isEmpty()
    languages, chances = language_id.learn(spark.createDataFrame([], "text string, lang string"), file("piece_bpe_32k.model"))
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert language_id.identify(one, languages, chances, file("piece_bpe_32k.model")).first().lang_pred == "und"
    weights, cuts = toxicity.learn(none, spark.createDataFrame([], "doc_id long, grade int"))
    assert toxicity.rate(one, weights, cuts).first().severity == 0


def test_tokens_are_those_of_a_plain_call(spark):
    """Also where a text spells out special tokens."""
    from tokenizers import Tokenizer

    texts = ["plain words, twice twice", "a<|endoftext|>b <|startoftext|>", "<|endoftext|>\n<|endof text|>", "tab\tand\u00a0more"]
    plain = Tokenizer.from_file(file("word_bpe_49k.json"))
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file("word_bpe_49k.json")).collect()
    crc = lambda text: zlib.crc32(np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes())
    assert {r.doc_id: r.ids_crc32 for r in rows} == {i: crc(t) for i, t in enumerate(texts)}
