"""Line dedup over a whole corpus, for lines that are equal or one word apart.

A line with words stays if no earlier line of the corpus is within the edit bound: equal words, or one word inserted,
deleted or changed if the longer of the two lines has at least MIN_WORDS words. Earlier means a smaller doc_id, or a smaller
line number in the same document. All lines are judged on the input, not on what is left of it.

Near lines are found by their deletion neighbourhood. A line sends the hash of itself and of every variant with one word left
out; lines with a common variant meet there, and only the earliest is remembered per variant, so a variant shared by any
number of lines makes no pairs among them. Each match is then verified by edit distance.

Hashes are counted before anything else is sent along with them, and only what can match goes on: lines that share their first or
second half with another line, then variants that occur more than once. Tasks tell these by a bitmap of BITS bits at any corpus
size, so neither texts nor variants are shuffled for it. A bit can stand for several hashes; what it lets through in error finds
no match later.

Lines without words stay where another line stays. A text that loses every line becomes empty; null text stays null. A null
doc_id comes after all others. Repeated rows (equal doc_id and text) count as one document. Texts are read whole, however long. An
empty table gives an empty result. A column named lines_removed is replaced; all others stay, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest, xxh3_128_digest

from millwright.llm.text import mix, small, stored

MIN_WORDS = 10
# Odd factors, as arrays because numpy warns when a product of single numbers wraps around.
_FACTOR, _SIZED, _PLACED = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9]], np.uint64)
_INVERSE = np.array([pow(int(_FACTOR[0]), -1, 1 << 64)], np.uint64)
LAST = (1 << 63) - 1
BITS = 1 << 26


def _halves(words: list[str]) -> bytes:
    """Four 64-bit keys of which two lines one edit apart have at least one in common.

    With n words in the shorter line, an edit leaves the first n // 2 words or the last n - n // 2 words alone. A line can be
    the shorter (or equally long) one, or have one word more.
    """
    keys = b""
    for size in (len(words), len(words) - 1):
        half = size // 2
        keys += xxh3_64_digest(" ".join(words[:half]), 2 * size) + xxh3_64_digest(" ".join(words[len(words) - size + half:]), 2 * size + 1)
    return keys


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with words: its place, the hash (a, b) of its words, and the keys of its halves."""
    for batch in small(batches):
        rows, lines, hashes, halves, ends = [], [], [], [], [0]
        for row, text in enumerate(batch.column("text").to_pylist()):
            for number, line in enumerate((text or "").split("\n")):
                words = line.split()
                if words:
                    rows.append(row)
                    lines.append(number)
                    hashes.append(xxh3_128_digest(" ".join(words)))
                    near = len(words) >= MIN_WORDS - 1
                    if near:
                        halves.append(_halves(words))
                    ends.append(ends[-1] + 4 * near)
        at = pa.array(rows, pa.int64())
        a, b = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
        keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(halves), np.int64)))
        yield pa.record_batch([batch.column("rank").take(at), batch.column("mark").take(at), pa.array(lines, pa.int32()), pa.array(a), pa.array(b), keys],
                              ["rank", "mark", "line", "a", "b", "halves"])


def within_one_word(left: list[str], right: list[str]) -> bool:
    """Whether the edit distance in words is at most one."""
    if len(left) > len(right):
        left, right = right, left
    if len(right) - len(left) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(left, right)) if x != y), len(left))
    return left[same + (len(left) == len(right)):] == right[same + 1:]


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """Bytes with a bit set for every `key`, at the place that its last bits tell."""
    place = F.col("key").bitwiseAND(BITS - 1) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((BITS // 32768, 4096), np.uint8)
    for row in rows:
        found[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def lines_with_keys(keyed: DataFrame, shared: DataFrame) -> DataFrame:
    """rank, mark, line and words of the earliest of equal lines, if a half of it is among the `shared` keys."""
    bitmap = keyed.sparkSession.sparkContext.broadcast(key_bitmap(shared))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found, halves = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for number, line in enumerate((text or "").split("\n")):
                    words = line.split()
                    if len(words) >= MIN_WORDS - 1:
                        found.append((row, number, " ".join(words)))
                        halves.append(_halves(words))
            hits = np.flatnonzero(_may_hold(bitmap.value, np.frombuffer(b"".join(halves), np.int64)).reshape(-1, 4).any(axis=1)).tolist()
            rows, lines, words = zip(*(found[i] for i in hits)) if hits else ((), (), ())
            a, b = np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.int64).reshape(-1, 2).T
            at = pa.array(rows, pa.int64())
            yield pa.record_batch([batch.column("rank").take(at), batch.column("mark").take(at), pa.array(lines, pa.int32()), pa.array(words, pa.string()), pa.array(a), pa.array(b)],
                                  ["rank", "mark", "line", "words", "a", "b"])

    lines = keyed.mapInArrow(chosen, "rank long, mark long, line int, words string, a long, b long")
    result = stored(lines.groupBy("a", "b").agg(F.min(F.struct("rank", "mark", "line", "words")).alias("first")).select("first.*"))
    bitmap.destroy()
    return result


def _keys(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a line meets near ones: as the shorter of two (0), the longer (1), or one of two with as many words (2).

    A line is hashed as a polynomial of its words' hashes, so leaving out a word only joins what stands before and after it.
    """
    n = len(words)
    terms = np.array([xxh3_64_intdigest(w) for w in words], np.uint64) * np.cumprod(np.full(n, _FACTOR))
    upto = np.zeros(n + 1, np.uint64)
    np.cumsum(terms, out=upto[1:])
    whole = upto[-1:] + _SIZED * np.uint64(n)
    if n < MIN_WORDS:
        return mix(whole), np.zeros(1, np.int32)
    without = upto[:-1] + _INVERSE * (upto[-1] - upto[1:]) + _SIZED * np.uint64(n - 1)
    shorter = np.unique(without)  # leaving out either of two equal neighbours gives the same words
    return (mix(np.concatenate([whole, shorter, without + _PLACED * np.arange(1, n + 1, dtype=np.uint64)])),
            np.repeat(np.arange(3, dtype=np.int32), [1, len(shorter), n]))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        found = [_keys(words.split(" ")) for words in batch.column("words").to_pylist()]
        if found:
            at = pa.array(np.repeat(np.arange(len(found)), [len(keys) for keys, _ in found]))
            keys, sides = (np.concatenate(x) for x in zip(*found))
            yield pa.record_batch([*(batch.column(n).take(at) for n in ("rank", "mark", "line")), pa.array(keys.view(np.int64)), pa.array(sides)],
                                  ["rank", "mark", "line", "key", "side"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        near = [within_one_word(x.split(" "), y.split(" ")) for x, y in zip(batch.column("words").to_pylist(), batch.column("other").to_pylist())]
        yield batch.select(["rank", "mark", "line"]).filter(pa.array(near, pa.bool_()))


def _place() -> Column:
    return F.struct("rank", "mark", "line")


def _shared_keys(table: DataFrame) -> DataFrame:
    """Keys that occur more than once. They are counted on their own, without other columns."""
    return stored(table.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))


def near_lines(keyed: DataFrame, distinct: DataFrame) -> DataFrame:
    """rank, mark and line of the distinct lines that have an earlier line one word apart."""
    lines = lines_with_keys(keyed, _shared_keys(distinct.select(F.explode("halves").alias("key"))))
    every = lines.mapInArrow(_variants, "rank long, mark long, line int, key long, side int")
    shared = _shared_keys(every)
    bitmap = keyed.sparkSession.sparkContext.broadcast(key_bitmap(shared))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _variants(batches):
            yield batch.filter(pa.array(_may_hold(bitmap.value, batch.column("key").to_numpy())))

    variants = stored(lines.mapInArrow(repeated, "rank long, mark long, line int, key long, side int").join(shared, "key"))
    bitmap.destroy()
    earliest = lambda *sides: F.min(F.when(F.col("side").isin(*sides), _place()))
    firsts = variants.groupBy("key").agg(earliest(0, 2).alias("near"), earliest(1).alias("longer"))
    met = (variants.join(firsts, "key").withColumn("found", F.when(F.col("side") == 0, F.col("longer")).otherwise(F.col("near")))
           .where(F.col("found").isNotNull() & (F.col("found") < _place())).select("rank", "mark", "line", "found").distinct())
    others = lines.select(_place().alias("found"), F.col("words").alias("other"))
    return (met.join(lines, ["rank", "mark", "line"]).join(others, "found").select("rank", "mark", "line", "words", "other")
            .mapInArrow(_verified, "rank long, mark long, line int").distinct())


def dedup_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of `docs` with repeated lines taken out of text, and the number of them as `lines_removed`."""
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"), F.xxhash64("text").alias("mark"), "text")
    distinct = stored(keyed.mapInArrow(_index, "rank long, mark long, line int, a long, b long, halves array<long>")
                      .groupBy("a", "b", "halves").agg(F.min(_place()).alias("place")).select("place.*", "halves"))
    firsts = distinct.select("rank", "mark", "line", F.lit(False).alias("near"))
    near = near_lines(keyed, distinct).withColumn("near", F.lit(True))
    lines_where = lambda flag: F.collect_set(F.when(F.col("near") == flag, F.col("line")))
    kept = firsts.unionByName(near).groupBy("rank", "mark").agg(F.array_except(lines_where(False), lines_where(True)).alias("kept"))

    @F.arrow_udf("struct<text:string,removed:int>")
    def cut(texts: pa.Array, kept: pa.Array) -> pa.Array:
        out = []
        for text, lines in zip(texts.to_pylist(), kept.to_pylist()):
            if text is None:
                out.append({"text": None, "removed": 0})
                continue
            split, stay = text.split("\n"), set(lines or ())
            left = [x for i, x in enumerate(split) if i in stay or not x.split()] if stay else []
            out.append({"text": "\n".join(left), "removed": sum(1 for i, x in enumerate(split) if i not in stay and x.split())})
        return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.int32())]))

    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}  # columns of docs may have any name
    joined = (docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()], F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"),
                          F.xxhash64("text").alias("mark")).join(kept, ["rank", "mark"], "left")
              .withColumn("new", cut(F.col(names["text"]), F.col("kept"))))
    return joined.select(*[(F.col("new.text") if c == "text" else F.col(n)).alias(c) for c, n in names.items() if c != "lines_removed"], F.col("new.removed").alias("lines_removed"))
