"""Benchmark decontamination: find documents that contain a test item with at most a few edits.

An item may differ from a passage by `budget` character edits (EDITS_PERCENT of its length). Cut into budget + 1 pieces,
at least one piece of the item then stands unchanged in the passage. All pieces are searched for at once; around each hit
Myers' bit-parallel algorithm finds the smallest edit distance between the item and any part of the text there.

An item of fewer than MIN_CHARS characters is too short for edits, as ordinary prose would then match by chance: it has to stand
in the text unchanged, between word borders.

Case and white space do not count. Null and blank texts contain nothing; null and blank items match nothing. Texts are read whole,
however long. Items are read in blocks of BLOCK_ITEMS, so any number of them can be searched for. Repeated rows get equal results.
An empty table gives an empty result, and without items nothing is found. Columns of `docs` named item_ids or distances are
replaced; all others stay, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITS_PERCENT = 5
MIN_CHARS = 50
BLOCK_ITEMS = 20_000


def pieces_of(item: str, budget: int) -> list[tuple[int, str]]:
    """`budget` + 1 pieces of nearly equal length, each with its place in the item."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def edits_allowed(item: str) -> int:
    return len(item) * EDITS_PERCENT // 100 if len(item) >= MIN_CHARS else 0


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] neither begins nor ends within a word."""
    joined = lambda i: 0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()
    return not joined(start) and not joined(end)


def best_distance(item: str, text: str) -> int:
    """Smallest edit distance between the item and any substring of the text, one column of bits per character."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance = full, 0, size
    best = size
    for c in text:
        equal = where.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
            best = min(best, distance)
        rise = (rise << 1) & full
        fall = (fall << 1) & full
        up = fall | (full & ~(diagonal | rise))
        down = rise & diagonal
    return best


def _matcher(items: list[tuple[int, str]]):
    """A function from a text to its (item id, distance) matches."""
    import ahocorasick

    found = ahocorasick.Automaton()
    places: dict[str, list[tuple[int, int]]] = {}
    for number, (_, item) in enumerate(items):
        for at, piece in pieces_of(item, edits_allowed(item)):
            places.setdefault(piece, []).append((number, at))
    for piece, where in places.items():
        found.add_word(piece, (len(piece), where))
    found.make_automaton()

    def match(text: str) -> list[tuple[int, int]]:
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, where) in found.iter(text):
            for number, at in where:
                item_id, item = items[number]
                begin = end + 1 - length - at
                budget = edits_allowed(item)
                if best.get(number) == 0 or (number, begin) in tried:
                    continue
                tried.add((number, begin))
                if len(item) < MIN_CHARS:
                    if stands_alone(text, begin, end + 1):
                        best[number] = 0
                    continue
                if text.startswith(item, max(begin, 0)):
                    best[number] = 0
                    continue
                distance = best_distance(item, text[max(begin - budget, 0):begin + len(item) + budget])
                if distance <= budget:
                    best[number] = min(distance, best.get(number, distance))
        return sorted((items[n][0], d) for n, d in best.items())

    return match


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows and columns of `docs` with `item_ids` and `distances` of the test items in each text, empty if none.

    `benchmark` needs item_id and text. Items sharing an id are searched for separately.
    """
    normal = lambda c: F.btrim(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"\s+", " "))
    items = benchmark.select("item_id", normal(F.col("text")).alias("item")).where("item != ''")
    kind = "array<struct<item_id:long,distance:int>>"
    names = docs.columns
    result = docs.toDF(*["text" if n == "text" else f"c{i}" for i, n in enumerate(names)]).withColumn("leaks", F.array().cast(kind))
    block: list[tuple[int, str]] = []

    def search(found: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        @F.arrow_udf(kind)
        def matches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            match = _matcher(shared.value)
            out = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
            for batch in texts:
                yield pa.array([[{"item_id": i, "distance": d} for i, d in match(t)] for t in batch.to_pylist()], out)

        return found.withColumn("leaks", F.concat("leaks", matches(normal(F.col("text")))))

    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == BLOCK_ITEMS:
            result, block = search(result, block), []
    if block:
        result = search(result, block)
    kept = [F.col(c).alias(n) for c, n in zip(result.columns, names) if n not in ("item_ids", "distances")]
    return result.select(*kept, F.col("leaks.item_id").alias("item_ids"), F.col("leaks.distance").alias("distances"))
