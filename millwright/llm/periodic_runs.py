"""Periodic runs: stretches of a document in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that no neighbouring word extends. It
counts if it has MIN_LENGTH words and MIN_REPEATS periods at least. Collapsing a document keeps the first q words of each run.

1. Periods are sorted into octaves. The first scale holds all octaves up to TILE / 8 words, each further scale one octave more,
   with tiles twice as long. A document is exploded into tiles of every scale that its length allows. Neighbouring tiles
   overlap by twice the longest period of their scale. Long documents have several tiles, which go to different tasks.
2. Tiles are solved on their own. In a run, the words from i on equal those from i + q on for at least as many words as the
   octave is long, so they do so at a boundary: a multiple of half that length. At every boundary and for every period of the
   octave, a hash tells whether the next words return. Where they do, the Z-functions at the boundary tell how far, both
   onwards and backwards. They are taken by halving steps over hashes of 1, 2, 4, 8... words.
3. What tiles find is shuffled by document and period. Fragments that overlap are one stretch, cut by tile borders.
4. Runs of equal extent are one run with several periods; the smallest counts.

Words are compared by 64-bit hashes. A word is a run of characters other than ASCII white space. Null and blank texts have no
words and no runs. A document of any length is read whole; a task holds about 200 bytes for each word of a tile. Repeated rows,
also without a doc_id, each get the runs of their own text. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from millwright.llm.text import let, lists, mix, small, word_hashes, words

MIN_LENGTH = 24
MIN_REPEATS = 3
TILE = 1 << 16
OCTAVE = 16  # periods 1 to 16 are the first octave
BATCH = 1 << 17

RUNS = "array<struct<start:long,period:long,length:long>>"


def tiles(size: Column, tile: int) -> Column:
    """Scale and first word of every tile of a document of `size` words."""
    # A scale is of use if its shortest period, a 16th of its tile, fits often enough.
    scales = F.ceil(F.log2(F.greatest(16.0 * size / MIN_REPEATS / tile, F.lit(1.0)))).cast("int")
    starts = lambda scale: F.sequence(F.lit(0).cast("long"), size - 1, (tile * F.pow(F.lit(2), scale)).cast("long"))
    return F.flatten(F.transform(F.sequence(F.lit(0), scales), lambda scale: F.transform(
        starts(scale), lambda start: F.struct(scale.alias("scale"), start.alias("start")))))


def hash_levels(flat: np.ndarray) -> list[np.ndarray]:
    """Hashes of all stretches of 1, 2, 4, 8... words."""
    levels = [flat]
    while 2 << len(levels) - 1 <= len(flat):
        step, last = 1 << len(levels) - 1, levels[-1]
        levels.append(mix(last[:-step] * np.uint64(0x9E3779B97F4A7C15) + last[step:]))
    return levels


def common(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words from `left` on equal those from `right` on, or before them; `right` is the larger position."""
    total = np.zeros(len(left), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        step, level = 1 << power, levels[power]
        i, j = (left - total - step, right - total - step) if backwards else (left + total, right + total)
        inside = (i >= 0) & (j < len(level))
        total += step * (inside & (level[np.where(inside, i, 0)] == level[np.where(inside, j, 0)]))
    return total


def stretches(levels: list[np.ndarray], longest: int, low: int, high: int) -> np.ndarray:
    """Rows (start, end, period): words from start to end - 1 equal those a period later, and no neighbours do.

    All stretches as long as their octave are found whose period is above `low`, `high` at most and fits into `longest` words.
    """
    found, octave = [np.zeros((0, 3), np.int64)], OCTAVE
    while octave <= high and octave // 2 * MIN_REPEATS <= longest:
        first = 1 if octave == OCTAVE else octave // 2 + 1
        half = octave // 2
        level = levels[half.bit_length() - 1] if half.bit_length() <= len(levels) else np.zeros(0, np.uint64)
        if octave > low and len(level):
            padded = np.concatenate([level, np.zeros(octave + half, np.uint64)])
            later = np.lib.stride_tricks.sliding_window_view(padded, octave - first + 1)
            boundary, period = np.nonzero(later[first:first + len(level):half] == level[::half, None])
            boundary, period = boundary * half, period + first
            start = boundary - common(levels, boundary, boundary + period, backwards=True)
            end = boundary + common(levels, boundary, boundary + period)
            long = end - start >= octave
            found.append(np.unique(np.stack([start, end, period], axis=1)[long], axis=0))
        octave *= 2
    return np.concatenate(found)


def _solve(batches: Iterator[pa.RecordBatch], tile: int) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        offsets, values = lists(part.column("h"))
        sizes, rows = np.diff(offsets), part.num_rows
        # A value of its own after every tile keeps stretches apart.
        flat = np.insert(values, offsets[1:], mix(np.arange(1, rows + 1, dtype=np.uint64)))
        firsts = offsets[:-1] + np.arange(rows)
        scale = part.column("scale")[0].as_py()
        high = tile // 8 << scale
        start, end, period = stretches(hash_levels(flat), int(sizes.max()), high // 2 if scale else 0, high).T
        row = np.searchsorted(firsts, start, "right") - 1
        # Where several periods fit the same words, the others are multiples of the smallest.
        order = np.lexsort([period, end + period, start])
        row, start, end, period = row[order], start[order], end[order], period[order]
        keep = np.ones(len(row), bool)
        keep[1:] = (start[1:] != start[:-1]) | ((end + period)[1:] != (end + period)[:-1])
        # Stretches that are too short count only where a tile border may have cut them.
        at_border = (((start == firsts[row]) & (part.column("start").to_numpy()[row] > 0))
                     | ((end + period == firsts[row] + sizes[row]) & ~part.column("last").to_numpy(zero_copy_only=False)[row]))
        keep &= at_border | (end - start + period >= np.maximum(MIN_LENGTH, MIN_REPEATS * period))
        row, start, end, period = row[keep], start[keep], end[keep], period[keep]
        shift = part.column("start").to_numpy()[row] - firsts[row]
        yield pa.record_batch([part.column("a").take(pa.array(row)), part.column("b").take(pa.array(row)), pa.array(period),
                               pa.array(start + shift), pa.array(end + shift)], ["a", "b", "period", "first", "stop"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of tiles of one scale, of BATCH words at most unless a single tile has more."""
    for batch in small(batches):
        sizes, scales = np.diff(batch.column("h").offsets.to_numpy()), batch.column("scale").to_numpy()
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and (held + size > BATCH or scales[row] != scales[start]):
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows:
            yield batch.slice(start)


def _marked(docs: DataFrame) -> DataFrame:
    """doc_id and text with a 128-bit hash of both, which names the row."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "doc_id").alias("b"))


def find_runs(marked: DataFrame, tile: int = TILE) -> DataFrame:
    """a, b and the runs, by start and period, of every document that has any. `marked` needs a, b and text."""
    hashed = lambda part: part.select("a", "b", word_hashes(F.col("text")).alias("h")).where(F.size("h") >= MIN_LENGTH)
    # Twice as many characters as words are the least a text can have, so the short ones have a single tile.
    short = hashed(marked.where(F.length("text") <= 2 * tile)).select(
        "a", "b", F.lit(0).alias("scale"), F.lit(0).cast("long").alias("start"), F.lit(True).alias("last"), "h")
    cut = (hashed(marked.where(F.length("text") > 2 * tile)).withColumn("tile", F.explode(tiles(F.size("h").cast("long"), tile)))
           .withColumn("size", ((tile + tile // 4) * F.pow(F.lit(2), F.col("tile.scale"))).cast("int")))
    long = cut.select("a", "b", "tile.scale", "tile.start", (F.col("tile.start") + F.col("size") >= F.size("h")).alias("last"),
                      F.slice("h", (F.col("tile.start") + 1).cast("int"), F.col("size")).alias("h")).repartition("a", "scale", "start")
    fragments = short.unionByName(long).mapInArrow(lambda batches: _solve(batches, tile), "a long, b long, period long, first long, stop long").distinct()
    before = Window.partitionBy("a", "b", "period").orderBy("first", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("first") <= F.col("reached"), 0).otherwise(1)).over(before)
    joined = (fragments.withColumn("reached", reached).withColumn("stretch", stretch)
              .groupBy("a", "b", "period", "stretch").agg(F.min("first").alias("start"), F.max("stop").alias("stop"))
              .withColumn("length", F.col("stop") - F.col("start") + F.col("period"))
              .where((F.col("length") >= MIN_LENGTH) & (F.col("length") >= MIN_REPEATS * F.col("period"))))
    runs = joined.groupBy("a", "b", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse(text: str, runs: list[dict]) -> str:
    """Words of a text, joined by spaces, without those that a run repeats."""
    found = text.encode().split()
    edge = np.zeros(len(found) + 1, np.int64)
    for run in runs:
        edge[run["start"] + run["period"]] += 1
        edge[run["start"] + run["length"]] -= 1
    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    return b" ".join([found[i] for i in kept.tolist()]).decode()


@F.arrow_udf(StringType())
def _collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    return pa.array([None if r.as_py() is None else collapse(t.as_py(), r.as_py()) for t, r in zip(texts, runs)], pa.string())


def collapse_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """doc_id, n_words, the runs (start, period, length) and collapsed_text of every document."""
    marked = _marked(docs)
    found = marked.join(find_runs(marked, tile), ["a", "b"], "left")
    shortened = found.select("doc_id", "text", "runs", _collapsed(F.when(F.col("runs").isNotNull(), F.col("text")), "runs").alias("cut"))
    plain = let(words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n"), F.array_join(w, " ").alias("line")))
    return (shortened.select("doc_id", plain.alias("plain"), F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "cut")
            .select("doc_id", F.col("plain.n").alias("n_words"), "runs", F.coalesce("cut", "plain.line").alias("collapsed_text")))
