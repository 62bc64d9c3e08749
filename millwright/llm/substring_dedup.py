"""Substring dedup: remove word passages that also start in an earlier document.

A window is WINDOW consecutive words of one document. A word goes if a window covering it has the same words as a window
of a document with a smaller id; all windows are judged on the input. Two passes find them:

1. Every window holds GRAM-word runs; the one with the smallest hash stands for the window, so equal windows share it
   and neighbours mostly do too. Hashes of these runs are counted, and a Bloom filter keeps those that occur twice or more.
2. Only windows whose run is in the filter are grouped, by a 64-bit hash of all their words.

The filter grows with the number of repeated runs, up to CELLS bits. A corpus with more of them sends more windows to the
second pass; results stay the same.

Texts shorter than a window, null texts included, lose nothing. A null doc_id comes after all others. Rows that share a
doc_id never remove each other's words. Texts are read whole, however long. An empty table gives an empty result. Columns other
than doc_id and text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.repeats import Repeated, packed, repeated_keys, unpacked
from millwright.llm.text import lists, small, window_hashes, window_starts, word_hashes

WINDOW = 13
GRAM = 7
CELLS = 1 << 28
LAST = (1 << 63) - 1


def _runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each window start, the smallest hash among the window's GRAM-word runs."""
    grams = window_hashes(values, GRAM, seed=1)
    least = grams[:len(values) - WINDOW + 1].copy()
    for i in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[i:i + len(least)], out=least)
    return least[starts]


def _counted(batch: pa.RecordBatch) -> np.ndarray:
    """The runs that stand for the windows of a batch; neighbouring windows share one occurrence of a run."""
    offsets, values = lists(batch.column("h"))
    rows, starts = window_starts(offsets, WINDOW)
    if not len(starts):
        return np.zeros(0, np.uint64)
    runs = _runs(values, starts)
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    return runs[new]


def _first_places(keys: np.ndarray, ranks: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the smallest rank of each and whether it has several."""
    order = np.argsort(keys, kind="stable")
    keys, ranks, several = keys[order], ranks[order], several[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    low, high = np.minimum.reduceat(ranks, starts), np.maximum.reduceat(ranks, starts)
    return keys[starts], low, np.maximum.reduceat(several, starts) | (low < high)


def repeated_windows(docs: DataFrame, cells: int = CELLS) -> DataFrame:
    """rank, mark and starts: the first word of every window that also starts in an earlier document, by document.

    `rank` is the doc_id (nulls last); `mark` tells texts under one doc_id apart. Windows travel packed, as one row per
    batch of documents and part of the hash range. So a window that most documents share adds one entry per batch
    when the first document is sought, and no task ever holds all of its places.
    """
    hashed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"), F.xxhash64("text").alias("mark"),
                         word_hashes(F.col("text")).alias("h"))
    parts = max(32, hashed.rdd.getNumPartitions())  # grows with the input, as scans read splits of a set size
    filters = hashed.sparkSession.sparkContext.broadcast(repeated_keys(hashed.select("h"), _counted, parts, cells))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Per batch and part: the batch, the part, and the hash, row and start of its windows."""
        found = Repeated(filters.value)
        for batch in small(batches):
            offsets, values = lists(batch.column("h"))
            rows, starts = window_starts(offsets, WINDOW)
            if not len(starts):
                continue
            keep = found.contains(_runs(values, starts))
            rows, starts = rows[keep], starts[keep]
            keys = window_hashes(values, WINDOW, seed=2)[starts]
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            part = part[order]
            ends = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
            for i, j in pairwise(ends):
                own = order[i:j]
                yield batch, int(part[i]), keys[own], rows[own], (starts[own] - offsets[rows[own]])

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, number, keys, rows, _ in picked(batches):
            found = _first_places(keys, batch.column("rank").to_numpy()[rows], np.zeros(len(keys), bool))
            yield pa.record_batch([pa.array([number]), *(pa.array([packed(x)], pa.binary()) for x in found)], ["part", "keys", "low", "several"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)]
        for batch in batches:
            new = [np.concatenate([unpacked(x, kind) for x in batch.column(n).to_pylist()])
                   for n, kind in (("keys", np.uint64), ("low", np.int64), ("several", bool))]
            held = _first_places(*(np.concatenate(x) for x in zip(held, new)))
        several = held[2]
        yield pa.record_batch([pa.array([key[0].as_py()]), *(pa.array([packed(x[several])], pa.binary()) for x in held[:2])],
                              ["part", "keys", "low"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, number, keys, rows, starts in picked(batches):
            used, at = np.unique(rows, return_inverse=True)
            names = [batch.column(n).to_numpy()[used] for n in ("rank", "mark")]
            cells = [keys, *names, at.astype(np.uint32), starts.astype(np.uint32)]
            yield pa.record_batch([pa.array([number]), *(pa.array([packed(x)], pa.binary()) for x in cells)], ["part", "keys", "low", "mark", "row", "start"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by part, the part's first documents ahead of its windows."""
        known = low = np.zeros(0, np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                keys = unpacked(row["keys"], np.uint64)
                if row["mark"] is None:
                    known, low = keys, unpacked(row["low"], np.int64)
                    continue
                if not len(known):
                    continue
                ranks, marks = unpacked(row["low"], np.int64), unpacked(row["mark"], np.int64)
                doc, start = unpacked(row["row"], np.uint32), unpacked(row["start"], np.uint32)
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                hit = (known[at] == keys) & (low[at] < ranks[doc])
                doc, start = doc[hit], start[hit]  # still in the order of the documents
                own, first = np.unique(doc, return_index=True)
                lists_ = pa.ListArray.from_arrays(np.r_[first, len(doc)].astype(np.int32), start.astype(np.int32))
                yield pa.record_batch([pa.array(ranks[own]), pa.array(marks[own]), lists_], ["rank", "mark", "starts"])

    columns = "part long, keys binary, low binary"
    first = hashed.mapInArrow(firsts, columns + ", several binary").groupBy("part").applyInArrow(merge, columns)
    none = F.lit(None).cast("binary")
    ahead = first.select("*", none.alias("mark"), none.alias("row"), none.alias("start"))
    windows = hashed.mapInArrow(places, columns + ", mark binary, row binary, start binary")
    together = ahead.unionByName(windows).repartition(parts, "part").sortWithinPartitions("part", F.col("mark").isNotNull())
    return (together.mapInArrow(match, "rank long, mark long, starts array<int>")
            .groupBy("rank", "mark").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")))  # at most one entry per word of a text


def remove_repeats(docs: DataFrame, cells: int = CELLS) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (kept words joined by one space) for every row."""
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"), F.xxhash64("text").alias("mark"))
    joined = keyed.join(repeated_windows(docs, cells), ["rank", "mark"], "left").select("doc_id", "text", "starts")
    word = re.compile(r"[^ \t-\r]+")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                found = word.findall(text or "")
                if starts.is_valid:
                    change = np.zeros(len(found) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + WINDOW, -1)
                    left = [w for w, covered in zip(found, np.cumsum(change).tolist()) if not covered]
                else:
                    left = found
                counts.append(len(found))
                removed.append(len(found) - len(left))
                kept.append(" ".join(left))
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                  ["doc_id", "n_words", "n_removed", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string")
