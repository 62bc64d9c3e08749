"""Shared ways of reading text columns: words, word hashes and hashed features.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
Null text has no words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words(text: Column) -> Column:
    """Array of the words of a text, in order."""
    # Splitting at a single plain character needs no regular expression per word.
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), "[\\t-\\r]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def word_hashes(text: Column) -> Column:
    """Array of 64-bit word hashes, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def let(value: Column, body) -> Column:
    """`body(value)` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(table: DataFrame) -> DataFrame:
    """The same rows, written to the session's shared folder and read from there.

    This cuts the lineage like a checkpoint. Spark also knows the size of what it reads, and broadcasts it in joins only if
    that is below spark.sql.autoBroadcastJoinThreshold.
    """
    folder = f"{table.sparkSession.sparkContext.getCheckpointDir()}/table-{uuid.uuid4()}"
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to bound what a task derives from one batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and flat 64-bit values of a list<long> column without copying its rows."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
    return offsets - offsets[0], values.view(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(values: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of `size` consecutive values; runs across row ends are the caller's to leave out."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factor = mix(np.array([seed], np.uint64) + _ODD)[0] | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= factor
        total += values[i:i + n]
    return mix(total)


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and flat position of every run of `size` values that lies within one row."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    return rows, first + np.arange(len(rows))


def letter_words(text: Column) -> Column:
    """Array of the lower-case runs of letters of a text, in order."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), "")
