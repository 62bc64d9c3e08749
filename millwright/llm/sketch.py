"""Count-min sketch over the keys of a whole table, to tell which keys can occur once or twice.

Each partition counts its keys in ROWS rows of cells, and all are merged by cell range. Counts are never too low: a key that
occurs often enough is always found. The sketch has a fixed size; one that fills up finds more keys than it should.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.llm.text import mix, small

ROWS = 4
RANGES = 64


def _cells(keys: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The cell of each key in every row of the sketch; the rows lie one behind the other."""
    first = mix(keys)
    step = mix(first) | np.uint64(1)
    for row in range(ROWS):
        yield ((first + np.uint64(row) * step) % np.uint64(cells)).astype(np.int64) + row * cells


def found_cells(table: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], cells: int, times: int = 2) -> list[bytes]:
    """One bit per cell: whether it was counted at least `times` (1 or 2) times. `keys_of` gives the keys of a batch.

    The bits come compressed, ready to broadcast; `opened` makes them usable.
    """
    width = ROWS * cells // RANGES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(ROWS * cells, np.uint8)
        for batch in small(batches):
            keys, n = np.unique(keys_of(batch), return_counts=True)
            for at in _cells(keys, cells):
                sketch[at] = np.minimum(sketch[at] + 1, 2)
                sketch[at[n > 1]] = 2
        for part in range(RANGES):
            piece = sketch[part * width:(part + 1) * width]
            if piece.any():
                bits = zlib.compress(np.packbits([piece >= 1, piece >= 2]).tobytes(), 1)
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], ["part", "bits"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(width // 8, np.uint8), np.zeros(width // 8, np.uint8)
        for batch in batches:
            for bits in batch.column("bits"):
                first, second = np.frombuffer(zlib.decompress(bits.as_py()), np.uint8).reshape(2, -1)
                twice |= second | (once & first)
                once |= first
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([zlib.compress((once if times == 1 else twice).tobytes(), 1)], pa.binary())], ["part", "bits"])

    merged = table.mapInArrow(count, "part int, bits binary").groupBy("part").applyInArrow(merge, "part int, bits binary")
    found = [zlib.compress(bytes(width // 8))] * RANGES
    for part, bits in merged.toLocalIterator():  # RANGES rows, ROWS * cells bits in all before compression
        found[part] = bytes(bits)
    return found


def opened(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, found)), np.uint8)


def contains(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether all cells of each key are set. `found` is an opened sketch."""
    kept = np.ones(len(keys), bool)
    for at in _cells(keys, len(found) * 8 // ROWS):
        kept &= ((found[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool)
    return kept
