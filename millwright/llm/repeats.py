"""Which keys of a whole table occur twice or more, as a filter small enough to broadcast.

Keys are dealt by hash range and counted there, so the work and memory of a task do not grow with the table. Each range gives a
Bloom filter of its repeated keys. A key that occurs twice is always found; a few others are found as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.llm.text import mix, small

KEPT_BYTES = 5  # of each hashed key
PROBES = 3
BITS_PER_KEY = 10


def packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then their second bytes and so on: bytes that hardly change compress well when shuffled."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The values behind `packed`."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _short(keys: np.ndarray) -> np.ndarray:
    return mix(keys) >> np.uint64(64 - 8 * KEPT_BYTES)


def _bounds(parts: int) -> np.ndarray:
    """The first short key of every range but the first."""
    return np.array([(part << 8 * KEPT_BYTES) // parts for part in range(1, parts)], np.uint64)


def _places(short: np.ndarray, bits: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """The bits of each key in a filter of so many bits."""
    first = mix(short)
    step = mix(first) | np.uint64(1)
    for probe in range(PROBES):
        yield ((first + np.uint64(probe) * step) % bits).astype(np.int64)


def repeated_keys(table: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], parts: int, most_bits: int) -> list[bytes]:
    """The filter of each of `parts` ranges, of `most_bits` bits in all at most. `keys_of` gives the keys of a batch."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            short, n = np.unique(_short(keys_of(batch)), return_counts=True)
            short = np.repeat(short, np.minimum(n, 2))
            pieces = np.split(short, np.searchsorted(short, _bounds(parts)))
            used = [i for i, piece in enumerate(pieces) if len(piece)]
            yield pa.record_batch([pa.array(used, pa.int32()), pa.array([packed(pieces[i])[:KEPT_BYTES * len(pieces[i])] for i in used], pa.binary())], ["part", "keys"])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [unpacked(keys + bytes(len(keys) // KEPT_BYTES * (8 - KEPT_BYTES)), np.uint64) for batch in batches for keys in batch.column("keys").to_pylist()]
        short = np.sort(np.concatenate(held))
        twice = np.unique(short[1:][short[1:] == short[:-1]])
        size = max(1, min(len(twice) * BITS_PER_KEY, most_bits // parts) // 8)
        cells = np.zeros(8 * size, bool)
        for at in _places(twice, np.uint64(8 * size)):
            cells[at] = True
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(cells).tobytes()], pa.binary())], ["part", "bits"])

    found = [bytes(1)] * parts
    for part, bits in table.mapInArrow(deal, "part int, keys binary").groupBy("part").applyInArrow(count, "part int, bits binary").toLocalIterator():
        found[part] = bytes(bits)
    return found


class Repeated:
    """Filters of `repeated_keys`, ready to be asked."""

    def __init__(self, filters: list[bytes]):
        self.bits = np.frombuffer(b"".join(filters), np.uint8)
        self.sizes = np.array([8 * len(f) for f in filters], np.uint64)
        self.starts = np.cumsum(self.sizes).astype(np.int64) - self.sizes.astype(np.int64)
        self.bounds = _bounds(len(filters))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may occur twice or more."""
        # Neighbouring windows mostly have the same key.
        new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
        short = _short(keys[new])
        part = np.searchsorted(self.bounds, short, side="right")
        kept = np.ones(len(short), bool)
        for at in _places(short, self.sizes[part]):
            at += self.starts[part]
            kept &= ((self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool)
        return kept[np.cumsum(new) - 1]
