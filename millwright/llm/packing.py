"""Best-two-fit packing: place tokenized documents into as few fixed-length sequences as possible.

Each document becomes its token ids followed by id 0. Only documents longer than a sequence are cut. A sequence is
filled greedily with the longest piece that fits; then its smallest document is replaced by two unpacked ones if they
fill the widened gap more tightly. Pieces are dealt at random into groups of about GROUP_PIECES, each packed on its
own, so a group stays small at any data size and costs at most about one part-filled sequence.

Null or blank text is an empty document: one piece holding only id 0. Repeated rows are packed once each. An empty table
gives no pieces. Texts are read whole, however long. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import small

SEQUENCE = 2048
GROUP_PIECES = 50_000
CACHED_WORDS = 1_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts, with the ids of each blank-separated chunk kept for its next use.

    The vocabulary's pre-tokens and special tokens never span white space, so the ids of a text are those of its chunks in a row.
    A text that spells out a special token gets that token's id, as in a plain call of the tokenizer.
    """

    def __init__(self, path: str, cached_words: int):
        from tokenizers import Tokenizer

        self.limit = cached_words

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}

    @staticmethod
    def chunks(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.known) > self.limit:
            # Frequent words are in these texts too, and stay.
            again = {"", *(chunk for text in texts for chunk in self.chunks(text))}
            self.known = {chunk: ids for chunk, ids in self.known.items() if chunk in again}
        for text in texts:
            chunks = self.chunks(text)
            missing = list(set(chunks).difference(self.known))
            if missing:
                for chunk, found in zip(missing, self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)):
                    self.known[chunk] = np.array(found.ids, "<u4").tobytes()
            yield b"".join(map(self.known.__getitem__, chunks))


@functools.lru_cache(maxsize=1)
def encoder(path: str, cached_words: int) -> WordEncoder:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, cached_words)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, cached_words: int = CACHED_WORDS) -> DataFrame:
    """The pieces of every document with their place, length and checksum."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, max(2000, cached_words // 100)):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer_file, cached_words).encode(batch.column(1).to_pylist())):
                ids += bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(cut, PIECES)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every length; all lengths are 1 to `capacity`.

    Equal lengths are interchangeable, so the search runs over the lengths still unpacked, held as bits of an integer.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    ends = np.cumsum(left).tolist()
    free = sum(1 << n for n, count in enumerate(left) if count)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def longest(limit: int) -> int:
        return (free & ((1 << (limit + 1)) - 1)).bit_length() - 1 if limit > 0 else -1

    def move(size: int, step: int) -> None:
        nonlocal free
        left[size] += step
        free = free | 1 << size if left[size] else free & ~(1 << size)

    number = 0
    while free:
        held, gap = [], capacity
        while (size := longest(gap)) > 0:
            move(size, -1)
            held.append(size)
            gap -= size
        if gap and free:
            smallest = held[-1]
            room, best = gap + smallest, (smallest, 0, 0)
            first = longest(room - 1)
            while first > 0 and 2 * first > best[0] and best[0] < room:
                second = longest(min(room - first, first))
                if second == first and left[first] < 2:
                    second = longest(first - 1)
                if second > 0 and first + second > best[0]:
                    best = (first + second, first, second)
                first = longest(first - 1)
            if best[1]:
                held.pop()
                move(smallest, 1)
                held += best[1:]
                move(best[1], -1)
                move(best[2], -1)
        at = 0
        for size in held:
            ends[size] -= 1
            row = order[ends[size]]
            bins[row], offsets[row] = number, at
            at += size
        number += 1
    return bins, offsets


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Every piece with the sequence and offset it is packed at; sequences have no gaps.

    Python workers keep the tokens of about `cached_words` words, at 200 bytes each, also for later jobs.
    """
    # The written pieces are a few numbers per document; texts are tokenized once.
    pieces = token_pieces(docs, tokenizer_file, length, cached_words).checkpoint()
    groups = pieces.where(F.col("length") < length).count() // GROUP_PIECES + 1

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
        bins, offsets = best_two_fit(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=bins * groups + key[0], offset=offsets)[
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    part = pieces.where(F.col("length") < length).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    packed = part.groupBy("part").applyInPandas(place, PIECES + ", sequence_id long, offset long")
    # A full piece is a sequence of its own; negative numbers keep these apart from the packed ones.
    full = pieces.where(F.col("length") == length).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)
