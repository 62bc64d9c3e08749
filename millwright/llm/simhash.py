"""Near-duplicate documents by SimHash fingerprints, compared at the anchor points of a covering code.

A fingerprint has 64 bits. Bit i is set if it is set in more than half of the hashes of a document's 4-word shingles; repeated
shingles count each time. Documents are linked if their fingerprints differ in DISTANCE bits or fewer, and a component is
all that links connect.

1. A fingerprint is cut into three segments of 21, 21 and 22 bits. Two fingerprints that differ in 4 bits or fewer differ in
   at most one bit of some segment.
2. Anchors of a segment are the 4096 words of the binary Golay code. The code covers: every 23-bit word is within RADIUS = 3
   bits of exactly one anchor, its home. So if x and y differ in one bit of a segment, y is within RADIUS + 1 bits of the home
   of x. Every fingerprint goes to all anchors that close, about five a segment, and is compared there with those at home.
3. The anchors' sizes are counted first: 3 x 4096 numbers at any corpus size. An anchor with many fingerprints is cut into
   blocks, and each pair of blocks is a cell of its own, so that no task holds a whole anchor.
4. A cell returns how its fingerprints hang together, not its pairs: at most one link for each of them.

Equal fingerprints are one from step 1 on, so exact copies cost nothing more. The work at the anchors grows with the square of
the number of distinct fingerprints, divided by about 1500.

Nulls and texts without words have the fingerprint zero and are linked like others. A text of one to three words has one
shingle of all its words. Only the letters A to Z are lower-cased. Texts are read whole; long ones in parts, to bound memory.
Rows without a doc_id are linked too, but cannot name a component: it is null if it has no doc_id at all. Repeated rows
come out as often as they went in. An empty table gives an empty result. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.near_dedup import connect
from millwright.llm.text import small

SHINGLE = 4
SEED = 42
DISTANCE = 4
RADIUS = 3
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # lowest bit and length
GOLAY = 0b101011100011  # generator polynomial of the binary Golay code of length 23
BLOCK = 8192
PART = 1 << 16
HOT = 1000


def fingerprint(text: bytes) -> int:
    """SimHash of a text in UTF-8."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(SHINGLE, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), PART):
        spans = zip(starts[at:at + PART].tolist(), ends[at:at + PART].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[i:j], SEED) for i, j in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def anchor_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home of every 23-bit word, and the anchors within RADIUS + 1 bits of it as offsets and flat values.

    A word is told from its anchors by its remainder, so the tables of 2048 remainders serve all words.
    """
    patterns = np.arange(1 << 23, dtype=np.uint32)
    patterns = patterns[np.bitwise_count(patterns) <= RADIUS + 1]
    rest = remainders(patterns)
    order = np.lexsort([np.bitwise_count(patterns), rest])
    offsets = np.searchsorted(rest[order], np.arange(2049))
    patterns = patterns[order]
    return patterns[offsets[:-1]], offsets, patterns


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words after division by the generator polynomial; anchors have 0."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> np.uint32(bit) & np.uint32(1), np.uint32(GOLAY << (bit - 11)), np.uint32(0)).astype(np.uint32)
    return rest


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        found = [fingerprint(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "bits"])


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each anchor that a fingerprint goes to; anchors of different segments have different numbers."""
    home, offsets, near = anchor_tables()
    for batch in small(batches, 10_000):
        bits = batch.column("bits").to_numpy().view(np.uint64)
        for number, (low, length) in enumerate(SEGMENTS):
            segment = (bits >> np.uint64(low) & np.uint64((1 << length) - 1)).astype(np.uint32)
            rest = remainders(segment)
            sizes = offsets[rest + 1] - offsets[rest]
            row = np.repeat(np.arange(len(bits)), sizes)
            at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[rest[row]]
            anchor = (segment[row] ^ near[at]).astype(np.int64) + (number << 23)
            yield pa.record_batch([pa.array(anchor), pa.array(bits[row].view(np.int64)), pa.array(near[at] == home[rest[row]])],
                                  ["anchor", "bits", "home"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints of each cell, and which of them are at home there, from rows sorted by cell."""
    held, last = [], None
    for batch in batches:
        names = np.stack([batch.column(n).to_numpy() for n in ("anchor", "i", "j")], axis=1)
        bits, home = batch.column("bits").to_numpy().view(np.uint64), batch.column("home").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(names)] if len(names) else []):
            if held and (names[start] != last).any():
                yield tuple(np.concatenate(x) for x in zip(*held))
                held = []
            last = names[start].copy()
            held.append((bits[start:end], home[start:end]))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def links(bits: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a cell which are connected by pairs of one at home and any other."""
    values, first = np.unique(bits, return_inverse=True)
    label = np.arange(len(values))
    for x in np.unique(first[home]):
        near = np.flatnonzero(np.bitwise_count(values ^ values[x]) <= DISTANCE)
        joined = np.unique(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    moved = np.flatnonzero(label != np.arange(len(values)))
    return values[moved], values[label[moved]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bits, home in _cells(batches):
        left, right = (x.view(np.int64) for x in links(bits, home))
        if len(left):
            yield pa.record_batch([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], ["u", "v"])


def fingerprint_links(distinct: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links u - v that connect all fingerprints within DISTANCE bits of each other. `distinct` needs bits, without repeats."""
    visits = distinct.select("bits").mapInArrow(_visits, "anchor long, bits long, home boolean")
    # One row for each anchor, whatever the number of documents.
    parts = visits.groupBy("anchor").agg(F.ceil(F.count_if("home") / block).alias("homes"), F.ceil(F.count_if(~F.col("home")) / block).alias("guests"))
    sized = visits.join(F.broadcast(parts.where("homes > 0")), "anchor")
    dealt = lambda count: F.pmod(F.xxhash64("bits"), F.greatest(F.col(count), F.lit(1)))
    # Blocks at home meet each other and all blocks of guests, whose numbers follow. Guests bring no pairs among themselves.
    own = F.when(F.col("home"), dealt("homes")).otherwise(F.col("homes") + dealt("guests"))
    partners = F.sequence(F.lit(0).cast("long"), F.col("homes") - 1 + F.when(F.col("home"), F.col("guests")).otherwise(0))
    cells = (sized.select("anchor", "bits", "home", own.alias("own"), "guests", F.explode(partners).alias("partner"))
             # A block at home is compared with itself in any cell that it is in.
             .where("own != partner or guests = 0").select("anchor", F.least("own", "partner").alias("i"), F.greatest("own", "partner").alias("j"), "bits", "home"))
    ready = cells.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")
    return ready.mapInArrow(_compare, "u long, v long").distinct()


def components(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """doc_id, fingerprint as 16 hexadecimal digits, and component_id, the smallest doc_id of its component, for every row."""
    found = docs.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long").checkpoint()
    groups = found.groupBy("bits").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).checkpoint()
    joined = connect(fingerprint_links(groups, block)).select(F.col("doc_id").alias("bits"), F.col("class_id").alias("class"))
    classed = groups.join(joined, "bits", "left").withColumn("class", F.coalesce("class", "bits"))
    lowest = classed.groupBy("class").agg(F.min("low").alias("component_id"))
    named = classed.join(lowest, "class").select("bits", "n", "component_id").checkpoint()
    # At most HOT fingerprints have more than one in HOT of all documents; their rows stay where they are.
    total = named.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(named.where(F.col("n") * HOT > total).select("bits", "component_id"))
    often = found.join(hot, "bits")
    seldom = found.join(hot, "bits", "left_anti").join(named.select("bits", "component_id"), "bits")
    return often.unionByName(seldom).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
