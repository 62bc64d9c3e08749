"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document is a bag of SHINGLE-word shingles, each weighted by how often it occurs; a shorter text is one shingle. Two
documents are linked if the probability Jaccard similarity of their bags is SIMILARITY or more, and a class is a set of
documents joined by links.

1. Copies with equal words are grouped first; one document stands for each group from there on.
2. Every shingle sends arrivals of a Poisson process, at a rate equal to its weight, into random registers. A register
   keeps the shingle that came first, and a shingle stops once it comes too late for every register. Two registers agree
   with a probability equal to the similarity.
3. ROWS registers make a band. In a bucket of documents with an equal band, all are paired with HUBS members drawn at
   random per bucket, so pairs grow in line with the bucket. Members of a large group meet many hubs over all bands.
4. Each pair is checked exactly, and links are contracted to classes.
5. Copies can resemble their source but not each other, and then hubs miss most links. So buckets that still hold several
   classes are searched in full: all members of different classes are compared, in blocks that go to different tasks. This
   takes a few bands at a time, as classes joined in the first leave little to compare in the others.

Texts without words and rows without a doc_id are in no class with others. Rows that share a doc_id share their class. Texts are
read whole, however long. An empty table gives an empty result. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import lists, mix, small, window_hashes, window_starts, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 4
HUBS = 3
BLOCK = 256
SEARCHES = (0, 2, BANDS)


def shingles(offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every shingle; a text of 1 to SHINGLE - 1 words has one shingle of all its words."""
    rows, starts = window_starts(offsets, SHINGLE)
    hashes = window_hashes(values, SHINGLE)[starts] if len(starts) else np.zeros(0, np.uint64)
    sizes = np.diff(offsets)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(sizes == size)
        if len(short):
            rows = np.concatenate([rows, short])
            hashes = np.concatenate([hashes, window_hashes(values, size, seed=size)[offsets[short]]])
    return rows, hashes


def registers(rows: np.ndarray, hashes: np.ndarray, count: int, size: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash registers of `count` weighted bags: the hash that arrived first in each register."""
    _, at, weights = np.unique(mix(hashes + mix(rows.astype(np.uint64))), return_index=True, return_counts=True)
    rows, state = rows[at], hashes[at]
    names, times = state, np.zeros(len(rows))
    earliest = np.full(count * size, np.inf)
    winner = np.zeros(count * size, np.uint64)
    latest = np.full(count, np.inf)
    while len(rows):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        times = times - np.log(((state >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / weights
        live = times < latest[rows]
        rows, state, names, times, weights = (x[live] for x in (rows, state, names, times, weights))
        cell = rows * size + (mix(state ^ np.uint64(0x5DEECE66D)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, cell, times)
        first = earliest[cell] == times
        winner[cell[first]] = names[first]
        changed = np.unique(rows)
        latest[changed] = earliest.reshape(count, size)[changed].max(axis=1)
    return winner.reshape(count, size)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two bags given as arrays of hashes with repeats."""
    left, x = np.unique(a, return_counts=True)
    right, y = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    if x.max() == 1 and y.max() == 1:
        return len(i) / (len(left) + len(right) - len(i))
    # For a shared shingle s the term is 1 / sum over t of max(x_t / x_s, y_t / y_s); x_t / x_s is the larger
    # where x_t / y_t is at least x_s / y_s.
    p, q = x[i], y[j]
    order = np.argsort(p / q, kind="stable")
    ratio, p, q = (p / q)[order], p[order], q[order]
    start = np.searchsorted(ratio, ratio, "left")
    above = p.sum() - np.concatenate([[0], np.cumsum(p)])[start] + x.sum() - p.sum()
    below = np.concatenate([[0], np.cumsum(q)])[start] + y.sum() - q.sum()
    return float((1 / (above / p + below / q)).sum())


def highest_similarity(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """An upper bound of the similarity of every left to every right bag; exact where neither has repeats."""
    sides = []
    for bags in (left, right):
        parts = [np.unique(bag, return_counts=True) for bag in bags]
        names, counts = (np.concatenate(x) for x in zip(*parts))
        sides.append((np.repeat(np.arange(len(bags)), [len(x) for x, _ in parts]), names, counts, len(bags)))
    shared = np.intersect1d(sides[0][1], sides[1][1])
    ours, theirs = np.zeros((2, len(left), len(right)))  # weight of each bag that the other one has too
    for at in range(0, len(shared), 4096):
        part = shared[at:at + 4096]
        weights = []
        for rows, names, counts, size in sides:
            column = np.minimum(np.searchsorted(part, names), len(part) - 1)
            hit = part[column] == names
            table = np.zeros((size, len(part)), np.float32)
            table[rows[hit], column[hit]] = counts[hit]
            weights.append(table)
        a, b = weights
        ours += a @ (b > 0).astype(np.float32).T
        theirs += (a > 0).astype(np.float32) @ b.T
    a, b = (np.array([len(bag) for bag in bags]) for bags in (left, right))
    p, q = (np.bincount(rows, minlength=size) == total for (rows, _, _, size), total in zip(sides, (a, b)))
    return np.where(p[:, None] & q, ours / (a[:, None] + b - ours), np.minimum(ours / a[:, None], theirs / b) + 1e-9)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        offsets, values = lists(batch.column("h"))
        found = registers(*shingles(offsets, values), batch.num_rows)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, 1))
        for row in range(ROWS):
            keys = mix(keys * np.uint64(31) + found[:, row::ROWS])
        bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64))
        yield pa.record_batch([batch.column(n) for n in ("doc_id", "a", "b")] + [bands], ["doc_id", "a", "b", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        rows, hashes = shingles(*lists(batch.column("h")))
        order = np.argsort(rows, kind="stable")
        ends = np.searchsorted(rows[order], np.arange(batch.num_rows + 1))
        short = (hashes[order] >> np.uint64(32)).astype(np.uint32)
        yield pa.record_batch([batch.column("doc_id"), pa.array([short[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())], ["doc_id", "bag"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        bags = [[np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(n)] for n in ("left_bag", "right_bag")]
        yield batch.select(["u", "v"]).filter(pa.array([similarity(a, b) >= SIMILARITY for a, b in zip(*bags)], pa.bool_()))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell (key, i, j), from rows sorted by cell."""
    held, last = [], None
    for batch in batches:
        names = np.stack([batch.column(n).to_numpy() for n in ("key", "i", "j")], axis=1)
        cuts = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(names)] if len(names) else []):
            if held and (names[start] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            last = names[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of classes that links between blocks i and j of a bucket join, without those that follow from others."""
    for cell in _cells(batches):
        label, block = cell["class_id"].to_numpy().copy(), cell["block"].to_numpy()
        i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        if not len(left) or not len(right):
            continue
        bags = [np.frombuffer(x.as_buffer(), np.uint32) for x in cell["bag"]]
        open_pairs = (label[left][:, None] != label[right]) & ((i != j) | (left[:, None] < right))
        open_pairs &= highest_similarity([bags[x] for x in left], [bags[x] for x in right]) >= SIMILARITY
        joined = []
        for x, y in zip(*(side[at] for side, at in zip((left, right), np.nonzero(open_pairs)))):
            if label[x] != label[y] and similarity(bags[x], bags[y]) >= SIMILARITY:
                joined.append((label[x], label[y]))
                label[label == label[y]] = label[x]
        if joined:
            u, v = np.array(joined, np.int64).T
            yield pa.record_batch([pa.array(np.minimum(u, v)), pa.array(np.maximum(u, v))], ["u", "v"])


def open_cells(members: DataFrame, block: int) -> DataFrame:
    """Members of the buckets with several classes, once for each cell (key, i, j) in which they are compared.

    `members` needs doc_id, class_id and key. A bucket is cut into blocks of about `block` members, and a cell compares two of
    them. In larger buckets the class with the smallest id, most often the largest, has blocks of its own, which are not
    compared with each other. A bucket of two is left out: its only pair had a hub.
    """
    mixed = (members.groupBy("key").agg(F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
             .where("n > 2 and low != high").select("key", F.when(F.col("n") > block, F.col("low")).alias("main")))
    inside = members.join(mixed, "key").select("key", "doc_id", "class_id", F.col("class_id").eqNullSafe(F.col("main")).alias("in_main")).checkpoint()
    blocks = lambda condition: F.ceil(F.count_if(condition) / block)
    counts = inside.groupBy("key").agg(blocks(~F.col("in_main")).alias("others"), blocks(F.col("in_main")).alias("mains"))
    own = F.when(F.col("in_main"), F.col("others") + F.pmod(F.xxhash64("doc_id"), F.greatest("mains", F.lit(1)))).otherwise(
        F.pmod(F.xxhash64("doc_id"), F.greatest("others", F.lit(1))))
    partners = F.sequence(F.lit(0).cast("long"), F.col("others") - 1 + F.when(F.col("in_main"), 0).otherwise(F.col("mains")))
    return (inside.join(counts, "key").select("key", "doc_id", "class_id", own.alias("block"), F.explode(partners).alias("partner"))
            .select("key", "doc_id", "class_id", "block", F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j")))


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Distinct pairs u < v of documents that share a bucket with a hub. `signed` needs doc_id and bands."""
    members = signed.select("doc_id", F.explode("bands").alias("key"))
    order = lambda n: F.struct(F.xxhash64("doc_id", "key", F.lit(n)).alias("o"), F.col("doc_id").alias("d"))
    hubs = (members.groupBy("key").agg(F.count("*").alias("n"), *[F.min(order(n)).alias(f"hub{n}") for n in range(HUBS)])
            .where("n > 1").select("key", F.array_distinct(F.array(*[f"hub{n}.d" for n in range(HUBS)])).alias("hubs")))
    return (members.join(hubs, "key").select("doc_id", F.explode("hubs").alias("hub")).where("doc_id != hub")
            .select(F.least("doc_id", "hub").alias("u"), F.greatest("doc_id", "hub").alias("v")).distinct())


def connect(links: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id it is connected to, for every end of the links u - v.

    Each round renames every document to its smallest neighbour, which keeps connected ones connected and at least
    halves what is left of a component, until no link has two different ends.
    """
    links = links.checkpoint()
    labels = None
    while not links.isEmpty():
        ends = links.union(links.select("v", "u"))
        lower = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        if labels is None:
            labels = lower.select(F.col("u").alias("doc_id"), F.col("m").alias("class_id"))
        else:
            labels = (labels.join(lower, F.col("class_id") == F.col("u"), "left")
                      .select("doc_id", F.coalesce("m", "class_id").alias("class_id")).checkpoint())
        renamed = links.join(lower, "u").select(F.col("m").alias("x"), F.col("v").alias("u")).join(lower, "u")
        links = (renamed.select(F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v")).where("u != v").distinct().checkpoint())
    return links.select(F.col("u").alias("doc_id"), F.col("v").alias("class_id")) if labels is None else labels


def near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its class, once for every distinct doc_id."""
    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    hashed = known.select("doc_id", word_hashes(F.col("text")).alias("h"))
    signed = (hashed.where(F.size("h") > 0).select("doc_id", "h", F.xxhash64("h").alias("a"), F.xxhash64(F.lit(1), "h").alias("b"))
              .mapInArrow(_sign, "doc_id long, a long, b long, bands array<long>").checkpoint())
    firsts = signed.groupBy("a", "b", "bands").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    pairs = candidate_pairs(firsts).checkpoint()
    needed = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    # All that share a bucket are in a pair, so the searches below need no other bags.
    bags = (known.join(needed, "doc_id", "left_semi").select("doc_id", word_hashes(F.col("text")).alias("h")).where(F.size("h") > 0)
            .mapInArrow(_bags, "doc_id long, bag binary").checkpoint())
    both = (pairs.join(bags.select(F.col("doc_id").alias("u"), F.col("bag").alias("left_bag")), "u")
            .join(bags.select(F.col("doc_id").alias("v"), F.col("bag").alias("right_bag")), "v"))
    links = both.select("u", "v", "left_bag", "right_bag").mapInArrow(_verify, "u long, v long").distinct()
    classes = firsts.select("doc_id", "bands").join(connect(links), "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    for start, end in pairwise(SEARCHES):
        cells = open_cells(classes.select("doc_id", "class_id", F.explode(F.slice("bands", start + 1, end - start)).alias("key")), block).checkpoint()
        if cells.isEmpty():
            continue
        found = (cells.join(bags, "doc_id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
                 .select("key", "i", "j", "block", "class_id", "bag").mapInArrow(_search, "u long, v long").distinct())
        joined = connect(found).select(F.col("doc_id").alias("old"), F.col("class_id").alias("new"))
        classes = (classes.join(joined, F.col("class_id") == F.col("old"), "left")
                   .select("doc_id", "bands", F.coalesce("new", "class_id").alias("class_id")))
    copies = signed.join(firsts.select("a", "b", F.col("doc_id").alias("u")), ["a", "b"]).select(F.col("doc_id").alias("copy"), "u")
    grouped = copies.join(classes.select(F.col("doc_id").alias("u"), "class_id"), "u").groupBy("copy").agg(F.min("class_id").alias("class_id"))
    return (known.select("doc_id").distinct().join(grouped, F.col("doc_id") == F.col("copy"), "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
