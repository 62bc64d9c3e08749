"""The prefix trie of conversations: which beginnings they share, and what it saves to process each beginning once.

A node stands for a sequence of turns with which at least one conversation begins; the root stands for no turns. Its members
are all conversations that begin so.

1. A turn becomes two 64-bit hashes of its role and text, and a conversation an array of them. Arrays are dealt over shards by
   range, ties by conv_id, so that conversations with equal beginnings are neighbours, and a beginning shared by any number of
   them is spread over several shards.
2. In a shard, turn ids fill padded matrices, a few columns at a time for the rows that still have equals, and are put in order
   by numpy's lexsort. Where a column differs from the row above, or one before it does, a new node starts.
3. For every depth, reduceat adds up members, children, leaves and bytes between these starts. A row counts for a node of its
   own only where that node starts, and for a leaf where it ends, so that sums of several shards can be added.
4. A node at the border of a shard may go on in the next one. Only such nodes are named by a hash of their turns and combined
   in a shuffle: two paths from root to leaf for each shard at most.

Null roles and texts count as empty. Turns are ordered by turn number, null first, ties by their hashes. A conversation without
turns is a member of the root. Repeated turns are turns like others. An empty table has no nodes. A shard holds about
SHARD_TURNS turns; a single longer conversation is held whole. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_TURNS = 1 << 19
WIDTH = 4
SALTS = 16
PAD = np.iinfo(np.int64).min  # before all ids, so that a conversation comes before those that go on

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_key(role: Column, text: Column) -> Column:
    """What the trie needs to know of a turn: two hashes and the length of its text in UTF-8."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    some = lambda h: F.greatest(h, F.lit(int(PAD) + 1))
    return F.struct(some(F.xxhash64(role, text)).alias("a"), some(F.xxhash64(F.lit(1), text, role)).alias("b"), F.octet_length(text).cast("long").alias("bytes"))


def conversations(messages: DataFrame) -> DataFrame:
    """conv_id and the keys of its turns, in order, from rows of conv_id, turn, role and text. Texts stay where they are."""
    keyed = messages.select("conv_id", "turn", turn_key(F.col("role"), F.col("text")).alias("key"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "key")))
    return keyed.groupBy("conv_id").agg(F.transform(ordered, lambda t: t["key"]).alias("turns"))


def in_order(convs: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by turns, then conv_id, and how many turns each row shares with the one before it.

    `ids` has one row of two hashes for every turn; turns of row i are at offsets[i] to offsets[i + 1] - 1.
    """
    sizes, count = np.diff(offsets), len(convs)
    order, shared, starts = np.argsort(convs, kind="stable"), np.zeros(count, np.int64), np.zeros(count, bool)
    starts[:1] = True
    places, depth = np.arange(count), 0
    while len(places):
        rows = order[places]
        cells = offsets[rows][:, None] + depth + np.arange(WIDTH)
        filled = cells < offsets[rows + 1][:, None]
        matrix = np.full((len(rows), WIDTH, 2), PAD)
        matrix[filled] = ids[cells[filled]]
        group = np.cumsum(starts)[places]
        longer = sizes[rows] > depth + WIDTH
        sort = np.lexsort([convs[rows], longer, *matrix.reshape(len(rows), -1).T[::-1], group])
        order[places], matrix, longer = rows[sort], matrix[sort], longer[sort]
        differs = np.logical_or.accumulate((matrix[1:] != matrix[:-1]).any(axis=2), axis=1)
        inner = group[1:] == group[:-1]
        shared[places[1:][inner]] = depth + WIDTH - differs[inner].sum(axis=1)
        starts[places[1:][inner & (differs[:, -1] | (longer[1:] != longer[:-1]))]] = True
        depth += WIDTH
        # What is left are rows that have an equal so far and go on.
        alone = starts & np.append(starts[1:], True)
        places = places[~alone[places] & (sizes[order[places]] > depth)]
    shared[1:] = np.minimum(shared[1:], np.minimum(sizes[order[1:]], sizes[order[:-1]]))
    return order, shared


def path_names(ids: np.ndarray) -> list[bytes]:
    """Name of every node on the path of a conversation, the root first."""
    state, names = hashlib.blake2b(digest_size=16), []
    for turn in [b"", *(x.tobytes() for x in ids)]:
        state.update(turn)
        names.append(state.digest())
    return names


def shard_nodes(convs: np.ndarray, offsets: np.ndarray, ids: np.ndarray, sizes: np.ndarray, before: int, after: int) -> Iterator[dict]:
    """Columns of the nodes of a shard, one depth at a time.

    `sizes` has the bytes of every turn. `before` and `after` tell how many turns the first and last row share with the shards
    before and after this one, -1 where there is none. Nodes up to that depth are `open` and have a name instead of a digest.
    """
    order, shared = in_order(convs, offsets, ids)
    shared[0] = before
    convs, lengths, first_turn = convs[order], np.diff(offsets)[order], offsets[order]
    total = np.concatenate([[0], np.cumsum(sizes)])
    until = total[first_turn + lengths]
    fresh = until - total[first_turn + np.minimum(np.maximum(shared, 0), lengths)]
    leaf = np.append(shared[1:], after) < lengths
    names = [path_names(ids[first_turn[r]:first_turn[r] + max(limit, 0)]) for r, limit in ((0, before), (-1, after))]
    rows, above = np.arange(len(convs)), None
    nothing = hashlib.sha256().hexdigest()
    for depth in range(int(lengths.max()) + 1):
        rows = rows[lengths[rows] >= depth]
        at = np.flatnonzero((shared[rows] < depth) | (rows == 0))
        add = lambda x: np.add.reduceat(x.astype(np.int64), at)
        rest = until[rows] - total[first_turn[rows] + max(depth - 1, 0)]
        ending = add(lengths[rows] == depth)
        low = np.minimum.reduceat(convs[rows], at)
        name: list[bytes | None] = [None] * len(at)
        if depth <= before and rows[0] == 0:
            name[0] = names[0][depth]
        if depth <= after and rows[-1] == len(convs) - 1:
            name[-1] = names[1][depth]
        ends = [",".join(map(str, convs[rows[i:i + n]].tolist())) if n else "" for i, n in zip(at.tolist(), ending.tolist())]
        parent = np.searchsorted(above[0], rows[at], "right") - 1 if above else None
        yield {
            "conv_id": low, "depth": np.full(len(at), depth), "parent_conv_id": above[1][parent] if above else [None],
            "n_convs": add(np.ones(len(rows))), "n_children": add((lengths[rows] > depth) & (shared[rows] <= depth)), "n_leaves": add(leaf[rows]),
            "saved_tokens": add(rest) - add(np.where(shared[rows] >= depth, fresh[rows], rest)),
            "ends_sha256": [None if n else hashlib.sha256(e.encode()).hexdigest() if e else nothing for n, e in zip(name, ends)],
            "name": name, "parent_name": [above[2][p] for p in parent.tolist()] if above else [None], "ends": [e if n and e else None for n, e in zip(name, ends)],
        }
        above = rows[at], low, name


def _shards(shared: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([(n, pa.string() if n == "ends_sha256" else pa.int64()) for n in (c.split()[0] for c in NODE.split(", "))]
                       + [("name", pa.binary()), ("parent_name", pa.binary()), ("ends", pa.string()), ("shard", pa.int64())])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        held = pa.Table.from_batches(table).combine_chunks()
        flat = held["bytes"].chunk(0)
        offsets = flat.offsets.to_numpy().astype(np.int64)
        inside = slice(offsets[0], offsets[-1])
        ids = held["ids"].chunk(0)
        pairs = ids.values.to_numpy()[ids.offsets[0].as_py():ids.offsets[-1].as_py()].reshape(-1, 2)
        shard = held["shard"][0].as_py()
        for part in shard_nodes(held["conv_id"].to_numpy(), offsets - offsets[0], pairs, flat.values.to_numpy()[inside], *shared[shard]):
            part["shard"] = np.full(len(part["depth"]), shard)
            yield pa.record_batch([pa.array(part[f.name], f.type) for f in schema], schema=schema)

    return nodes


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of all pieces of every name, joined by commas, from rows sorted by name; one piece is held at a time."""
    name, state = None, None
    row = lambda: pa.record_batch([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], ["name", "digest"])
    for batch in batches:
        for key, piece in zip(batch.column("name"), batch.column("ends")):
            if key.as_py() != name:
                if state:
                    yield row()
                name, state = key.as_py(), hashlib.sha256()
            else:
                state.update(b",")
            state.update(piece.as_py().encode())
    if state:
        yield row()


def common_turns(left: list[int], right: list[int]) -> int:
    """How many turns two arrays of ids, two for each turn, have in common at the start."""
    return next((i for i, (x, y) in enumerate(zip(left, right)) if x != y), min(len(left), len(right))) // 2


def build_trie(convs: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie of conversations, given by conv_id and `turns`, an array of turn keys.

    conv_id is the smallest member and names a node together with depth. saved_tokens adds up, over the subtree, the bytes of
    each node's last text times its members but one. ends_sha256 is the SHA-256 digest of the members that end at the node.
    """
    flat = convs.select(F.col("conv_id").cast("long"), F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
                        F.transform("turns", lambda t: t["bytes"]).alias("bytes")).checkpoint()
    turns = flat.agg(F.sum(F.size("bytes") + 1)).first()[0] or 0
    # The checkpoint keeps every shard as it is, also when a lost executor has to repeat its work.
    shards = flat.repartitionByRange(turns // shard_turns + 1, "ids", "conv_id").checkpoint().withColumn("shard", F.spark_partition_id().cast("long"))
    row = F.struct("ids", "conv_id")
    edges = sorted(shards.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last")).collect())
    borders = [-1, *(common_turns(x["last"]["ids"], y["first"]["ids"]) for x, y in zip(edges, edges[1:])), -1]
    shared = {edge["shard"]: (borders[i], borders[i + 1]) for i, edge in enumerate(edges)}
    found = shards.mapInArrow(_shards(shared), f"{NODE}, name binary, parent_name binary, ends string, shard long").checkpoint()

    digests = (found.where("ends is not null").select("name", "shard", "ends").repartition("name").sortWithinPartitions("name", "shard")
               .mapInArrow(_digests, "name binary, digest string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    across = (found.where("name is not null").groupBy("name")
              .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_name").alias("parent_name"), *sums)
              .join(digests, "name", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).checkpoint())
    # A node across shards can be the parent of any number of others, so it is looked up in SALTS places.
    lookup = across.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("above"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    inner = found.where("name is null")
    open_nodes = (inner.where("parent_name is not null").drop("parent_conv_id")
                  .unionByName(across.select("name", "parent_name", *[c for c in columns if c != "parent_conv_id"]), allowMissingColumns=True)
                  .withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int"))
                  .join(lookup, ["parent_name", "salt"], "left").withColumn("parent_conv_id", F.col("above")))
    return inner.where("parent_name is null").select(*columns).unionByName(open_nodes.select(*columns))


def prefix_trie(messages: DataFrame) -> DataFrame:
    """All nodes of the trie of conversations given as rows of conv_id, turn, role and text."""
    return build_trie(conversations(messages))
