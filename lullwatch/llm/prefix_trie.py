"""What conversations have in common from their first turn on, as a trie.

A node is a sequence of turns that some conversation starts with. Its digest
stands for the whole sequence. Conversations are sorted by the digests along
their path and dealt into shards, so that a node's conversations are neighbours.
A shard gives every node a slot in flat arrays by a minimal perfect hash, and sums
up subtrees through the slots of the parents, deepest nodes first.

Only nodes on the paths of a shard's first and last conversation can lie in
other shards as well. These few, at most two paths for each shard, are put
together at the end. So no task depends on how many conversations share a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.llm.frames import stored
from lullwatch.sources.sinks import checkpoint

DIGEST = 16  # bytes of a node's digest
SHARD_CONVERSATIONS = 200_000  # conversations in a shard, about
NODE = ("node binary, parent binary, depth long, chars long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_chars long, open boolean")


class SlotTable:
    """Gives each of ``n`` different digests, rows of two 64-bit numbers, a slot from 0 to ``n - 1``.

    Digests that fall on a place of their own take it, the others are hashed
    again into a smaller table. Each slot keeps its digest, so that a digest
    from elsewhere is told apart.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # places taken by one digest, and their slots
        left, slots = digests, 0
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, slots + np.cumsum(alone) - 1))
            left, slots = left[~alone[place]], slots + int(alone.sum())
        self.kept = np.zeros_like(digests)
        self.kept[self._slots(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        mixed = (digests[:, 0] ^ digests[:, 1] * factor) * factor
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, taken) in enumerate(self.levels):
            place = self._places(digests[left], level, len(alone))
            slots[left[alone[place]]] = taken[place[alone[place]]]
            left = left[~alone[place]]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest, or -1 if it has none."""
        slots = self._slots(digests)
        return np.where((slots >= 0) & (self.kept[slots] == digests).all(axis=1), slots, -1)


def sum_subtrees(depth: np.ndarray, parent: np.ndarray, passes: np.ndarray, *values: np.ndarray) -> None:
    """Add each node's ``values`` to those of its parent, deepest nodes first, where ``passes`` holds."""
    nodes = np.flatnonzero(passes & (parent >= 0))
    nodes = nodes[np.argsort(-depth[nodes], kind="stable")]
    for level in np.split(nodes, np.flatnonzero(np.diff(depth[nodes])) + 1):
        for value in values:
            np.add.at(value, parent[level], value[level])


def _digests(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u8").reshape(-1, 2)


def _id_list_hash(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, digest, chars)``: every turn without its text. NULL roles and texts count as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.length(text).cast("long").alias("chars"))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, path, chars)``: the digests of all nodes on a conversation's path, one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digests").to_pylist():
                path = [b""]
                for digest in digests:
                    path.append(hashlib.sha256(path[-1] + digest).digest()[:DIGEST])
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), batch.column("chars")],
                                             ["conv_id", "path", "chars"])

    held = F.sort_array(F.collect_list(F.when(F.col("digest").isNotNull(), F.struct("turn", "digest", "chars"))))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(held.alias("turns")) \
        .select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.chars").alias("chars")) \
        .mapInArrow(run, "conv_id long, path binary, chars array<long>")


def _shard_nodes(ids: np.ndarray, paths: list[bytes], chars: np.ndarray) -> tuple[pa.Table, list[list[int]]]:
    """Nodes of a shard, and the conversations that end at each. Conversations are sorted by path and id."""
    steps = np.array([len(path) // DIGEST + 1 for path in paths])  # nodes on the path, with the root
    begin = np.cumsum(steps) - steps
    row = np.repeat(np.arange(len(ids)), steps)
    depth = np.arange(len(row)) - begin[row]
    digests, length = np.zeros((len(row), 2), np.uint64), np.zeros(len(row), np.int64)
    digests[depth > 0], length[depth > 0] = _digests(paths), chars
    table = SlotTable(np.unique(digests, axis=0))
    slot, n = table.find(digests), len(table.kept)

    def scattered(values: np.ndarray, start: int = 0) -> np.ndarray:
        found = np.full(n, start, values.dtype)
        found[slot] = values
        return found

    parent = scattered(np.where(depth > 0, np.r_[-1, slot[:-1]], -1))
    level, size, count = scattered(depth), scattered(length), np.bincount(slot, minlength=n)
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, slot, ids[row])
    shared = np.zeros(n, bool)
    shared[slot[:steps[0]]] = shared[slot[begin[-1]:]] = True
    children = np.bincount(parent[~shared & (parent >= 0)], minlength=n)
    leaves = np.where(shared, 0, children == 0).astype(np.int64)
    saved = np.where(shared, 0, (count - 1) * size)
    sum_subtrees(level, parent, ~shared, leaves, saved)
    keys = lambda slots: pa.array([table.kept[s].tobytes() if s >= 0 else None for s in slots.tolist()], pa.binary())
    away = (parent >= 0) & shared[parent]  # nodes whose parent's smallest conversation may be elsewhere
    ends: list[list[int]] = [[] for _ in range(n)]
    for conversation, last in zip(ids.tolist(), slot[begin + steps - 1].tolist()):
        ends[last].append(conversation)
    return pa.table(
        [keys(np.arange(n)), keys(np.where(shared | away, parent, -1)), level, size, first,
         pa.array(first[parent], mask=away | (parent < 0)), count, children, leaves, saved, shared],
        [field.split()[0] for field in NODE.split(", ")]), ends


def _put_together(parts: DataFrame) -> DataFrame:
    """The nodes that several shards may hold, each once and with its whole subtree."""
    def run(nodes: pa.Table) -> pa.Table:
        digests = _digests(nodes["node"].to_pylist())
        table, n = SlotTable(digests), len(digests)
        row = np.empty(n, np.int64)
        row[table.find(digests)] = np.arange(n)
        up = nodes["parent"].to_pylist()
        parent = np.where([key is not None for key in up], row[table.find(_digests([key or bytes(DIGEST) for key in up]))], -1)
        values = {name: nodes[name].to_numpy().copy() for name in nodes.column_names[2:] if name != "parent_conv_id"}
        values["n_children"] += np.bincount(parent[parent >= 0], minlength=n)
        values["n_leaves"] += values["n_children"] == 0
        values["saved_chars"] += (values["n_convs"] - 1) * values["chars"]
        sum_subtrees(values["depth"], parent, np.ones(n, bool), values["n_leaves"], values["saved_chars"])
        values["parent_conv_id"] = pa.array(values["conv_id"][parent], mask=parent < 0)
        return pa.table([nodes["node"], *values.values()], ["node", *values])

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    return parts.groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), *sums) \
        .groupBy().applyInArrow(run, "node binary, depth long, chars long, conv_id long, n_convs long, "
                                             "n_children long, n_leaves long, saved_chars long, parent_conv_id long")


def _hash_ends(blocks: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` from lists of ids, hashed as they stream by in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        out = lambda: pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if key != node:
                    if state:
                        yield out()
                    node, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
        if state:
            yield out()

    return blocks.repartition("node").sortWithinPartitions("node", "ends").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of the trie over ``turns``, as ``turn_digests`` gives them.

    ``conv_id`` is the smallest conversation that starts with the node's
    ``depth`` turns, and ``parent_conv_id`` that of the node above. ``n_convs``
    counts such conversations, ``n_children`` the nodes right below and
    ``n_leaves`` the nodes without any below, itself included. ``saved_chars``
    is what storing shared turns once saves in the subtree, and ``ends_sha256``
    the hash of the comma-joined ids of the conversations that end here.

    Turns are ordered by ``turn``, NULL first, ties by digest; repeated rows are
    repeated turns. A row with a NULL ``digest`` adds its conversation, but no
    turn. Rows without a ``conv_id`` take no part. An empty table gives no nodes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        shard = pa.Table.from_batches(batches) if batches else None
        if shard:
            nodes, ends = _shard_nodes(shard["conv_id"].to_numpy(), shard["path"].to_pylist(),
                                       shard["chars"].combine_chunks().flatten().to_numpy())
            shared = nodes["open"].to_pylist()
            nodes = nodes.append_column("ends_sha256", pa.array([None if s else _id_list_hash(x) for s, x in zip(shared, ends)], pa.string()))
            nodes = nodes.append_column("ends", pa.array([x if s and x else None for s, x in zip(shared, ends)], pa.list_(pa.int64())))
            yield from nodes.to_batches()

    paths = checkpoint(conversation_paths(turns))
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), paths.count() // shard_conversations)
    nodes = stored(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(run, f"{NODE}, ends_sha256 string, ends array<long>"), "trie")
    ends = _hash_ends(nodes.where("ends IS NOT NULL").select("node", "ends"))
    top = stored(_put_together(nodes.where("open").drop("open", "ends", "ends_sha256")).join(ends, "node", "left")
                 .fillna({"ends_sha256": _id_list_hash([])}), "trie-top")
    below = nodes.where("NOT open")
    wanted = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    smallest = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("_smallest"))
    return below.where("parent IS NULL").select(wanted) \
        .unionByName(below.drop("parent_conv_id").join(smallest, "parent").withColumnRenamed("_smallest", "parent_conv_id").select(wanted)) \
        .unionByName(top.select(wanted))
