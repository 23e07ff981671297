"""Prefix trie of conversations: how much text conversations share from their beginning on.

Each distinct beginning of a conversation is a node, and the empty beginning is
the root. Conversations are sorted by their turns, so a trie of any stretch of
them, a shard, is a balanced sequence of parentheses: every turn that the
conversation before lacks opens a node. The closing parenthesis delimits a
node's subtree, and counts, leaves and savings of subtrees are differences of
running sums.

Neighbouring shards share only the nodes on the path between them. Each shard
knows how many turns it shares with the one before and the one after it, and so
counts nothing twice: the figures of shared nodes are sums over their shards.

Turns travel as digests of 16 bytes and lengths, never as texts. Copies of a
conversation are spread over shards like all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5, sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoforge.operators.ranking import materialize

#: Bytes of a turn's digest.
WIDTH = 16
#: Parentheses in a block whose least excess is kept.
BLOCK = 64

#: A node as its shard sees it. ``key`` is set if other shards have the node too, ``parent_key`` if they have its parent.
PIECES = ("shard long, key binary, parent_key binary, conv_id long, depth int, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved long, ends array<long>")


@dataclass
class Trie:
    """``nodes`` has a row for each node, named by its smallest conversation and its depth.

    ``ends`` lists the conversations that are over at a node, as
    (conv_id, depth, ids). The ids ascend; a node with very many has several
    rows, in the order of their first ids.
    """
    nodes: DataFrame
    ends: DataFrame


class Parentheses:
    """A balanced sequence of parentheses with a tree over the least excess of its blocks."""

    def __init__(self, opening: np.ndarray):
        self.excess = np.cumsum(np.where(opening, 1, -1), dtype=np.int32)
        n = -(-len(opening) // BLOCK)
        most = np.iinfo(np.int32).max
        self._blocks = np.full((n, BLOCK), most, dtype=np.int32)
        self._blocks.ravel()[:len(opening)] = self.excess
        self._first = 1 << (n - 1).bit_length()
        self._least = np.full(2 * self._first, most, dtype=np.int32)
        self._least[self._first:self._first + n] = self._blocks.min(1)
        level = self._first
        while level > 1:
            self._least[level // 2:level] = self._least[level:2 * level].reshape(-1, 2).min(1)
            level //= 2

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The positions that close the parentheses opened at ``at``."""
        return np.concatenate([self._find_close(at[i:i + (1 << 14)]) for i in range(0, len(at), 1 << 14)])

    def _find_close(self, at: np.ndarray) -> np.ndarray:
        goal = self.excess[at] - 1
        close = self._within(at // BLOCK, goal, at % BLOCK)
        rest = np.flatnonzero(close < 0)
        node, goal = self._first + at[rest] // BLOCK, goal[rest]
        climbing = np.ones(len(rest), dtype=bool)
        while climbing.any():  # up, until the subtree to the right goes low enough
            found = climbing & (node % 2 == 0)
            found[found] = self._least[node[found] + 1] <= goal[found]
            node = np.where(found, node + 1, np.where(climbing, node // 2, node))
            climbing &= ~found
        while len(inner := np.flatnonzero(node < self._first)):  # down, to the first block that does
            left = 2 * node[inner]
            node[inner] = np.where(self._least[left] <= goal[inner], left, left + 1)
        close[rest] = self._within(node - self._first, goal, np.full(len(rest), -1))
        return close

    def _within(self, block: np.ndarray, goal: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The first position of a block, beyond ``after``, whose excess reaches the goal; -1 if none does."""
        low = self._blocks[block] <= goal[:, None]
        low &= np.arange(BLOCK) > after[:, None]
        first = low.argmax(1)
        return np.where(low[np.arange(len(first)), first], block * BLOCK + first, -1)


def build(conversations: DataFrame, id: str = "conv_id", turns: str = "turns") -> Trie:
    """The trie of all conversations: one row each, with ``turns`` as an array of (role, text).

    Turns are equal if role and text are; null counts as empty, also for the
    whole array. Rows without an id are left out, and rows with the same id
    count each. Without any row there is no node, not even the root.

    Columns of the nodes: ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (of the subtree) and ``saved``: the characters
    not repeated if every text of the subtree is kept once.
    """
    part = lambda t, field: F.coalesce(t[field], F.lit(""))
    turns = F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))
    digest = lambda t: F.md5(F.concat_ws(":", F.length(part(t, "role")), part(t, "role"), part(t, "text")))
    rows = materialize(conversations.where(F.col(id).isNotNull()).select(
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("key"), F.col(id).cast("long").alias("id"),
        F.transform(turns, lambda t: F.length(part(t, "text"))).alias("sizes")))
    ordered = materialize(rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id").withColumn("part", F.spark_partition_id()))
    pieces = materialize(ordered.join(F.broadcast(_borders(ordered)), "part").select("key", "id", "sizes", "before", "after")
                         .mapInArrow(_shards, PIECES))

    figures = ["n_convs", "n_children", "n_leaves", "saved"]
    split = pieces.where("key is not null")
    joint = materialize(split.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                                                 F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in figures]))
    above = joint.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # a shard has a joint node once, so no node's name gathers all its children in one place
    names = materialize(split.select("shard", "key").join(joint.select("key", F.col("conv_id").alias("name")), "key"))
    own = pieces.where("key is null").drop("key").join(names.withColumnRenamed("key", "parent_key"), ["shard", "parent_key"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", *figures]
    nodes = (own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "name")).select(columns)
             .union(joint.join(above, "parent_key", "left").select(columns)))
    over = pieces.where(F.size("ends") > 0).join(names, ["shard", "key"], "left")
    return Trie(nodes, over.select(F.coalesce("name", "conv_id").alias("conv_id"), "depth", F.col("ends").alias("ids")))


def _borders(ordered: DataFrame) -> DataFrame:
    """For each partition, how many turns its first and last rows share with its neighbours; -1 without one."""
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, last, following = (batch.column(i).to_pylist() for i in range(3))
            counts = [-1 if b is None else _common(a, b) for a, b in zip(last, following)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(counts, pa.int32())], names=["part", "after"])

    by_part = Window.orderBy("part")  # one row for each partition
    ends = ordered.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    after = ends.select("part", "last", F.lead("first").over(by_part)).mapInArrow(shared, "part int, after int")
    return after.withColumn("before", F.lag("after", 1, -1).over(by_part))


def _common(a: bytes, b: bytes) -> int:
    """Number of turns at the beginning that two conversations share."""
    return len(commonprefix([a, b])) // WIDTH


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each batch of sorted conversations."""
    part, count = TaskContext.get().partitionId(), 0
    held = before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is None:
            before = batch.column(3)[0].as_py()
        else:
            common = _common(held.column(0)[held.num_rows - 1].as_py(), batch.column(0)[0].as_py())
            yield _nodes(held, (part << 32) + count, before, common)
            before, count = common, count + 1
        held = batch
    if held is not None:
        yield _nodes(held, (part << 32) + count, before, held.column(4)[0].as_py())


def _nodes(batch: pa.RecordBatch, shard: int, before: int, after: int) -> pa.RecordBatch:
    """All nodes of one shard that shares ``before`` and ``after`` turns with its neighbours."""
    keys, ids = batch.column(0), batch.column(1).to_numpy()
    flat = np.frombuffer(b"".join(keys.to_pylist()), dtype=np.uint64).reshape(-1, 2)
    sizes = batch.column(2).flatten().to_numpy()
    length = batch.column(2).value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(length) - length

    # turns shared with the conversation before
    both = np.minimum(length[1:], length[:-1])
    start = np.cumsum(both) - both
    step = np.arange(both.sum()) - np.repeat(start, both)
    differ = np.flatnonzero((flat[np.repeat(first[1:], both) + step] != flat[np.repeat(first[:-1], both) + step]).any(1))
    differ = np.append(differ, both.sum())
    common = np.append(0, np.minimum(differ[np.searchsorted(differ, start)] - start, both))

    opened = length - common
    changes = np.empty(2 * len(length), dtype=np.int64)
    changes[::2] = opened
    changes[0] += 1  # the root
    changes[1:-1:2] = length[:-1] - common[1:]
    changes[-1] = length[-1] + 1
    opening = np.repeat(np.arange(len(changes)) % 2 == 0, changes)
    sequence = Parentheses(opening)
    at = np.flatnonzero(opening)
    n = len(at)
    node, depth = np.arange(n), sequence.excess[at].astype(np.int64) - 1
    close = sequence.find_close(at)
    last = np.cumsum(opening)[close]  # the node after the subtree
    turn = np.repeat(first + common - np.cumsum(opened) + opened, opened) + np.arange(n - 1)
    size = np.append(0, sizes[turn]).astype(np.int64)

    over = np.cumsum(opened)  # the node at which each conversation ends
    low, high = np.searchsorted(over, node), np.searchsorted(over, last)
    n_convs = high - low
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack([low, high], 1).ravel())[::2]

    on_first = (node <= length[0]) & (depth <= before)
    on_last = (close >= len(opening) - changes[-1]) & (depth <= after)
    new = ~on_first
    leaf = ~opening[at + 1]
    if after == length[-1]:
        leaf[over[-1]] = False  # the next shard has this conversation too, or goes on from it
    total = lambda values: np.append(0, np.cumsum(values))
    within = lambda values: total(values)[last] - total(values)[node]
    by_depth = np.sort(depth * n + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * n + node) - 1] % n
    children = np.bincount(parent[1:][new[1:]], minlength=n)

    shared = on_first | on_last
    names = np.full(n, None, dtype=object)
    for path, row in ((on_first, 0), (on_last, len(ids) - 1)):
        hashed, key = md5(), keys[row].as_py()
        for i, v in enumerate(np.flatnonzero(path)):
            hashed.update(key[WIDTH * (i - 1):WIDTH * i] if i else b"")
            names[v] = hashed.digest()
    of_parent = names[parent]
    of_parent[0] = None
    no_parent = shared[parent] | (node == 0)
    ends = np.append(np.searchsorted(over, node), len(ids)).astype(np.int32)
    long = lambda values: pa.array(values, pa.int64())
    return pa.RecordBatch.from_arrays(
        [long(np.full(n, shard)), pa.array(names, pa.binary()), pa.array(of_parent, pa.binary()), long(smallest), pa.array(depth, pa.int32()),
         pa.array(smallest[parent], pa.int64(), mask=no_parent), long(n_convs), long(children), long(within(leaf)),
         long(within((n_convs - new) * size)), pa.ListArray.from_arrays(pa.array(ends), long(ids))],
        names=["shard", "key", "parent_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"])


def digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): a digest of each node's ended conversations, as comma-joined numbers.

    The ids of a node pass through its digest row by row, so their number has no bound.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, hashed = None, None
        for batch in batches:
            out = []
            for conv, depth, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                text = ",".join(map(str, ids)).encode()
                if (conv, depth) == name:
                    hashed.update(b"," + text)
                else:
                    if name is not None:
                        out.append((*name, hashed.hexdigest()))
                    name, hashed = (conv, depth), sha256(text)
            yield _digest_rows(out)
        if name is not None:
            yield _digest_rows([(*name, hashed.hexdigest())])

    sorted_ = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ids")[0])
    return sorted_.mapInArrow(run, "conv_id long, depth int, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.string())],
                                      names=["conv_id", "depth", "ends_sha256"])
