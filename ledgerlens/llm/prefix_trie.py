"""The tree of common beginnings of conversations.

A node stands for the first turns that some conversations share.  Equal
conversations are counted once with their number, then sorted by their turns
and cut into ranges (shards), so that each shard holds neighbouring branches.
Each shard packs its branches into a double array: a child of node ``s`` by
turn ``c`` lies at ``base[s] + c``, and ``check`` there names ``s``.

Only nodes on the edge between shards lie in several of them.  A node belongs
to the first shard that holds it, so all figures but the smallest member are
sums over the shards, and few rows have to be merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.turns import gather_turns, turn_digest, turn_words
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.session import checkpoint_dir

# Most turns of a shard, on average; smaller tables have a shard for each shuffle partition.
SHARD_TURNS = 1_000_000
DIGEST_BYTES = 16
_WINDOW = 4096
_FREE = -1

FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


class DoubleArray:
    """A trie over dense turn numbers from 1 on; node 0 is the root."""

    def __init__(self) -> None:
        self.base = np.zeros(1, dtype=np.int64)
        self.check = np.zeros(1, dtype=np.int64)
        self._low, self._end = 1, 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, _FREE)])

    def _first_free(self, n: int) -> np.ndarray:
        """The ``n`` lowest free places."""
        width = max(_WINDOW, 2 * n)
        while True:
            self._reach(self._low + width)
            free = self._low + np.flatnonzero(self.check[self._low : self._low + width] == _FREE)
            if len(free) >= n:
                self._low = int(free[0])
                return free[:n]
            width *= 2

    def _put(self, parents: np.ndarray | int, places: np.ndarray) -> None:
        self.check[places] = parents
        self._end = max(self._end, int(places.max()) + 1)

    def _fit(self, turns: np.ndarray) -> int:
        """A base at which the places of all these turns are free: one of the lowest, or else behind all others."""
        offsets = turns - turns.min()
        free = self._first_free(max(1, _WINDOW // len(turns)))
        self._reach(max(self._end, int(free[-1]) + 1) + int(offsets.max()))
        fits = (self.check[free[:, None] + offsets] == _FREE).all(axis=1)
        return int((free[fits.argmax()] if fits.any() else self._end) - turns.min())

    def add_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add one child for each pair; pairs of the same parent are neighbours and all its children come at once."""
        starts = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.append(starts, len(parents)))
        for at, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            children = turns[at : at + n]
            base = self._fit(children)
            self.base[parents[at]] = base
            self._put(parents[at], base + children)
        single = starts[sizes == 1]
        if len(single):
            places = self._first_free(len(single))
            self.base[parents[single]] = places - turns[single]
            self._put(parents[single], places)

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``, -1 where there is none."""
        places = self.base[nodes] + turns
        inside = (places > 0) & (places < len(self.check))
        return np.where(inside & (self.check[np.where(inside, places, 0)] == nodes), places, -1)


class ShardTrie:
    """The trie of sorted, different turn sequences."""

    def __init__(self, paths: list[bytes]) -> None:
        lengths = np.array([len(p) // DIGEST_BYTES for p in paths], dtype=np.int64)
        row = np.repeat(np.arange(len(paths)), lengths)
        depth = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        # All first turns, then all second turns and so on; turns get their numbers in this order, so siblings lie close.
        self.order = np.argsort(depth, kind="stable")
        digests = np.array([p[i : i + DIGEST_BYTES] for p in paths for i in range(0, len(p), DIGEST_BYTES)], dtype=object)
        self.row, self.turns = row[self.order], pd.factorize(digests[self.order])[0].astype(np.int64) + 1
        self.starts = np.searchsorted(depth[self.order], np.arange(int(lengths.max()) + 1))
        self.sequences = len(paths)
        self.trie = DoubleArray()
        node = np.zeros(len(paths), dtype=np.int64)
        for rows, turns in self._levels():
            parents = node[rows]
            new = np.concatenate([[True], (parents[1:] != parents[:-1]) | (turns[1:] != turns[:-1])])
            self.trie.add_children(parents[new], turns[new])
            node[rows] = self.trie.step(parents, turns)

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(self.starts, self.starts[1:], strict=False):
            yield self.row[start:end], self.turns[start:end]

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1 on: the sequences that reach it and their nodes, equal ones side by side."""
        node = np.zeros(self.sequences, dtype=np.int64)
        for rows, turns in self._levels():
            node[rows] = self.trie.step(node[rows], turns)
            yield rows, node[rows]


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two sequences share from the start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // DIGEST_BYTES
    x, y = (np.frombuffer(p, dtype=np.uint8, count=n * DIGEST_BYTES).reshape(n, DIGEST_BYTES) for p in (a, b))
    return int(np.logical_and.accumulate((x == y).all(axis=1)).sum())


def _prefix_keys(path: bytes, depth: int) -> Iterator[bytes]:
    """A digest of each beginning of 0 to ``depth`` turns."""
    key = bytes(DIGEST_BYTES)
    for i in range(depth + 1):
        yield key
        key = hashlib.md5(key + path[i * DIGEST_BYTES : (i + 1) * DIGEST_BYTES]).digest()


def shard_nodes(rows: pd.DataFrame, opened: int, continued: int) -> pd.DataFrame:
    """The nodes of one shard, with figures over its own conversations.

    ``rows`` has ``path, words, n_convs, conv_id, ends_sha256``, sorted by
    ``path``.  The nodes down to depth ``opened`` of the first path are in an
    earlier shard too, those down to ``continued`` of the last path in a later
    one (-1: none).  These nodes get a ``key`` to merge them by, and the
    earlier shard counts them.
    """
    paths = rows["path"].tolist()
    shard = ShardTrie(paths)
    parent, size = shard.trie.check, len(shard.trie.check)
    weight, ids = rows["n_convs"].to_numpy(np.int64), rows["conv_id"].to_numpy(np.int64)
    words = np.concatenate([np.asarray(w, dtype=np.int64) for w in rows["words"]])[shard.order]

    n, saved, children, leaves, depths = (np.zeros(size, dtype=np.int64) for _ in range(5))
    least, end = np.full(size, np.iinfo(np.int64).max), np.zeros(len(paths), dtype=np.int64)
    n[0], least[0] = weight.sum(), ids.min()
    levels, first_path, last_path = [np.zeros(1, dtype=np.int64)], [0], [0]
    for depth, (start, (reached, nodes)) in enumerate(zip(shard.starts, shard.walk(), strict=False), 1):
        np.add.at(n, nodes, weight[reached])
        np.minimum.at(least, nodes, ids[reached])
        own = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        levels.append(nodes[own])
        end[reached], depths[nodes[own]], saved[nodes[own]] = nodes, depth, words[start + own]
        if reached[0] == 0:
            first_path.append(int(nodes[0]))
        if reached[-1] == len(paths) - 1:
            last_path.append(int(nodes[-1]))

    new, inner = np.ones(size, dtype=bool), np.zeros(size, dtype=bool)
    new[first_path[: opened + 1]] = False
    every = np.concatenate(levels)
    inner[parent[every[1:]]] = True
    inner[last_path[-1]] |= continued == len(last_path) - 1
    leaves[every] = ~inner[every]
    np.add.at(children, parent[every[1:]], new[every[1:]].astype(np.int64))
    saved *= n - new
    for nodes in reversed(levels[1:]):
        np.add.at(saved, parent[nodes], saved[nodes])
        np.add.at(leaves, parent[nodes], leaves[nodes])

    keys = dict(zip(first_path, _prefix_keys(paths[0], opened), strict=False)) | dict(zip(last_path, _prefix_keys(paths[-1], continued), strict=False))
    ends = dict(zip(end.tolist(), rows["ends_sha256"], strict=True))
    above = [None, *parent[every[1:]].tolist()]
    return pd.DataFrame(
        {
            "key": [keys.get(i) for i in every.tolist()],
            "parent_key": [keys.get(p) for p in above],
            "depth": depths[every],
            "conv_id": least[every],
            "parent_conv_id": pd.array([None if p is None or p in keys else int(least[p]) for p in above], dtype="Int64"),
            "n_convs": n[every],
            "n_children": children[every],
            "n_leaves": leaves[every],
            "saved_tokens": saved[every],
            "ends_sha256": [ends.get(i) for i in every.tolist()],
        }
    )


def _common_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([common_turns(x, y) for x, y in zip(a, b, strict=True)], dtype="int32")


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each different sequence of turns with the conversations that consist of it."""
    turn = F.struct("turn", turn_digest().alias("digest"), turn_words().alias("words"))
    gathered = gather_turns(turns, turn, conversations).where("conv_id is not null")
    path = F.unhex(F.array_join("turns.digest", ""))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return (
        gathered.select(F.col("conv_id").cast("bigint").alias("conv_id"), path.alias("path"), F.col("turns.words").alias("words"))
        .groupBy("path")
        .agg(F.first("words").alias("words"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sha2(ids, 256).alias("ends_sha256"))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations, from the root on.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    One row a node:

    * ``conv_id`` (the smallest of its conversations) and ``depth`` name it,
      ``parent_conv_id`` its parent;
    * ``n_convs``: conversations that start this way; ``n_children``;
    * ``n_leaves``: nodes without children at or below it;
    * ``saved_tokens``: words that need no second reading if every node at or
      below it is read once;
    * ``ends_sha256``: digest of the ids of the conversations that end here,
      ascending and joined by commas.

    Turns are ordered by number (NULL first), those of one number by a digest.
    NULL roles and texts read as empty.  Conversations that only
    ``conversations`` names have no turns and end at the root.  Turns without a
    conversation id are left out.  Without conversations there is no node.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    sequences = _sequences(turns, conversations).checkpoint()
    total = sequences.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // DIGEST_BYTES // SHARD_TURNS + 1)
    ordered = sequences.repartitionByRange(shards, "path").sortWithinPartitions("path").withColumn("shard", F.spark_partition_id()).checkpoint()

    # One row a shard; only two numbers of each come to the driver.
    edges = ordered.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order, common = Window.orderBy("shard"), F.pandas_udf(_common_turns, "int")
    joints = edges.select("shard", "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    shared = {r[0]: (r[1], r[2]) for r in joints.select("shard", common("before", "first"), common("last", "after")).collect()}

    def nodes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if held:
            rows = pd.concat(held, ignore_index=True)
            yield shard_nodes(rows, *shared[rows["shard"].iloc[0]])

    nodes = ordered.mapInPandas(nodes_of, NODE).checkpoint()
    merged = nodes.where("key is not null").groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("parent_key", "depth")],
        F.min("conv_id").alias("conv_id"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in FIGURES],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    tops = bounded_broadcast(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    below = nodes.where("key is null").unionByName(merged)
    placed = below.where("parent_key is not null").drop("parent_conv_id").join(tops, "parent_key").withColumnRenamed("_parent", "parent_conv_id")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return below.where("parent_key is null").unionByName(placed).select("conv_id", "depth", "parent_conv_id", *FIGURES, ends)
