"""Nearest vectors by inner product, found with a forest of random-projection trees.

1. Vectors are lifted by one coordinate to equal length, so that the largest
   inner product is the smallest distance.
2. Each tree halves the space again and again across random directions, at
   medians taken from a bounded sample.  Every vector is sent to its leaf in
   every tree.
3. A query puts the roots of all trees into one priority queue and always
   follows the branch that may hold the nearest vectors, whatever its tree.  It
   stops after a share of all rows; this share is measured on the sample, as
   vectors without clusters need many leaves and others few.
4. What the leaves hold is ranked by exact inner products.

Leaves are searched in blocks of bounded size and queries pass by in batches,
so no task holds more than one block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

NEAREST = 20
TREES = 2
# Numbers in the sample that the forest is fitted on: 62,500 vectors of 64.
SAMPLED_NUMBERS = 4_000_000
CALIBRATION_QUERIES = 200
# Share of the true neighbours that a search should reach in the sample.
REACHED = 0.96
# A tree has at least 64 leaves, and more once they would hold more rows than this.
MIN_DEPTH, LEAF_ROWS = 6, 4096
BLOCK_ROWS = 8192

FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass
class Forest:
    """Trees over lifted vectors.  ``directions[t, level]`` splits all nodes of a level, each at its own ``cuts[t, node]``."""

    longest: float
    directions: np.ndarray
    cuts: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    @property
    def leaves(self) -> int:
        return 1 << self.depth

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0.0)
        return np.column_stack([vectors, np.sqrt(missing)])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        placed = np.einsum("nd,tld->tnl", self.lifted(vectors), self.directions)
        cells = np.empty((len(vectors), len(self.directions)), dtype=np.int64)
        for t, values in enumerate(placed):
            node = np.zeros(len(vectors), dtype=np.int64)
            for level in range(self.depth):
                node = 2 * node + 1 + (values[:, level] > self.cuts[t, node])
            cells[:, t] = t * self.leaves + node - (self.leaves - 1)
        return cells

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """All leaves of all trees, those that may lie nearest first.

        The priority of a branch is the squared distance to its part of the
        space: as directions are at right angles, the crossed margins add up.
        """
        point = np.append(query * (self.longest / np.linalg.norm(query)), 0.0)
        places, cuts = (self.directions @ point).tolist(), self.cuts
        queue = [(0.0, t, 0, 0) for t in range(len(places))]
        while queue:
            away, t, node, level = heapq.heappop(queue)
            if level == self.depth:
                yield t * self.leaves + node - (self.leaves - 1)
                continue
            margin = places[t][level] - cuts[t, node]
            near, far = (2, 1) if margin > 0 else (1, 2)
            heapq.heappush(queue, (away, t, 2 * node + near, level + 1))
            heapq.heappush(queue, (away + margin * margin, t, 2 * node + far, level + 1))


def fit_forest(sample: np.ndarray, longest: float, depth: int, trees: int = TREES, seed: int = 0) -> Forest:
    """Draw directions at right angles for each tree and cut each node at the median of the sample."""
    rng, width = np.random.default_rng(seed), sample.shape[1] + 1
    depth = max(0, min(depth, width, int(math.log2(max(1, len(sample) / 16)))))
    directions = np.stack([np.linalg.qr(rng.normal(size=(width, depth)))[0].T for _ in range(trees)])
    forest = Forest(longest, directions, np.zeros((trees, 1 << depth)))
    lifted = forest.lifted(sample)
    for t in range(trees):
        node = np.zeros(len(sample), dtype=np.int64)
        for level in range(depth):
            values = lifted @ directions[t, level]
            for i in range((1 << level) - 1, (2 << level) - 1):
                if (inside := values[node == i]).size:
                    forest.cuts[t, i] = np.median(inside)
            node = 2 * node + 1 + (values > forest.cuts[t, node])
    return forest


def needed_share(forest: Forest, sample: np.ndarray, k: int) -> float:
    """The share of all rows that a query has to see to reach ``REACHED`` of its ``k`` nearest.

    Measured within the sample.  In the whole table the ``k`` nearest lie
    nearer still, so a search there reaches at least as many.
    """
    cells = forest.cells(sample)
    sizes = np.bincount(cells.ravel(), minlength=len(forest.directions) * forest.leaves)
    seen_at = []
    for i in range(0, len(sample), max(1, len(sample) // CALIBRATION_QUERIES)):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        nearest = np.argsort(-scores, kind="stable")[:k]
        order = np.fromiter(forest.nearest_cells(sample[i]), dtype=np.int64)
        seen = np.empty(len(sizes))
        seen[order] = np.cumsum(sizes[order])
        seen_at.append(seen[cells[nearest]].min(axis=1))
    return float(np.quantile(np.concatenate(seen_at), REACHED)) / len(sample)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def rank_exactly(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best rows of a block: query ids, row ids and scores; ties go to the smaller id."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    # An id can stand there several times, with different vectors.
    top = min(k * int(np.unique(ids, return_counts=True)[1].max()), len(ids))
    limits = np.partition(rough, len(ids) - top, axis=1)[:, len(ids) - top]
    limits = np.maximum(limits - 1e-9 * (1 + np.abs(limits)), np.finfo(float).min)
    for query_id, query, scores, limit in zip(query_ids, queries, rough, limits, strict=True):
        near = np.flatnonzero(scores >= limit)
        exact = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -exact))
        best = best[np.sort(np.unique(ids[near[best]], return_index=True)[1])[:k]]
        yield np.full(len(best), query_id), ids[near[best]], exact[best]


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both have ``vec_id, embedding`` (an array of numbers); other columns are
    ignored.  ``score`` is the exact inner product; ties go to the smaller
    ``vec_id``.  A query never finds its own id.  With fewer than ``k`` other
    vectors all are returned.  Vectors that are NULL, zero, of another length
    than most, or hold NULL, NaN or infinite numbers take no part.  An id that
    occurs with several vectors counts once, with its best score.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    sized = vectors.where(_usable("embedding")).select(F.size("embedding").alias("width"), F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x).alias("square"))
    shape = sized.groupBy("width").agg(F.count("*").alias("n"), F.max("square").alias("square")).orderBy(F.desc("n"), "width").first()
    if shape is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width, longest = shape["width"], math.sqrt(shape["square"])

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(_usable("embedding") & (F.size("embedding") == width)).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"))

    # Of equal vectors, those with the smallest ids come before all others in every answer.
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    indexed = usable(vectors.where("vec_id is not null")).withColumn("copy", copies).where(F.col("copy") <= k + 1)
    share = min(1.0, SAMPLED_NUMBERS / width / shape["n"])
    drawn = indexed.where((F.col("copy") == 1) & (F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1))
    sample = _matrix(drawn.select("vector").toArrow().column(0), width)
    forest = fit_forest(sample, longest, max(MIN_DEPTH, math.ceil(math.log2(shape["n"] / LEAF_ROWS))))
    effort = needed_share(forest, sample, k) if len(sample) > k else len(forest.directions)

    @F.pandas_udf("array<int>")
    def cells_of(column: pd.Series) -> pd.Series:
        return pd.Series(list(forest.cells(np.stack(column.to_list()).astype(np.float64))))

    placed = indexed.select("vec_id", "vector", cells_of("vector").alias("cells")).checkpoint()
    sizes = np.zeros(len(forest.directions) * forest.leaves, dtype=np.int64)
    for cell, n in placed.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect():
        sizes[cell] = n
    blocks = np.maximum(1, -(-sizes // BLOCK_ROWS))
    enough = max(effort * sizes.sum() / len(forest.directions), len(forest.directions) * (k + 2))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_id, vector in zip(batch["vec_id"], batch["vector"], strict=True):
                seen, cells = 0, []
                for cell in forest.nearest_cells(np.asarray(vector, dtype=np.float64)):
                    cells += [(cell, block) for block in range(blocks[cell])] if sizes[cell] else []
                    seen += sizes[cell]
                    if seen >= enough:
                        break
                yield pd.DataFrame(cells, columns=["cell", "block"]).assign(asks=True, vec_id=query_id, vector=[vector] * len(cells))

    @F.pandas_udf("int")
    def block_of(cell: pd.Series, vec_id: pd.Series) -> pd.Series:
        return (vec_id % blocks[cell]).astype("int32")

    kind = indexed.schema["vector"].dataType.simpleString()
    rows = placed.select(F.explode("cells").alias("cell"), "vec_id", "vector").select("cell", block_of("cell", "vec_id").alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = usable(queries).mapInPandas(visits, f"cell int, block int, asks boolean, vec_id bigint, vector {kind}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's rows come first, then the queries that visit it."""
        held, ids, matrix = None, [], []
        for batch in batches:
            key = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            starts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
            vec_ids, numbers = batch.column(3).to_numpy(), _matrix(batch.column(4), width)
            for start, end in zip(starts, starts[1:], strict=False):
                if start == end:
                    continue
                block, asks = tuple(key[start, :2]), key[start, 2]
                if block != held:
                    held, ids, matrix = block, [], []
                if not asks:
                    ids.append(vec_ids[start:end])
                    matrix.append(numbers[start:end])
                elif ids:
                    ids, matrix = [np.concatenate(ids)], [np.concatenate(matrix)]
                    found = zip(*rank_exactly(vec_ids[start:end], numbers[start:end], ids[0], matrix[0], k), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], ["query_id", "vec_id", "score"])

    dealt = rows.unionByName(asked).repartition("cell", "block").sortWithinPartitions("cell", "block", "asks")
    found = dealt.mapInArrow(search, FOUND).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
