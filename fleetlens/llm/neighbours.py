"""Nearest neighbours by inner product, from one vantage-point tree per shard.

Vectors of a shard get one more component that makes them equally long; then
the largest inner product with a query is the smallest distance to it, and the
triangle inequality holds. Each node keeps the distances from its vantage point
to the vectors on either side. A side is skipped when ``factor`` times the least
distance it can hold exceeds that of the worst neighbour kept: factor 1 gives
exact results, a larger one visits less.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

SHARD_ROWS = 16_384
LEAF_ROWS = 256
#: Queries compared with a shard at once.
QUERY_ROWS = 1024
FACTOR = 1.5


@dataclass
class Node:
    """A range of rows; inner nodes split it at ``middle`` by distance from ``point``."""

    start: int
    end: int
    point: np.ndarray | None = None
    middle: int = 0
    #: Least and largest distance from the point on the near and on the far side.
    near: tuple[float, float] = (0.0, 0.0)
    far: tuple[float, float] = (0.0, 0.0)
    sides: tuple[Node, Node] | None = None


class VantageTree:
    """A search tree over the rows of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        once = np.concatenate(([True], ids[1:] != ids[:-1]))  # an id that repeats counts with its smallest vector
        ids, vectors = ids[once], vectors[once]
        # of equal vectors only those with the smallest ids can be among the nearest
        _, group = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, group.ravel()))
        runs = group.ravel()[order]
        place = np.arange(len(runs)) - np.searchsorted(runs, runs)
        order = np.sort(order[place <= keep])
        self.ids, self.vectors = ids[order], vectors[order]
        lengths = (self.vectors ** 2).sum(1)
        self.square = float(lengths.max())
        self.spare = np.sqrt(np.maximum(self.square - lengths, 0))
        self.random = np.random.default_rng(5)
        self.root = self._build(0, len(order))

    def _build(self, start: int, end: int) -> Node:
        if end - start <= LEAF_ROWS:
            return Node(start, end)
        at = int(self.random.integers(start, end))
        point = np.append(self.vectors[at], self.spare[at])
        product = self.vectors[start:end] @ point[:-1] + self.spare[start:end] * point[-1]
        distance = np.sqrt(np.maximum(2 * self.square - 2 * product, 0))
        order = np.argsort(distance, kind="stable")
        for column in (self.ids, self.vectors, self.spare):
            column[start:end] = column[start:end][order]
        distance, half = distance[order], (end - start) // 2
        return Node(start, end, point, start + half, (distance[0], distance[half - 1]), (distance[half], distance[-1]),
                    (self._build(start, start + half), self._build(start + half, end)))

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of up to ``count`` nearest rows for each query; missing ones have -inf."""
        squares = (queries ** 2).sum(1) + self.square
        best = np.full((len(queries), count), -np.inf)
        found = np.full((len(queries), count), np.iinfo(np.int64).max)

        def visit(node: Node, who: np.ndarray) -> None:
            if not len(who):
                return
            if node.sides is None:
                compare(node, who)
                return
            distance = np.sqrt(np.maximum(squares[who] - 2 * (queries[who] @ node.point[:-1]), 0))
            close = distance <= (node.near[1] + node.far[0]) / 2
            visit(node.sides[0], who[close])
            visit(node.sides[1], who[~close])
            for side, others, (least, most) in ((1, close, node.far), (0, ~close, node.near)):
                rest, away = who[others], distance[others]
                worst = np.sqrt(np.maximum(squares[rest] - 2 * best[rest, -1], 0))
                bound = np.maximum(least - away, away - most)
                visit(node.sides[side], rest[factor * bound <= worst + 1e-9])

        def compare(node: Node, who: np.ndarray) -> None:
            own = self.ids[node.start:node.end]
            # einsum adds in the same order for every pair, so equal vectors tie exactly
            products = np.einsum("ik,jk->ij", queries[who], self.vectors[node.start:node.end])
            products[ids[who][:, None] == own] = -np.inf
            better = products.max(1) >= best[who, -1]
            who, products = who[better], products[better]
            scores = np.concatenate((best[who], products), axis=1)
            names = np.concatenate((found[who], np.broadcast_to(own, products.shape)), axis=1)
            order = np.lexsort((names, -scores), axis=1)[:, :count]
            best[who], found[who] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)

        visit(self.root, np.arange(len(queries)))
        return found, best


def usable(vector: Column) -> Column:
    """False for vectors that are null, zero, or hold null or non-finite components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_shards(count: int, factor: float):
    """Rows arrive by shard, vectors before queries: a task holds one shard and one batch of queries."""
    names = ["query_id", "vec_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, gathered, tree = None, [], None
        for batch in batches:
            shards, asked = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            ids = batch.column(2).to_numpy()
            lists = batch.column(3)
            vectors = lists.flatten().to_numpy().reshape(len(batch), -1)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asked.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if shards[a] != shard:
                    shard, gathered, tree = shards[a], [], None
                if not asked[a]:
                    gathered.append((ids[a:b], vectors[a:b]))
                    continue
                if tree is None and gathered:
                    tree, gathered = VantageTree(*map(np.concatenate, zip(*gathered)), count), []
                for at in range(a, b, QUERY_ROWS) if tree else ():
                    span = slice(at, min(b, at + QUERY_ROWS))
                    found, best = tree.search(ids[span], vectors[span], count, factor)
                    held = np.isfinite(best)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[span], held.sum(1))), pa.array(found[held]), pa.array(best[held])], names=names)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, factor: float = FACTOR) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` rows of ``vectors`` with the
    largest inner product with each row of ``queries``, its own id left out.

    Both have ``vec_id`` and ``embedding``, of one length. Vectors that are
    null, zero or not finite take no part. Ties go to the smaller vec_id. An id
    that repeats counts once, with its smallest vector. Every shard is searched
    for every query, so queries are a stated set, not all rows.
    """
    def ready(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))

    known = ready(vectors)
    shards = known.count() // SHARD_ROWS + 1
    asked = ready(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = known.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asked"), "*").union(
        asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))), F.lit(True), "*"))
    found = (rows.repartition(shards, "shard").sortWithinPartitions("shard", "asked")
             .mapInArrow(_search_shards(count, factor), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
