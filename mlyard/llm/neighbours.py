"""Nearest vectors by cosine, found with vantage-point trees.

The vectors are dealt into shards, each with a tree of its own. A tree picks a
vector as vantage point and puts the closer half of the others on its inner side,
the farther half on its outer side, and so on down to leaves. A search goes down
the nearer side first. It then enters the other side only if that side's border
is within reach of the worst neighbour found so far: by the triangle inequality
nothing beyond can be nearer. Distances between unit vectors are used, because
they obey that inequality and order vectors as the cosine does.

``relax`` shrinks the reach. At 1 the search is exact; a larger factor skips more
branches and may miss neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.llm.common import table

#: Numbers in the vectors of one shard, and in the queries that meet it in one task.
SHARD_VALUES = 1 << 22
#: Vectors of a leaf are compared with all queries that reach it in one matrix product.
LEAF = 2048
#: Above the rounding errors of cosines.
ROUNDING = 1e-12
#: Reach of the branches that are searched, see above.
RELAX = 1.0


@dataclass
class Node:
    """A leaf holds rows; an inner node holds its vantage point, the border distance and two sides."""

    rows: slice
    point: np.ndarray | None = None
    border: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2.0 - 2.0 * cosines, 0.0))


def grow(unit: np.ndarray, order: np.ndarray, low: int, high: int) -> Node:
    """The tree over ``order[low:high]``; rows are reordered so that each leaf is one slice."""
    rows = order[low:high]
    if len(rows) <= LEAF:
        return Node(slice(low, high))
    # Of two vectors far from each other, the second sees the others at more different distances.
    point = unit[rows[np.argmin(unit[rows] @ unit[rows[0]])]]
    away = distances(unit[rows] @ point)
    half = len(rows) // 2
    by_distance = np.argpartition(away, half)
    order[low:high] = rows[by_distance]
    border = float(away[by_distance[half]])
    return Node(slice(low, high), point, border, grow(unit, order, low, low + half), grow(unit, order, low + half, high))


class Tree:
    """A tree over the rows of one shard; equal vectors are stored once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.k = k
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], vectors[by_id] + 0.0  # no negative zeros
        _, first, kind = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        unit = vectors[first] / np.linalg.norm(vectors[first], axis=1, keepdims=True)
        order = np.arange(len(first))
        self.root = grow(unit, order, 0, len(order))
        self.unit = unit[order]
        # Of equal vectors only the k + 1 smallest ids can be among k neighbours, the query itself left out.
        place = np.argsort(order)[kind]
        grouped = np.argsort(place, kind="stable")
        starts = np.searchsorted(place[grouped], np.arange(len(order)))
        turn = np.arange(len(ids)) - starts[place[grouped]]
        self.copies = np.full((len(order), min(k + 1, int(turn.max()) + 1)), -1, np.int64)
        few = turn < self.copies.shape[1]
        self.copies[place[grouped[few]], turn[few]] = grouped[few]
        self.ids, self.vectors = ids, vectors

    def search(self, ids: np.ndarray, vectors: np.ndarray, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k best for each query, best first; missing ones have row -1."""
        self.asked, self.queries, self.relax = ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), relax
        self.best = np.full((len(ids), self.k), -np.inf)
        self.rows = np.full((len(ids), self.k), -1, np.int64)
        self.visit(self.root, np.arange(len(ids)))
        return self.rows, self.best

    def visit(self, node: Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.point is None:
            self.compare(node.rows, who)
            return
        away = distances(self.queries[who] @ node.point)
        near = away < node.border
        self.visit(node.inner, who[near])
        self.visit(node.outer, who[~near])
        reach = distances(self.best[who, -1]) / self.relax + np.sqrt(ROUNDING)  # a distance is the root of a difference of cosines
        other = np.abs(away - node.border) <= reach
        self.visit(node.outer, who[near & other])
        self.visit(node.inner, who[~near & other])

    def compare(self, rows: slice, who: np.ndarray) -> None:
        """Merge the vectors of a leaf into the best of the queries ``who``."""
        cosines = self.queries[who] @ self.unit[rows].T
        better = cosines.max(axis=1) >= self.best[who, -1] - ROUNDING
        if not better.any():
            return
        who, cosines = who[better], cosines[better]
        most = min(self.k + 1, cosines.shape[1])
        top = np.argpartition(-cosines, most - 1, axis=1)[:, :most] if most < cosines.shape[1] else np.tile(np.arange(most), (len(who), 1))
        found = self.copies[rows][top].reshape(len(who), -1)
        score = np.repeat(np.take_along_axis(cosines, top, 1), self.copies.shape[1], axis=1)
        score[(found < 0) | (self.ids[found] == self.asked[who][:, None])] = -np.inf
        found = np.concatenate([self.rows[who], found], axis=1)
        score = np.concatenate([self.best[who], score], axis=1)
        found[np.isneginf(score)] = -1
        order = np.lexsort((self.ids[found], -score), axis=1)[:, : self.k]
        self.best[who] = np.take_along_axis(score, order, 1)
        self.rows[who] = np.take_along_axis(found, order, 1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = RELAX) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries``, as (query_id, rank, vec_id, score).

    Both have the columns id (long, each value once) and vector (array of float
    or double). ``score`` is the cosine in double precision; of equal ones the smaller id comes
    first. A row is no neighbour of the query with its own id. Vectors that are
    null or zero or hold a null, NaN or infinity take no part, and vectors of different length are
    never compared. A query with fewer than ``k`` candidates gets all of them.

    Vectors are dealt to shards by a hash of their id, queries go to every
    shard in groups, and the best of the shards are merged. ``SHARD_VALUES``
    bounds both sides of a task. Each table is read twice, first to count it.
    """
    width = F.size("vector").alias("width")
    known, asked = (df.where(usable(F.col("vector"))).select("id", "vector", width) for df in (vectors, queries))
    parts = lambda df, name: df.groupBy("width").agg(F.ceil(F.count("*") * F.col("width") / SHARD_VALUES).cast("int").alias(name))
    grid = parts(known, "shards").join(parts(asked, "groups"), "width")  # one row for each vector length
    deal = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = known.join(F.broadcast(grid), "width").select("width", deal(F.col("shards")).alias("shard"), every("groups").alias("group"), "id", "vector")
    right = asked.join(F.broadcast(grid), "width").select("width", every("shards").alias("shard"), deal(F.col("groups")).alias("group"), F.col("id").alias("query_id"), F.col("vector").alias("wanted"))
    keys = ["width", "shard", "group"]

    def matrix(ids: pa.ChunkedArray, points: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        ids = ids.to_numpy()
        points = points.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        # Halved or doubled until all are below 1, which keeps angles exactly and squares in range.
        return ids, np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])

    def search(shard: pa.Table, group: pa.Table) -> pa.Table:
        if not len(shard) or not len(group):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (ids, points), (who, wanted) = matrix(shard["id"], shard["vector"]), matrix(group["query_id"], group["wanted"])
        tree = Tree(ids, points, k)
        rows, _ = tree.search(who, wanted, relax)
        q, place = np.nonzero(rows >= 0)
        a, b = wanted[q], tree.vectors[rows[q, place]]
        # The same sum for equal vectors, wherever they stand, so that ties are ties.
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        return pa.table({"query_id": who[q], "vec_id": tree.ids[rows[q, place]], "score": score})

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)  # k from each shard
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
    return ranked.select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.s")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth one."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("id % 50 = 0"))
