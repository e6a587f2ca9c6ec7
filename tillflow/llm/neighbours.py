"""Approximate nearest neighbours through a low-dimensional projection.

Vectors are projected on a few random directions. The normal distribution is
stable under sums, so the squared projected distance of two vectors, over
their squared distance, follows a chi-square distribution. A kd-tree over the
projections gives out neighbours from the nearest projection on, and their
distances are computed on the vectors themselves. The search ends when a
vector nearer than the neighbours found so far would, by that distribution,
almost surely have come up already.

The vectors are split into blocks of bounded size, each with a tree of its
own. Every query is put to every block, and the nearest over all blocks win.
Queries are split as well, so a task holds one block and one part of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 8
CONFIDENCE = 0.99
LEAF_ROWS = 64
LEAVES_AT_ONCE = 8
BLOCK_ROWS = 20_000
QUERY_ROWS = 5_000


def chi_square_quantile(share: float, degrees: int = DIRECTIONS) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with chance ``share``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


@dataclass
class Tree:
    """The leaves of a kd-tree: which points each one holds, and the box around them."""

    order: np.ndarray
    first: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Tree:
    """Halve the points at the median of their widest direction until a leaf is small enough."""
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        part = points[rows]
        widest = int(np.argmax(part.max(0) - part.min(0)))
        halves = np.argpartition(part[:, widest], len(rows) // 2)
        waiting += [rows[halves[len(rows) // 2:]], rows[halves[:len(rows) // 2]]]
    order = np.concatenate(leaves)
    first = np.cumsum([0, *map(len, leaves)])
    return Tree(order, first, np.minimum.reduceat(points[order], first[:-1]),
                np.maximum.reduceat(points[order], first[:-1]))


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
           confidence: float = CONFIDENCE, seed: int = 17) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors found for each query: query ids, vector ids and distances.

    A vector with the query's own id is no candidate. Equal distances go to
    the smaller id.
    """
    directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIRECTIONS))
    points = vectors @ directions
    tree, limit = build_tree(points), chi_square_quantile(confidence)
    found = []
    for query_id, query, at in zip(query_ids, queries, queries @ directions):
        gap = np.maximum(np.maximum(tree.low - at, at - tree.high), 0)
        nearest = (gap ** 2).sum(1)
        # Equal vectors can differ by rounding once they are projected.
        rounding = 1e-12 * float(at @ at)
        best_ids, best = np.zeros(0, ids.dtype), np.zeros(0)
        reach = np.inf
        leaves = np.argsort(nearest, kind="stable")
        for i in range(0, len(leaves), LEAVES_AT_ONCE):
            near = [leaf for leaf in leaves[i:i + LEAVES_AT_ONCE] if nearest[leaf] <= reach]
            if not near:
                break
            rows = np.concatenate([tree.order[tree.first[leaf]:tree.first[leaf + 1]] for leaf in near])
            rows = rows[(((points[rows] - at) ** 2).sum(1) <= reach) & (ids[rows] != query_id)]
            if not len(rows):
                continue
            best = np.concatenate([best, np.sqrt(((vectors[rows] - query) ** 2).sum(1))])
            best_ids = np.concatenate([best_ids, ids[rows]])
            keep = np.lexsort((best_ids, best))[:k]
            best_ids, best = best_ids[keep], best[keep]
            if len(best) == k:
                reach = limit * float(best[-1]) ** 2 + rounding
        found.append((np.full(len(best), query_id), best_ids, best))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (ids[:0], ids[:0], np.zeros(0))


def usable(vector: F.Column) -> F.Column:
    """Whether a vector can take part: it has a direction, and every component is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS,
                       query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` by Euclidean distance, for each of ``queries``.

    Both tables need ``vec_id``, which tells their rows apart, and
    ``embedding``. Returns ``query_id``, ``rank`` from 1 on, ``vec_id`` and
    ``score``, the distance. Vectors that are not :func:`usable`, and rows
    without an id, take no part. Only vectors of the query's length are
    compared with it. Where there are fewer than ``k``, all are returned.
    """
    vectors, queries = (t.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("length")) for t in (vectors, queries))
    blocks = max(1, -(-vectors.count() // block_rows))
    parts = max(1, -(-queries.count() // query_rows))

    def number(n: int, name: str) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)

    def every(n: int, name: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    tiles = vectors.select("*", F.lit(False).alias("asks"), number(blocks, "block"), every(parts, "part")).union(
        queries.select("*", F.lit(True).alias("asks"), every(blocks, "block"), number(parts, "part")))

    def find(tile: pa.Table) -> pa.Table:
        ids, asks = tile["id"].to_numpy(), tile["asks"].to_numpy()
        matrix = tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
        return pa.table(dict(zip(("query_id", "vec_id", "score"),
                                 search(ids[~asks], matrix[~asks], ids[asks], matrix[asks], k))))

    found = tiles.groupBy("length", "block", "part").applyInArrow(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
