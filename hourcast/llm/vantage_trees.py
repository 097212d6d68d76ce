"""Nearest neighbours by largest inner product with vantage-point trees.

Vectors are dealt into shards; each shard builds a tree in which every node
splits its vectors by their distance to one of them, the vantage point. One
extra component makes all vectors of a shard equally long, so that the nearest
in distance is the one with the largest inner product. By the triangle
inequality a query can skip the side of a node that lies farther away than its
current answers; ``relaxation`` widens what is skipped. At 1 the search is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.vector_blocks import best_in_blocks, usable

SHARD_VECTORS = 16_384
LEAF_VECTORS = 256
RELAXATION = 1.25


class VantageTree:
    """A tree over the rows of ``points``; leaves are searched with one matrix product."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_VECTORS):
        self.points, self.leaf = points, leaf
        self.root = self._built(np.arange(len(points)))

    def _built(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        vantage = self.points[rows[0]]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        border = float(np.median(distance))
        near = distance <= border
        if near.all():
            return rows
        return vantage, border, self._built(rows[near]), self._built(rows[~near])

    def nearest(self, queries: np.ndarray, k: int, relaxation: float) -> np.ndarray:
        """Rows of the ``k`` nearest points of each query, -1 where there are fewer."""
        self.rows = np.full((len(queries), k), -1)
        self.squares = np.full((len(queries), k), np.inf)
        self.queries, self.relaxation = queries, relaxation
        self._search(self.root, np.arange(len(queries)))
        return self.rows

    def _search(self, node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if isinstance(node, np.ndarray):
            points, queries = self.points[node], self.queries[asked]
            squares = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * queries @ points.T
            squares = np.hstack([self.squares[asked], squares])
            rows = np.hstack([self.rows[asked], np.broadcast_to(node, (len(asked), len(node)))])
            best = np.argpartition(squares, self.rows.shape[1] - 1, axis=1)[:, : self.rows.shape[1]]
            self.squares[asked] = np.take_along_axis(squares, best, axis=1)
            self.rows[asked] = np.take_along_axis(rows, best, axis=1)
            return
        vantage, border, near, far = node
        beyond = np.linalg.norm(self.queries[asked] - vantage, axis=1) - border
        inside = beyond <= 0
        self._search(near, asked[inside])
        self._search(far, asked[~inside])
        # A hair of slack keeps rounding from skipping a point at exactly the reach.
        reach = np.sqrt(np.maximum(self.squares[asked].max(axis=1), 0)) / self.relaxation + 1e-9
        crosses = np.abs(beyond) <= reach
        self._search(far, asked[inside & crosses])
        self._search(near, asked[~inside & crosses])


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row-wise inner products, summed in component order so that equal vectors score equally."""
    total = np.zeros(len(left))
    for a, b in zip(left.T, right.T):
        total += a * b
    return total


class Shard:
    """A tree over one shard's vectors, built once for all queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        # Equal vectors are one point of the tree, which stands for its smallest ids.
        distinct, group = np.unique(self.vectors, axis=0, return_inverse=True)
        self.by_group = np.argsort(group.ravel(), kind="stable")
        self.sizes = np.bincount(group.ravel())
        squares = (distinct**2).sum(axis=1)
        self.tree = VantageTree(np.hstack([distinct, np.sqrt(squares.max() - squares)[:, None]]))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float):
        """The ``k`` best other vectors for each query, as query ids, ids and inner products."""
        ids, vectors, by_group, sizes = self.ids, self.vectors, self.by_group, self.sizes
        queries = queries.astype(np.float64)
        first = np.cumsum(sizes) - sizes
        found = self.tree.nearest(np.hstack([queries, np.zeros((len(queries), 1))]), min(k + 1, len(sizes)), relaxation)

        query, at = np.nonzero(found >= 0)
        point = found[query, at]
        copies = np.minimum(sizes[point], k + 1)
        start = np.repeat(first[point] - (np.cumsum(copies) - copies), copies)
        row = by_group[start + np.arange(copies.sum())]
        query = np.repeat(query, copies)
        other = ids[row] != query_ids[query]
        row, query = row[other], query[other]
        scores = inner_products(queries[query], vectors[row])
        order = np.lexsort([ids[row], -scores, query])
        query, row, scores = query[order], row[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query_ids[query][rank < k], ids[row][rank < k], scores[rank < k]


def nearest_vectors(
    vectors: DataFrame, every: int = 20, k: int = 20, relaxation: float = RELAXATION, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors of each vector whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id and a vector is not
    its own neighbour. Null and zero vectors and those holding null or
    non-finite components take no part. Rows that repeat an id count once,
    vectors only meet vectors of the same length, other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable("vector", allow_zero=False))

    def prepare(ids, found):
        shard = Shard(ids, found)
        return lambda query_ids, queries: shard.nearest(query_ids, queries, k, relaxation)

    return best_in_blocks(rows, F.col("id") % every == 0, prepare, "double", k, SHARD_VECTORS)
