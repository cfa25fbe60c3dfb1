"""Exact maximum inner product search with ball trees (Ram and Gray, 2012).

For a query ``q``, ``q . centre + |q| * radius`` is an upper bound on the score of any vector in a
ball. Each shard is indexed by a ball tree, which a block of queries traverses best-first, by
highest bound. A query prunes any node whose bound is below its k-th best score. That score is
shared across shards (see :mod:`terracetalk.llm.tiles`).
"""

from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.llm.tiles import (
    Hits,
    SearchMethod,
    Tile,
    TilingConfig,
    filter_finite_vectors,
    search_in_tiles,
)

NO_SCORE = np.int64(np.iinfo(np.int64).min)
LARGEST_SCORE = np.iinfo(np.int64).max
# Relative padding on each radius, so that rounding never excludes a vector on the boundary.
ROUNDING_MARGIN = 1e-9


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    leaf_size: int = 128,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantised to ``floor(scale * x)``, so scores are exact integers that saturate at 64 bits.
    Ties are broken by lowest id, and a query never matches its own id. Rows with a null id or
    vector, or a null or non-finite component, are dropped. Duplicate ids count once, and a query
    with fewer than ``k`` candidates of the same dimension returns all of them.
    """
    quantised = F.transform("embedding", lambda x: F.floor(x * scale))
    vectors, queries = (
        filter_finite_vectors(df).withColumn("embedding", quantised)
        for df in (vectors, queries)
    )
    method = SearchMethod(
        partial(search_tile, leaf_size=leaf_size), NO_SCORE, highest_first=True
    )
    return search_in_tiles(vectors, queries, k, method, tiling)


@dataclass(frozen=True)
class Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]


def build_tree(points: np.ndarray, rows: np.ndarray, leaf_size: int) -> Ball:
    """Recursively bisect ``rows`` on the axis between two distant pivots, down to ``leaf_size``."""
    members = points[rows]
    centre = members.mean(axis=0)
    distances = np.linalg.norm(members - centre, axis=1)
    radius = distances.max() + ROUNDING_MARGIN * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(rows) <= leaf_size:
        return Ball(rows, centre, radius, ())
    left_pivot = members[distances.argmax()]
    right_pivot = members[np.linalg.norm(members - left_pivot, axis=1).argmax()]
    halves = np.array_split(rows[np.argsort(members @ (right_pivot - left_pivot))], 2)
    return Ball(
        rows,
        centre,
        radius,
        tuple(build_tree(points, half, leaf_size) for half in halves),
    )


def search_tile(tile: Tile, k: int, leaf_size: int) -> Hits:
    search = BranchAndBound(tile, k)
    search.run(build_tree(search.points, np.arange(len(tile.ids)), leaf_size))
    is_hit = search.best_scores != NO_SCORE
    return np.nonzero(is_hit)[0], search.best_rows[is_hit], search.best_scores[is_hit]


class BranchAndBound:
    """Running top-k search state for each query in a tile. ``query_rows`` holds query indices."""

    def __init__(self, tile: Tile, k: int) -> None:
        self.tile = tile
        self.points = tile.vectors.astype(float)
        self.queries = tile.queries.astype(float)
        self.norms = np.linalg.norm(self.queries, axis=1)
        score_bound = self.norms.max() * np.linalg.norm(self.points, axis=1).max()
        self.exact_in_doubles = score_bound < 2**52
        self.best_scores = np.full((len(self.queries), k), NO_SCORE)
        self.best_rows = np.zeros((len(self.queries), k), np.int64)
        self.to_beat = tile.shared_scores.copy()
        self.first_leaf = np.full(len(self.queries), -1)

    def run(self, root: Ball) -> None:
        all_query_rows = np.arange(len(self.queries))
        self._dive(root, all_query_rows)
        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                root,
                all_query_rows,
                self._bounds(root, all_query_rows),
            )
        ]
        while heap:
            _, _, node, query_rows, bounds = heappop(heap)
            # A node whose bound equals the k-th score may still contain a tie with a lower id.
            query_rows = query_rows[bounds >= self.to_beat[query_rows]]
            if not len(query_rows):
                continue
            if not node.children:
                self._scan(
                    node, query_rows[self.first_leaf[query_rows] != node.rows[0]]
                )
            for child in node.children:
                bounds = self._bounds(child, query_rows)
                heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, query_rows, bounds)
                )

    def _dive(self, node: Ball, query_rows: np.ndarray) -> None:
        """Seed each query's top k by greedily following its higher-bound child down to a leaf."""
        if not node.children:
            self.first_leaf[query_rows] = node.rows[0]
            self._scan(node, query_rows)
        elif len(query_rows):
            left, right = node.children
            goes_left = self._bounds(left, query_rows) >= self._bounds(
                right, query_rows
            )
            self._dive(left, query_rows[goes_left])
            self._dive(right, query_rows[~goes_left])

    def _bounds(self, node: Ball, query_rows: np.ndarray) -> np.ndarray:
        bounds = (
            self.queries[query_rows] @ node.centre
            + self.norms[query_rows] * node.radius
        )
        return np.maximum(bounds, NO_SCORE)

    def _scan(self, leaf: Ball, query_rows: np.ndarray) -> None:
        scores = self._scores(query_rows, leaf.rows)
        scores[self.tile.query_ids[query_rows, None] == self.tile.ids[leaf.rows]] = (
            NO_SCORE
        )
        scores[scores < self.to_beat[query_rows, None]] = NO_SCORE
        has_candidates = (scores != NO_SCORE).any(axis=1)
        query_rows = query_rows[has_candidates]
        scores = scores[has_candidates]
        rows = np.hstack(
            [self.best_rows[query_rows], np.broadcast_to(leaf.rows, scores.shape)]
        )
        scores = np.hstack([self.best_scores[query_rows], scores])
        top_k = np.lexsort((rows, ~scores))[:, : self.best_rows.shape[1]]
        self.best_rows[query_rows] = np.take_along_axis(rows, top_k, axis=1)
        self.best_scores[query_rows] = np.take_along_axis(scores, top_k, axis=1)
        self.to_beat[query_rows] = np.maximum(
            self.to_beat[query_rows], self.best_scores[query_rows, -1]
        )

    def _scores(self, query_rows: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.exact_in_doubles:
            return (self.queries[query_rows] @ self.points[rows].T).astype(np.int64)
        exact_scores = (
            self.tile.queries[query_rows].astype(object)
            @ self.tile.vectors[rows].astype(object).T
        )
        return exact_scores.clip(-LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)
