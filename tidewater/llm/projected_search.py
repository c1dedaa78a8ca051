"""Approximate nearest neighbour search using Gaussian random projections and a kd-tree (Sun et al., 2014).

The Gaussian is 2-stable: after m projections, a point at distance d has a squared projected distance of d^2 times a
chi-square variable with m degrees of freedom. Candidates are read from the tree in order of projected distance and
verified. The search stops once a point as close as the k-th best would have been visited with the requested confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import lengths_to_offsets, concat_ranges
from tidewater.llm.vectors import (
    TopKCollector,
    SphereTransform,
    is_finite,
    search_in_blocks,
)

LEAF_SIZE = 64
# Each step visits a fixed number of leaves plus a fraction of the number visited so far, so long searches take few steps.
_FIRST_LEAVES, _STEP_GROWTH = 8, 0.5
_VECTORS_PER_BATCH = 1024
_ROUNDING_TOLERANCE = 1e-9


def approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    projections: int = 10,
    confidence: float = 0.95,
    seed: int = 0,
    **blocking: int,
) -> DataFrame:
    """Return the approximate top-k vectors by inner product for each query, as `query_id, rank, vec_id, score`.

    Both inputs need the columns `vec_id, embedding`; others are ignored. Each true neighbour is found with probability
    at least `confidence`, regardless of table size. Scores are exact, in double precision, and ties go to the smaller
    id. Null, empty and zero vectors are excluded, as are those with a null or non-finite component. Empty inputs
    produce no rows. For duplicate ids, mixed dimensions and `blocking`, see `search_in_blocks`.
    """
    if not 0 < confidence < 1 or projections < 1:
        raise ValueError(
            "the confidence must lie between 0 and 1, and there must be a projection"
        )
    build_index = partial(
        ProjectedIndex, projections, chi_square_quantile(confidence, projections), seed
    )
    return search_in_blocks(
        _filter_valid_vectors(queries),
        _filter_valid_vectors(vectors),
        build_index,
        k,
        **blocking,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    vectors = vectors.select("vec_id", embedding.cast("array<double>"))
    return vectors.filter(is_finite(embedding) & F.exists(embedding, lambda x: x != 0))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(x: float) -> float:
        powers = degrees_of_freedom / 2 + np.arange(int(x) + 100)
        return sum(
            math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 2.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class KdTree:
    """A kd-tree that splits at the median of the widest dimension and stores only its leaves and their bounding boxes."""

    def __init__(self, points: np.ndarray):
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= LEAF_SIZE:
                leaves.append(rows)
            else:
                axis = np.ptp(points[rows], axis=0).argmax()
                mid = len(rows) // 2
                stack += np.split(rows[np.argpartition(points[rows, axis], mid)], [mid])
        self.rows = np.concatenate(leaves)
        self._points = points[self.rows]
        self._sizes = np.array([len(leaf) for leaf in leaves])
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._lows = np.minimum.reduceat(self._points, self._starts)
        self._highs = np.maximum.reduceat(self._points, self._starts)

    def outwards(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield all points in batches of increasing distance from `query`, visiting leaves lazily.

        Each batch holds the points' indices into `rows`, their squared distances, and a lower bound on the squared
        distance of all remaining points.
        """
        deltas = np.clip(query, self._lows, self._highs) - query
        lower_bounds = np.einsum("ij,ij->i", deltas, deltas)
        leaf_order = np.argsort(lower_bounds)
        num_visited = 0
        indices = np.empty(0, np.int64)
        sq_dists = np.empty(0)
        while num_visited < len(leaf_order):
            leaves = leaf_order[
                num_visited : num_visited
                + _FIRST_LEAVES
                + int(num_visited * _STEP_GROWTH)
            ]
            num_visited += len(leaves)
            new_indices = concat_ranges(self._starts[leaves], self._sizes[leaves])
            deltas = self._points.take(new_indices, axis=0) - query
            indices = np.append(indices, new_indices)
            sq_dists = np.append(sq_dists, np.einsum("ij,ij->i", deltas, deltas))
            next_bound = (
                lower_bounds[leaf_order[num_visited]]
                if num_visited < len(leaf_order)
                else np.inf
            )
            within_bound = sq_dists <= next_bound
            yield indices[within_bound], sq_dists[within_bound], next_bound
            indices = indices[~within_bound]
            sq_dists = sq_dists[~within_bound]


class ProjectedIndex:
    """A kd-tree index over random projections of one shard's vectors, after mapping them to the unit sphere."""

    def __init__(
        self,
        projections: int,
        quantile: float,
        seed: int,
        ids: np.ndarray,
        vectors: np.ndarray,
    ):
        self._quantile = quantile
        self._sphere = SphereTransform(vectors)
        self._directions = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, projections)
        )
        self._tree = KdTree(self._sphere.points @ self._directions)
        self._ids, self._vectors = ids[self._tree.rows], vectors[self._tree.rows]
        self._rough_points = self._sphere.points[self._tree.rows, :-1].astype(
            np.float32
        )

    def search(self, query: np.ndarray, top_k: TopKCollector) -> None:
        query_norm = np.linalg.norm(query)
        unit_query = query / query_norm
        kth_sq_dist = np.inf
        for indices, sq_dists, next_bound in self._tree.outwards(
            unit_query @ self._directions[:-1]
        ):
            indices = self._within(
                indices[sq_dists <= self._quantile * kth_sq_dist],
                unit_query,
                kth_sq_dist,
            )
            # Unlike a matrix product, einsum rounds identically for equal vectors, which preserves ties.
            top_k.offer(
                self._ids[indices], np.einsum("ij,j->i", self._vectors[indices], query)
            )
            kth_sq_dist = (
                self._sphere.distances(top_k.bar, query_norm) ** 2 + _ROUNDING_TOLERANCE
            )
            if next_bound > self._quantile * kth_sq_dist:
                return

    def _within(
        self, indices: np.ndarray, unit_query: np.ndarray, max_sq_dist: float
    ) -> np.ndarray:
        """Return the candidates whose true squared distance may be within `max_sq_dist`, allowing for float32 error."""
        unit_query = unit_query.astype(np.float32)
        cosines = np.empty(len(indices), np.float32)
        for start in range(0, len(indices), _VECTORS_PER_BATCH):
            chunk = slice(start, start + _VECTORS_PER_BATCH)
            cosines[chunk] = (
                self._rough_points.take(indices[chunk], axis=0) @ unit_query
            )
        return indices[
            cosines
            >= 1 - max_sq_dist / 2 - (len(unit_query) + 4) * np.finfo(np.float32).eps
        ]
