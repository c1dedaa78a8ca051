"""Exact top-k search by integer inner product using M-trees (Ciaccia, Patella and Zezula, 1997).

Each entry in a node (page) stores a vector and its distance to the node's routing object. Entries in internal nodes
also store a child node and its covering radius. By the triangle inequality, the stored distances allow entries to be
pruned before they are scored. Nodes are visited best-first, in order of their lower bound.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.vectors import (
    TopKCollector,
    SphereTransform,
    is_finite,
    search_in_blocks,
)

NODE_CAPACITY = 512
# Limiting the squared norm guarantees that inner products fit in 64 bits.
MAX_SQUARED_NORM = 2.0**62
# Much larger than the floating-point error of distances on the unit sphere, so rounding never prunes a tie.
_ROUNDING_TOLERANCE = 1e-5


def exact_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: int = 256,
    **blocking: int,
) -> DataFrame:
    """Return each query's top-k integer inner products as `query_id, rank, vec_id, score`. Ties go to the smaller id.

    Both inputs need the columns `vec_id, embedding`; others are ignored. Each element x is quantised to
    floor(scale * x). Vectors are dropped if they are null or empty, contain a null or non-finite element, or have too
    large a norm for 64-bit scores. Zero vectors are kept and always score 0. Empty inputs return no rows. See
    `search_in_blocks` for duplicate ids, mixed dimensions and `blocking`.
    """
    return search_in_blocks(
        _quantise_vectors(queries, scale),
        _quantise_vectors(vectors, scale),
        MTree,
        k,
        **blocking,
    )


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    squared_norm = (
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x) * float(scale) ** 2
    )
    valid_vectors = vectors.filter(
        is_finite(vector) & (squared_norm <= MAX_SQUARED_NORM)
    )
    return valid_vectors.select(
        "vec_id", F.transform(vector, lambda x: F.floor(x * scale)).alias("embedding")
    )


@dataclass(frozen=True)
class MTreeNode:
    """The entries of one M-tree node. Leaf nodes have no children and zero radii."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list[MTreeNode]


class MTree:
    """A bulk-loaded M-tree over one shard's integer vectors, using Euclidean distance after `SphereTransform`."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_entries: int = NODE_CAPACITY
    ):
        self._ids = ids
        self._vectors = vectors
        self._page_entries = page_entries
        self._sphere = SphereTransform(vectors)
        self._random = np.random.default_rng(0)
        self.root = self._page(np.arange(len(ids)), parent=None)

    def _distances(self, indices: np.ndarray, pivot: int | None) -> np.ndarray:
        points = self._sphere.points
        return (
            np.zeros(len(indices))
            if pivot is None
            else np.linalg.norm(points[indices] - points[pivot], axis=1)
        )

    def _page(self, indices: np.ndarray, parent: int | None) -> MTreeNode:
        radii, children = np.zeros(len(indices)), []
        if len(indices) > self._page_entries:
            groups = self._groups(indices)
            indices = np.array([pivot for pivot, _ in groups])
            radii = np.array(
                [self._distances(members, pivot).max() for pivot, members in groups]
            )
            children = [self._page(members, pivot) for pivot, members in groups]
        return MTreeNode(
            self._ids[indices],
            self._vectors[indices],
            self._distances(indices, parent),
            radii,
            children,
        )

    def _groups(self, indices: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Sample random pivots (routing objects) and partition the vectors by nearest pivot.

        Duplicate vectors all map to the same pivot, so fall back to an even split if the groups are heavily skewed.
        """
        points = self._sphere.points
        pivots = self._random.choice(
            indices,
            min(self._page_entries, len(indices) // self._page_entries + 1),
            replace=False,
        )
        chunks = np.array_split(indices, len(pivots))
        nearest = np.concatenate(
            [(points[chunk] @ points[pivots].T).argmax(axis=1) for chunk in chunks]
        )
        sizes, indices = (
            np.bincount(nearest, minlength=len(pivots)),
            indices[np.argsort(nearest, kind="stable")],
        )
        if sizes.max() > 0.9 * len(indices):
            return [
                (members[0], members)
                for members in np.array_split(indices, len(pivots))
            ]
        groups = zip(pivots, np.split(indices, np.cumsum(sizes)))
        return [(pivot, members) for pivot, members in groups if len(members)]

    def search(self, query: np.ndarray, top_k: TopKCollector) -> None:
        query_norm = np.linalg.norm(query)
        if not query_norm:
            top_k.offer(self._ids, np.zeros(len(self._ids), np.int64))
            return
        tie_breaker, search_radius = count(), np.inf
        queue = [(0.0, next(tie_breaker), self.root, 0.0)]
        while queue and queue[0][0] <= search_radius:
            _, _, node, parent_distance = heapq.heappop(queue)
            (entries,) = (
                np.abs(node.parent_distances - parent_distance) - node.radii
                <= search_radius
            ).nonzero()
            scores = node.vectors.take(entries, axis=0) @ query
            if node.children:
                distances = self._sphere.distances(scores, query_norm)
                lower_bounds = distances - node.radii[entries]
                for entry, distance, lower_bound in zip(
                    entries.tolist(), distances.tolist(), lower_bounds.tolist()
                ):
                    if lower_bound <= search_radius:
                        heapq.heappush(
                            queue,
                            (
                                lower_bound,
                                next(tie_breaker),
                                node.children[entry],
                                distance,
                            ),
                        )
            elif top_k.offer(node.ids[entries], scores):
                search_radius = (
                    self._sphere.distances(top_k.bar, query_norm) + _ROUNDING_TOLERANCE
                )
