"""Top-k inner-product search in blocks: each task indexes one shard of the vectors for one block of the queries."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import store

ROWS_PER_SHARD = 65_536
QUERIES_PER_BLOCK = 16_384
# Minimum number of queries that justifies rebuilding a shard's index on another core.
MIN_QUERIES_PER_BLOCK = 128


class VectorIndex(Protocol):
    """An index over the vectors of one shard."""

    def search(self, query: np.ndarray, top_k: TopKCollector) -> None:
        """Submit every candidate neighbour of `query` to `top_k`."""


class TopKCollector:
    """Collects the k highest scores, breaking ties by smaller id and excluding the query's own id."""

    def __init__(self, k: int, query_id: int, score_type: np.dtype):
        self.k, self._own_id = k, query_id
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, score_type)

    @property
    def bar(self) -> float:
        """The minimum score required to enter the top k."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> bool:
        """Merge candidates that meet the minimum score into the top k, and return whether any met it."""
        (candidates,) = (scores >= self.bar).nonzero()
        if not len(candidates):
            return False
        candidates = candidates[ids[candidates] != self._own_id]
        ids = np.append(self.ids, ids[candidates])
        scores = np.append(self.scores, scores[candidates])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        return True


class SphereTransform:
    """Reduces maximum inner-product search to nearest neighbour search (Neyshabur and Srebro, 2015).

    Vectors are scaled by the maximum norm and given an extra coordinate that places them on the unit sphere. Queries
    are normalised to unit length. A higher inner product then corresponds to a smaller distance from the query.
    """

    def __init__(self, vectors: np.ndarray):
        self._longest = np.linalg.norm(vectors, axis=1).max() or 1.0
        scaled = vectors / self._longest
        self.points = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        )

    def distances(self, scores: np.ndarray | float, query_norm: float) -> np.ndarray:
        """Convert inner-product scores to Euclidean distances from the query in the transformed space."""
        return np.sqrt(np.maximum(2 - scores * (2 / self._longest / query_norm), 0))


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite components."""
    return (F.array_size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )


def search_in_blocks(
    queries: DataFrame,
    vectors: DataFrame,
    build_index: Callable[[np.ndarray, np.ndarray], VectorIndex],
    k: int,
    shard_rows: int = ROWS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top-k vectors as `query_id, rank, vec_id, score`, given two tables of `vec_id, embedding`.

    Both inputs are hash-partitioned by id, so identical vectors do not cause skew. `build_index` receives a shard's
    ids and vectors. Each query is searched against all vectors of the same dimension, except the one with its own id.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the lexicographically smallest embedding.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = store(_dedup_by_id(queries), "queries")
    vectors = store(_dedup_by_id(vectors), "vectors")
    num_queries = queries.count()
    num_shards = max(1, ceil(vectors.count() / shard_rows))
    cores_per_shard = min(
        vectors.sparkSession.sparkContext.defaultParallelism // num_shards,
        num_queries // MIN_QUERIES_PER_BLOCK,
    )
    num_blocks = max(1, ceil(num_queries / block_queries), cores_per_shard)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_block.num_rows or not shard.num_rows:
            return pa.table({})
        index = build_index(*_to_matrix(shard))
        results = []
        for query_id, query in zip(*_to_matrix(query_block)):
            top_k = TopKCollector(k, query_id, query.dtype)
            index.search(query, top_k)
            results.append((np.full(len(top_k.ids), query_id), top_k.ids, top_k.scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    query_groups = _group_by_shard_and_block(
        queries,
        _explode_range(num_shards),
        _hash_bucket_by_id(num_blocks),
        num_shards,
        num_blocks,
    )
    vector_groups = _group_by_shard_and_block(
        vectors,
        _hash_bucket_by_id(num_shards),
        _explode_range(num_blocks),
        num_shards,
        num_blocks,
    )
    score_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search_shard, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _dedup_by_id(vectors: DataFrame) -> DataFrame:
    grouped = vectors.filter("vec_id IS NOT NULL").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.min("embedding").alias("embedding"))


def _hash_bucket_by_id(num_buckets: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_buckets))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _group_by_shard_and_block(
    df: DataFrame, shard: Column, block: Column, num_shards: int, num_blocks: int
) -> GroupedData:
    """Assign each (shard, block) pair its own partition, and group the rows within it by embedding dimension."""
    df = df.select(
        "*",
        shard.alias("shard"),
        block.alias("block"),
        F.array_size("embedding").alias("dimensions"),
    )
    df = df.withColumn("cell", F.col("shard") * num_blocks + F.col("block"))
    return df.repartitionById(num_shards * num_blocks, "cell").groupBy(
        "cell", "dimensions"
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and embedding matrix sorted by id, so a retried task builds the same index."""
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
