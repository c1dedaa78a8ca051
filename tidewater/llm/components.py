"""Connected components of an edge list using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import store

MAX_LINKS_IN_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, max_links_in_task: int = MAX_LINKS_IN_TASK
) -> DataFrame:
    """Return a `node, component` row for each node in the `one, other` edge list.

    Each component is identified by one of its node IDs. Every iteration merges each node into its lowest-hash
    neighbour, shrinking the graph by a constant factor. This needs only aggregations and joins, so there is no limit
    on node degree. Before each iteration, every task reduces its local edges to star graphs in chunks of
    `max_links_in_task`. Iteration stops when no edges remain.
    """
    # Materialize the input: it often comes from a Python UDF, and chaining another would need two workers per core.
    edges_df = store(edges_df.select("one", "other"), "links")
    node_mappings = []
    while not node_mappings or not edges_df.isEmpty():
        edges_df = store(
            _build_star_edges(edges_df, len(node_mappings), max_links_in_task), "stars"
        )
        node_mappings.append(
            store(
                _find_min_neighbours(edges_df, seed=len(node_mappings)), "merged-nodes"
            )
        )
        edges_df = store(_contract_edges(edges_df, node_mappings[-1]), "links")
    components_df = node_mappings.pop()
    for mapping_df in reversed(node_mappings):
        components_df = store(
            _relabel_components(mapping_df, components_df), "components"
        )
    return components_df


def add_edges(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Incrementally update components with edges whose endpoints are existing component IDs or new nodes."""
    mapping_df = connected_components(edges_df)
    return store(
        _relabel_components(components_df, mapping_df).union(mapping_df).distinct(),
        "components",
    )


def _hash_rank(column: str, seed: int) -> Column:
    return F.xxhash64(column, F.lit(seed))


def _build_star_edges(edges_df: DataFrame, seed: int, max_links: int) -> DataFrame:
    """Connect each node to the lowest-ranked node reachable within its task, preserving graph connectivity."""
    ranked_df = edges_df.select(
        "one", "other", _hash_rank("one", seed), _hash_rank("other", seed)
    )
    return ranked_df.mapInArrow(
        partial(_build_partition_star_edges, max_links), "one long, other long"
    )


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.when(
        _hash_rank("one", seed) < _hash_rank("other", seed), F.col("one")
    ).otherwise(F.col("other"))
    endpoints_df = edges_df.select(
        F.explode(F.array("one", "other")).alias("node"), min_endpoint.alias("least")
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("least", _hash_rank("least", seed)).alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        edges_df = (
            edges_df.join(mapping_df.toDF(endpoint, "merged"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("merged", endpoint)
        )
    canonical_df = edges_df.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return canonical_df.filter("one != other").distinct()


def _relabel_components(components_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    joined_df = components_df.join(
        mapping_df.toDF("component", "coarser"), "component", "left"
    )
    return joined_df.select(
        "node", F.coalesce("coarser", "component").alias("component")
    )


def _build_partition_star_edges(
    max_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] >= max_links:
            yield _union_find(*np.split(buffer[:, :max_links], 2))
            buffer = buffer[:, max_links:]
    if buffer.size:
        yield _union_find(*np.split(buffer, 2))


def _union_find(endpoints: np.ndarray, ranks: np.ndarray) -> pa.RecordBatch:
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks.ravel()[first_indices])
    nodes, (src, dst) = nodes[rank_order], np.argsort(rank_order)[inverse_indices]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return pa.record_batch({"one": nodes, "other": nodes[parent]})
