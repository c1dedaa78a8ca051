"""Compute exact groups of similar items from candidate buckets, without materialising every pair in a bucket.

Buckets with the same minimum node are merged into a neighbourhood, so two items that share hundreds of buckets are
compared only a few times. A neighbourhood that fits in one tile is handled by a single task, which skips pairs that
are already connected. A larger one is randomly partitioned into tiles twice, which connects a large cluster of
near-duplicates in linear time. Items still in different components are then compared tile against tile, so no edge
is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import lengths_to_offsets
from tidewater.llm.components import add_edges, connected_components
from tidewater.llm.tables import materialise_lookup_table, store

ITEMS_PER_TILE = 512
# An item's weight in a tile is 1, plus 1 for every ITEM_BYTES bytes of content.
ITEM_BYTES = 16_384


class TileComparator(Protocol):
    """Compares the items in one tile, identified by index."""

    def candidates(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the subset of `other_indices` that passes a cheap similarity prefilter against `index`."""

    def is_link(self, index: int, other_index: int) -> bool:
        """Return whether two candidates are similar."""


def find_similar_groups(
    buckets: DataFrame,
    load_contents: Callable[[DataFrame], DataFrame],
    comparison: Callable[[list[bytes]], TileComparator],
    tile_items: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return `node, component` for every node that is similar to another node in one of its buckets.

    `buckets` has the columns `node, bucket`. `load_contents` maps a DataFrame of distinct nodes to one
    `node, content` row per node; it only receives nodes that have a candidate match.
    """
    members, contents = _build_candidates(buckets, load_contents)
    weighted_members = members.join(contents.select("node", "weight"), "node")
    tile_counts = weighted_members.groupBy("leader").agg(
        F.ceil(F.sum("weight") / tile_items).alias("tiles")
    )
    large_neighbourhoods = materialise_lookup_table(
        tile_counts.filter("tiles > 1"), "large-neighbourhoods"
    )

    tiled_members = members.join(large_neighbourhoods, "leader", "left").fillna(
        {"tiles": 1}
    )
    components = connected_components(
        _verify_candidates(
            _build_random_tiles(tiled_members),
            contents,
            comparison,
            _find_spanning_edges,
        )
    )
    if large_neighbourhoods.isEmpty():
        return components
    multi_tile_members = weighted_members.join(
        large_neighbourhoods, "leader", "left_semi"
    ).join(components, "node", "left")
    multi_tile_members = store(
        multi_tile_members.withColumn("component", F.coalesce("component", "node")),
        "crowded-members",
    )
    tile_pairs = _build_tile_pairs(multi_tile_members, tile_items)
    return add_edges(
        components,
        _verify_candidates(tile_pairs, contents, comparison, _find_spanning_edges),
    )


def find_similar_pairs(
    buckets: DataFrame,
    load_contents: Callable[[DataFrame], DataFrame],
    comparison: Callable[[list[bytes]], TileComparator],
    tile_items: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return every edge `one < other` underlying `find_similar_groups`. Output is quadratic in cluster size."""
    members, contents = _build_candidates(buckets, load_contents)
    singletons = members.join(contents.select("node", "weight"), "node").withColumn(
        "component", F.col("node")
    )
    return _verify_candidates(
        _build_tile_pairs(store(singletons, "members"), tile_items),
        contents,
        comparison,
        _find_all_edges,
    ).distinct()


def _build_candidates(
    buckets: DataFrame, load_contents: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the neighbourhood members (`leader, node`) and each member's `content` and `weight`."""
    members = store(_build_neighbourhoods(store(buckets, "buckets")), "neighbourhoods")
    contents = load_contents(members.select("node").distinct())
    return members, store(
        contents.withColumn("weight", 1 + F.floor(F.length("content") / ITEM_BYTES)),
        "candidates",
    )


def _build_neighbourhoods(buckets: DataFrame) -> DataFrame:
    leaders = buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    leaders = materialise_lookup_table(
        leaders.filter("leader < last").drop("last"), "bucket-leaders"
    )
    return buckets.join(leaders, "bucket").select("leader", "node").distinct()


def _assign_tile(*salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("node", "leader", *salt_cols), F.col("tiles"))


def _build_random_tiles(members: DataFrame) -> DataFrame:
    salted_members = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("tiles", F.lit(2))))
    )
    group_key = F.struct("leader", "deal", _assign_tile("deal").alias("tile"))
    return salted_members.select(
        group_key.alias("meeting"),
        F.lit(0).alias("side"),
        "node",
        F.col("node").alias("component"),
    )


def _build_tile_pairs(members: DataFrame, tile_items: int) -> DataFrame:
    """Build tile pairs that cover every pair of neighbourhood members in different components.

    A component that fills at least half a tile gets dedicated tiles, which are never paired with each other. The
    remaining members share mixed tiles, which are paired with every tile, including themselves.
    """
    component_weights = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("total")
    )
    is_large = F.col("total") * 2 >= tile_items
    tile_group = F.struct(
        is_large.alias("connected"),
        F.when(is_large, F.col("component")).otherwise(0).alias("name"),
    )
    component_weights = materialise_lookup_table(
        component_weights.withColumn("crowd", tile_group), "component-weights"
    )
    tile_counts = component_weights.groupBy("leader", "crowd").agg(
        F.ceil(F.sum("total") / tile_items).alias("tiles")
    )
    tile_counts = materialise_lookup_table(tile_counts, "crowds")

    assignments = members.join(component_weights, ["leader", "component"]).join(
        tile_counts, ["leader", "crowd"]
    )
    assignments = assignments.select(
        "leader",
        "node",
        "component",
        F.struct("crowd", _assign_tile().alias("tile")).alias("own"),
    )
    tile_pairs = assignments.join(tile_counts, "leader").filter(
        "own.crowd != crowd OR NOT crowd.connected"
    )
    tile_pairs = tile_pairs.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    own_tile = F.col("own")
    other_tile = F.struct("crowd", "tile")
    group_key = F.struct(
        "leader",
        F.least(own_tile, other_tile).alias("first"),
        F.greatest(own_tile, other_tile).alias("second"),
    )
    side = (
        F.when(own_tile == other_tile, 0).when(own_tile < other_tile, -1).otherwise(1)
    )
    return tile_pairs.select(
        group_key.alias("meeting"), side.alias("side"), "node", "component"
    )


def _verify_candidates(
    assignments: DataFrame,
    contents: DataFrame,
    comparison: Callable[[list[bytes]], TileComparator],
    find_edges: Callable,
) -> DataFrame:
    """Return edges between components per `meeting` key. Side -1 is compared with side 1, and side 0 with itself."""

    def verify(batches):
        for batch in batches:
            offsets = lengths_to_offsets(batch["items"].value_lengths().to_numpy())
            sides, components, item_contents = batch["items"].flatten().flatten()
            sides = sides.to_numpy()
            components = components.to_numpy()
            edges = []
            for group in map(slice, offsets[:-1], offsets[1:]):
                edges += find_edges(
                    comparison(item_contents[group].to_pylist()),
                    components[group],
                    sides[group],
                )
            src, dst = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"one": src, "other": dst})

    assigned_contents = assignments.join(contents.select("node", "content"), "node")
    comparison_groups = assigned_contents.groupBy("meeting").agg(
        F.collect_list(F.struct("side", "component", "content")).alias("items")
    )
    return comparison_groups.select("items").mapInArrow(verify, "one long, other long")


def _find_spanning_edges(
    comparison: TileComparator, components: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[int, int]]:
    labels = components.copy()
    for i in range(1, len(labels)):
        other_indices = np.flatnonzero(
            (labels[:i] != labels[i]) & (sides[:i] == -sides[i])
        )
        for j in comparison.candidates(i, other_indices) if len(other_indices) else ():
            if labels[j] != labels[i] and comparison.is_link(i, j):
                yield labels[i], labels[j]
                labels[labels == labels[i]] = labels[j]


def _find_all_edges(
    comparison: TileComparator, nodes: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[int, int]]:
    for i, node in enumerate(nodes):
        candidates = comparison.candidates(
            i, np.flatnonzero((nodes > node) & (sides == -sides[i]))
        )
        yield from ((node, nodes[j]) for j in candidates if comparison.is_link(i, j))
