"""Find sketch keys shared by multiple nodes in datasets where most keys are unique.

Keys are shuffled as packed arrays, one row per batch and shard, so each key costs a few bytes instead of a full row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import to_binary_array, from_binary_array, mix64, run_offsets

# Maps record batches to pairs of equal-length arrays: int64 node IDs and their uint64 keys.
KeyExtractor = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]

KEYS_PER_SHARD = 1_500_000
HOT_KEY_THRESHOLD = 250_000
MAX_HOT_KEYS = 1_000_000
_HOT_KEY_SAMPLE_HITS = 32
# Bucket ID layout, from high to low bits: key frequency level, shard ID, low 32 bits of the key.
_COMMONNESS_SHIFT, _SHARD_SHIFT = 57, 32
_MAX_SHARDS = 1 << (_COMMONNESS_SHIFT - _SHARD_SHIFT)
_HOT_KEY_FREQUENCY_LEVEL = 63


def find_shared_keys(
    df: DataFrame,
    extract_keys: KeyExtractor,
    expected_keys: int,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return a `node, bucket` row for each key that a node shares with another node.

    Equal keys map to the same bucket; distinct keys can collide, but very rarely. Rare keys get lower bucket IDs than
    frequent keys, and a bucket ID has the same low 32 bits as its key.

    Hot keys, estimated by sampling to have at least `hot_key_threshold` nodes, are treated as shared and their nodes
    are spread across all shards to avoid skew. Sampling only affects where the work runs and never drops a key.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_shards = min(max(parallelism, expected_keys // KEYS_PER_SHARD + 1), _MAX_SHARDS)
    hot_keys = _find_hot_keys(df, extract_keys, hot_key_threshold)

    def assign_shards(batches):
        for nodes, keys in extract_keys(batches):
            is_hot = np.isin(keys, hot_keys)
            if is_hot.any():
                yield _pack_by_shard(
                    nodes[is_hot],
                    keys[is_hot],
                    mix64(nodes[is_hot]),
                    num_shards,
                    hot=True,
                )
                nodes, keys = nodes[~is_hot], keys[~is_hot]
            yield _pack_by_shard(nodes, keys, keys, num_shards, hot=False)

    sharded_df = df.mapInArrow(
        assign_shards, "shard int, hot boolean, nodes binary, keys binary"
    )
    return sharded_df.repartitionById(num_shards, "shard").mapInArrow(
        _find_shared_keys_in_shard, "node long, bucket long"
    )


def _find_hot_keys(
    df: DataFrame, extract_keys: KeyExtractor, hot_key_threshold: int
) -> np.ndarray:
    def select_keys(batches):
        for _, keys in extract_keys(batches):
            yield pa.record_batch({"key": keys.view(np.int64)})

    sample_df = df.sample(min(1.0, _HOT_KEY_SAMPLE_HITS / hot_key_threshold), seed=0)
    counts_df = sample_df.mapInArrow(select_keys, "key long").groupBy("key").count()
    hot_keys_df = (
        counts_df.filter(F.col("count") >= _HOT_KEY_SAMPLE_HITS)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys_df.toArrow()["key"].to_numpy().view(np.uint64)


def _pack_by_shard(
    nodes: np.ndarray,
    keys: np.ndarray,
    partition_hashes: np.ndarray,
    num_shards: int,
    hot: bool,
) -> pa.RecordBatch:
    """Pack nodes and keys into one row per non-empty shard, assigning shards by the high bits of `partition_hashes`."""
    shard_ids = ((partition_hashes >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]].astype(np.int32),
            "hot": np.full(len(offsets) - 1, hot),
            "nodes": to_binary_array(nodes[order], offsets),
            "keys": to_binary_array(keys.astype(np.uint32)[order], offsets),
        }
    )


def _find_shared_keys_in_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_id = 0
    node_chunks = [np.empty(0, np.int64)]
    key_chunks = [np.empty(0, np.uint32)]
    for batch in batches:
        shard_id = batch["shard"][0].as_py()
        (nodes, offsets), (keys, _) = from_binary_array(
            batch["nodes"], np.int64
        ), from_binary_array(batch["keys"], np.uint32)
        is_hot = np.repeat(
            batch["hot"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        if is_hot.any():
            buckets = (
                keys[is_hot].astype(np.int64)
                | _HOT_KEY_FREQUENCY_LEVEL << _COMMONNESS_SHIFT
            )
            yield pa.record_batch({"node": nodes[is_hot], "bucket": buckets})
        node_chunks.append(nodes[~is_hot])
        key_chunks.append(keys[~is_hot])

    keys = np.concatenate(key_chunks)
    order = np.argsort(keys)
    counts = np.diff(run_offsets(keys[order]))
    shared_indices = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    frequency_levels = np.repeat(2 * np.log2(counts), counts).astype(np.int64)
    buckets = (
        frequency_levels << _COMMONNESS_SHIFT
        | shard_id << _SHARD_SHIFT
        | keys[shared_indices]
    )
    yield pa.record_batch(
        {"node": np.concatenate(node_chunks)[shared_indices], "bucket": buckets}
    )
