"""An exact Jaccard similarity join on word shingles, using parity sketches.

Each shingle flips one bit of a sketch, so the Hamming distance between two sketches is a lower bound on the size of
their sets' symmetric difference. The join uses this bound in two stages:

1. Candidate generation: the wide sketch uses a shingle's 64-bit hash as its bit position. All sets in a size band split
   it into the same blocks, each stored as the XOR of its positions. Sets that differ in at most d shingles match in one
   of any d + 1 blocks, so each set uses its d + 1 rarest blocks as join keys, which excludes shared boilerplate.
2. Verification: candidates' sketches are folded to a few bits per shingle and filtered by Hamming distance. The exact
   set intersection is computed only for the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from tidewater.llm.collisions import HOT_KEY_THRESHOLD, find_shared_keys
from tidewater.llm.linking import (
    ITEMS_PER_TILE,
    find_similar_groups,
    find_similar_pairs,
)
from tidewater.llm.tables import materialise_lookup_table, store
from tidewater.llm.texts import (
    hash_strings,
    sanitise_text,
    split_words,
    iter_text_batches,
)

# Allocate more blocks than the pigeonhole principle requires, so sets rarely have to join on an empty block.
BLOCK_SURPLUS, EXTRA_BLOCKS = 1.2, 64
FOLDED_BITS_PER_SHINGLE = 8
MAX_SET_SIZE = 1 << 31


def jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile_items: int = ITEMS_PER_TILE,
    hot_key_nodes: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Group documents (`doc_id, text`) into connected components by Jaccard similarity of at least `threshold`.

    Returns one row per id: `doc_id`, `n_shingles` and `component_id`, the smallest id in its group. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` yields one shingle. A null or
    blank text yields none and forms its own group. Texts are never truncated, and shingles are compared by 64-bit hash.

    Rows with a null id are dropped. If an id has several distinct texts, the one with the smallest SHA-256 is used.
    Other columns are ignored. `tile_items` and `hot_key_nodes` affect only performance.
    """
    members, candidates = _prepare_join(docs, threshold, shingle_words, hot_key_nodes)
    components = find_similar_groups(*candidates, tile_items)
    min_ids = materialise_lookup_table(
        components.groupBy("component").agg(F.min("node").alias("smallest")),
        "smallest-ids",
    )
    labelled = members.join(components.join(min_ids, "component"), "node", "left")
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("smallest", "node").alias("component_id")
    )


def jaccard_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile_items: int = ITEMS_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs (`one < other`) and a representative mapping, using the rules of `jaccard_groups`.

    Exact duplicates are not paired with each other. The second DataFrame maps each `doc_id` to its `representative`,
    the smallest id with the same text. Pairs contain only representatives.
    """
    members, candidates = _prepare_join(
        docs, threshold, shingle_words, HOT_KEY_THRESHOLD
    )
    return find_similar_pairs(*candidates, tile_items), members.select(
        "doc_id", F.col("node").alias("representative")
    )


def dedup_documents(docs: DataFrame, **options) -> DataFrame:
    """Remove near-duplicates, keeping the rows with the smallest id in each group from `jaccard_groups`.

    Rows with a null id are kept, and all columns are preserved.
    """
    duplicates = (
        jaccard_groups(docs, **options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    duplicates = materialise_lookup_table(duplicates, "near-copies")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _prepare_join(
    docs: DataFrame, threshold: float, shingle_words: int, hot_key_nodes: int
) -> tuple[DataFrame, tuple]:
    """Return the document-to-node mapping and the join inputs: buckets, content loader and comparator factory."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0 and at most at 1, and a shingle needs a word"
        )
    sketcher = _Sketcher(
        Fraction(threshold).limit_denominator(1_000_000), shingle_words
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    ).filter("doc_id IS NOT NULL")
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    profile_schema = (
        "doc_id long, digest binary, n_shingles long, spare_blocks array<int>"
    )
    profiles = store(
        texts.mapInArrow(sketcher.profiles, profile_schema), "shingle-counts"
    )
    members = store(_group_exact_duplicates(profiles), "exact-copies")
    nodes = members.filter("doc_id = node AND n_shingles > 0")

    def load_contents(requested_nodes: DataFrame) -> DataFrame:
        node_texts = _select_deduplicated_texts(
            texts, nodes.join(requested_nodes, "node")
        )
        return node_texts.mapInArrow(sketcher.contents, "node long, content binary")

    total_shingles = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    shared_keys = find_shared_keys(
        _get_node_texts(texts, profiles, nodes),
        sketcher.block_keys,
        total_shingles,
        hot_key_nodes,
    )
    return members, (
        _keep_rarest_blocks(shared_keys, nodes),
        load_contents,
        partial(_ShingleSetComparator, sketcher.threshold),
    )


def _group_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return one profile per id, with its row count (`rows`) and the smallest id with the same text (`node`)."""
    min_profile = F.min(F.struct("digest", "n_shingles", "spare_blocks")).alias(
        "chosen"
    )
    docs = (
        profiles.groupBy("doc_id")
        .agg(min_profile, F.count("*").alias("rows"))
        .select("doc_id", "rows", "chosen.*")
    )
    by_digest = docs.filter("n_shingles > 0").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    ).filter("copies > 1")
    representatives = materialise_lookup_table(
        duplicates.drop("copies"), "first-copies"
    )
    return docs.join(representatives, "digest", "left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )


def _select_deduplicated_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    join_keys = ["doc_id", "digest"]
    matched = texts.join(
        materialise_lookup_table(nodes.select(join_keys), "wanted-documents"),
        join_keys,
        "left_semi",
    )
    return matched.select("doc_id", "text").dropDuplicates(["doc_id"])


def _get_node_texts(
    texts: DataFrame, profiles: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one text per node, using an anti join because excluded ids are usually far fewer than nodes."""
    excluded_ids = (
        profiles.join(nodes.filter("rows = 1"), "doc_id", "left_anti")
        .select("doc_id")
        .distinct()
    )
    unique_texts = texts.join(
        materialise_lookup_table(excluded_ids, "copies"), "doc_id", "left_anti"
    ).select("doc_id", "text")
    multi_row_nodes = nodes.filter("rows > 1")
    return (
        unique_texts
        if multi_row_nodes.isEmpty()
        else unique_texts.union(_select_deduplicated_texts(texts, multi_row_nodes))
    )


def _keep_rarest_blocks(shared_keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop each sketch's `spare_blocks` most frequent blocks. A key's lowest bit identifies the even or odd band."""

    def select_rarest(parity: int) -> Column:
        band_buckets = F.filter(
            "buckets", lambda bucket: bucket.bitwiseAND(1) == parity
        )
        return F.slice(
            band_buckets,
            1,
            F.greatest(F.size(band_buckets) - F.col("spare_blocks")[parity], F.lit(0)),
        )

    # A node's keys are spread across all shards, so map-side aggregation would not reduce the shuffle.
    grouped = (
        shared_keys.repartition("node")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("bucket")).alias("buckets"))
    )
    return grouped.join(nodes, "node").select(
        "node", F.explode(F.concat(select_rarest(0), select_rarest(1))).alias("bucket")
    )


@dataclass(frozen=True)
class _Sketcher:
    """Computes shingle sets and wide-sketch blocks from batches of `doc_id, text`."""

    threshold: Fraction
    shingle_words: int

    def profiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            shingles, offsets = self._sets(batch["text"])
            n_spare = np.column_stack(
                [self._blocks(shingles, offsets, parity)[2] for parity in (0, 1)]
            )
            n_spare = to_list_array(
                n_spare.astype(np.int32).ravel(), 2 * np.arange(len(offsets))
            )
            columns = {"n_shingles": np.diff(offsets), "spare_blocks": n_spare}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": batch["digest"], **columns}
            )

    def block_keys(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in iter_text_batches(batches):
            shingles, offsets = self._sets(batch["text"])
            row_indices, keys, _ = zip(
                *(self._blocks(shingles, offsets, parity) for parity in (0, 1))
            )
            yield batch["doc_id"].to_numpy()[
                np.concatenate(row_indices)
            ], np.concatenate(keys)

    def contents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "content": to_binary_array(*self._sets(batch["text"])),
                }
            )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and their offsets."""
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(lengths + padding)
        hashes = np.zeros(starts[-1] + padding, np.uint64)
        hashes[concat_ranges(starts[:-1], lengths)] = hash_strings(words.distinct)[
            words.codes
        ]
        factors = mix64(np.arange(self.shingle_words)) | 1
        windows = sum(
            hashes[shift : shift + starts[-1]] * factor
            for shift, factor in enumerate(factors)
        )

        counts = np.maximum(lengths - padding, lengths > 0)
        shingles = mix64(windows[concat_ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            shingles[start:stop].sort()
        unique_indices = run_offsets(shingles, offsets_to_parent_indices(offsets))[:-1]
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def _bands(self, sizes: np.ndarray, parity: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's block count and required join key count in its even or odd band (0 if it has no such band).

        Pairs are joined in the larger set's band, so a set is also assigned to the next band if it could match there.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        ratio = max(2, ceil(1 / self.threshold))
        upper_bounds = np.array(
            [
                ratio**band
                for band in range(64)
                if ratio**band <= MAX_SET_SIZE * ratio**2
            ]
        )
        base_band = np.searchsorted(upper_bounds, sizes)
        band = base_band + (base_band % 2 != parity)
        in_band = (sizes > 0) & (
            band <= np.searchsorted(upper_bounds, sizes * denominator // numerator)
        )

        def max_differences(size):
            band_limit = (
                (size + upper_bounds[band])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            return np.minimum(size * (denominator - numerator) // numerator, band_limit)

        n_blocks = (BLOCK_SURPLUS * max_differences(upper_bounds[band])).astype(
            np.int64
        ) + EXTRA_BLOCKS
        return n_blocks * in_band, (max_differences(sizes) + 1) * in_band

    def _blocks(
        self, shingles: np.ndarray, offsets: np.ndarray, parity: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row index and key of each block in the even or odd bands, and each set's spare block count.

        Empty blocks are treated as the most frequent and are emitted only for sets with too few non-empty blocks.
        """
        n_blocks, n_required = self._bands(np.diff(offsets), parity)
        sizes = np.diff(offsets) * (n_blocks > 0)
        shingles = shingles[concat_ranges(offsets[:-1], sizes)]
        row_indices = offsets_to_parent_indices(lengths_to_offsets(sizes))
        block_ids = (
            (shingles >> 32) * n_blocks.astype(np.uint64)[row_indices] >> 32
        ).view(np.int64)
        starts = run_offsets(row_indices, block_ids)[:-1]
        row_indices = row_indices[starts]
        block_ids = block_ids[starts]
        block_xors = np.bitwise_xor.reduceat(shingles, starts)
        n_spare = np.bincount(row_indices, minlength=len(sizes)) - n_required

        for row in np.flatnonzero(n_spare < 0):
            empty_ids = np.setdiff1d(
                np.arange(n_blocks[row]), block_ids[row_indices == row]
            )[: -n_spare[row]]
            row_indices = np.append(row_indices, np.full(len(empty_ids), row))
            block_ids = np.append(block_ids, empty_ids)
        block_xors = np.pad(block_xors, (0, len(row_indices) - len(block_xors)))
        keys = mix64(
            block_xors + (n_blocks[row_indices] << 32 | block_ids).view(np.uint64)
        )
        return row_indices, keys << 1 | parity, np.maximum(n_spare, 0)


class _ShingleSetComparator:
    """Compares the shingle sets in one tile, filtering by size and folded sketch before the exact Jaccard check."""

    def __init__(self, threshold: Fraction, contents: list[bytes]):
        self._shared, self._whole = threshold.as_integer_ratio()
        self._sets = [np.frombuffer(content, np.uint64) for content in contents]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        sketch_words = int(self._sizes.mean()) * FOLDED_BITS_PER_SHINGLE // 64 + 1
        self._sketches = np.zeros((len(contents), sketch_words), np.uint64)
        for sketch, shingles in zip(self._sketches, self._sets):
            np.bitwise_xor.at(
                sketch,
                ((shingles >> 32) * sketch_words >> 32).view(np.int64),
                1 << (shingles & 63),
            )

    def candidates(self, item: int, others: np.ndarray) -> np.ndarray:
        size = self._sizes[item]
        sizes = self._sizes[others]
        hamming = np.bitwise_count(self._sketches[others] ^ self._sketches[item]).sum(
            axis=1, dtype=np.int64
        )
        min_differences = np.maximum(hamming, np.abs(sizes - size))
        return others[
            min_differences * (self._whole + self._shared)
            <= (sizes + size) * (self._whole - self._shared)
        ]

    def is_link(self, item: int, other: int) -> bool:
        overlap = len(
            np.intersect1d(self._sets[item], self._sets[other], assume_unique=True)
        )
        return (
            overlap * self._whole
            >= (self._sizes[item] + self._sizes[other] - overlap) * self._shared
        )
