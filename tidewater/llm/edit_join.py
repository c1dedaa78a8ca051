"""Exact similarity self-join on normalised edit distance, with no false negatives.

Texts are partitioned into tiles by length, and tiles with close enough lengths are compared pairwise. Of `limit + 1`
disjoint segments of a text, a similar text contains one unchanged, with no more edits than segments on either side
(Li et al., 2011). The nth segment from either end is therefore only searched for within n positions, and a pair with
more than `limit` unmatched segments is pruned. Segment matches are tracked with at most one bit per pair, and the
remaining candidates are verified. Each family is tiled separately, at a cost quadratic in its number of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import bounded_slices
from tidewater.llm.edits import to_code_point_matrix, may_be_within_edits, within_edits
from tidewater.llm.families import MAX_FAMILIES
from tidewater.llm.tables import materialise_lookup_table, store, get_table_size_bytes
from tidewater.llm.texts import release_freed_memory
from tidewater.llm.trigrams import share_enough_trigrams
from tidewater.session import changed_settings

TILE_CHARACTERS = 4_000_000
TILE_TEXTS = 8192
_GATHERED_CHARACTERS = 8_000_000
# Parquet assumes small rows. By default a file's tiles would share one page, of which a reader holds several copies.
_ROW_GROUP_PER_TILE = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}
_BAND_RATIO = 1.0772
_TASKS_PER_CORE = 16
_MIN_SIDE_BYTES = 256 << 10
_MAX_SIDE_BYTES = 24 << 20
_STRIP_BITS = 256
_STRIP_CHARACTERS = 500_000
_PAIRS_AT_ONCE = 4096
_MAX_PIECE_CHARACTERS = 8
# Minimum edit limit -> (stride between segment starts, number of texts per bit).
_STEP_AND_SHARING = {
    0: (1, 1),
    8: (1, 4),
    32: (2, 4),
    44: (2, 3),
    72: (2, 2),
    125: (1, 2),
    175: (1, 1),
}
# Sentinel slot for positions where no full segment fits. It always counts as a match.
_NO_PIECE = 0


class _SegmentConfig(NamedTuple):
    """Settings for splitting texts into blocks of `size` characters, with a segment of that size at each of `starts`.

    Segments are hashed to `slot_bits` bits. Groups of `sharing` texts share a bit and are all verified if it matches.
    """

    size: int
    starts: range
    sharing: int
    slot_bits: int


def find_edit_distance_edges(
    texts: DataFrame, edit_share: Fraction, lengths: DataFrame | None = None
) -> DataFrame:
    """Return component edges `one, other` that connect all similar rows of a `component, text` DataFrame.

    Two texts are similar if their edit distance is at most `edit_share` times the longer length. No text may be empty.
    `texts` is scanned twice unless `lengths` provides a `length` row per text, which is only used to size the tiles.
    Both inputs may have a `families` column from `Families.of`. If so, only texts that share a family are compared.
    """
    numerator, denominator = edit_share.as_integer_ratio()
    tiles = _build_tiles(texts, lengths)
    with changed_settings(texts.sparkSession, _ROW_GROUP_PER_TILE):
        tiles = _repartition_by_size(store(tiles, "text-tiles"))
    length_condition = (
        f"(one.shortest - other.longest) * {denominator} <= one.shortest * {numerator}"
    )
    # Each task reads its two files directly, which avoids writing a copy of a tile to disk for every pair it is in.
    other_tiles = tiles.alias("other").hint("shuffle_replicate_nl")
    tile_condition = "one.tile.family = other.tile.family AND one.tile >= other.tile"
    tile_pairs = tiles.alias("one").join(
        other_tiles, F.expr(f"{tile_condition} AND {length_condition}")
    )
    tile_pairs = tile_pairs.selectExpr(
        "one.items", "IF(one.tile = other.tile, NULL, other.items) AS others"
    )
    return tile_pairs.mapInArrow(
        partial(_find_partition_edges, edit_share), "one long, other long"
    )


def _repartition_by_size(tiles: DataFrame) -> DataFrame:
    """Coalesce by data size rather than file count, since the join creates a task for every pair of partitions."""
    size_bytes = get_table_size_bytes(tiles)
    num_cores = tiles.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(
        size_bytes // _MIN_SIDE_BYTES, isqrt(_TASKS_PER_CORE * num_cores)
    )
    return tiles.coalesce(1 + max(size_bytes // _MAX_SIDE_BYTES, min_partitions))


def _build_tiles(texts: DataFrame, lengths: DataFrame | None) -> DataFrame:
    """Group texts into `tile, shortest, longest, items` rows, range-partitioned by length within each family."""
    texts = _explode_families(texts.withColumn("length", F.length("text").cast("long")))
    lengths = (
        (texts if lengths is None else _explode_families(lengths))
        .groupBy("family", "length")
        .count()
    )
    band = F.floor(F.log(_BAND_RATIO, "length"))
    band_window = Window.partitionBy("family", band)
    count = F.col("count")
    band_count = F.sum(count).over(band_window)
    band_chars = F.sum(count * F.col("length")).over(band_window)
    per_tile = F.ceil(
        band_count
        / F.ceil(F.greatest(band_chars / TILE_CHARACTERS, band_count / TILE_TEXTS))
    )
    offset = F.sum(count).over(band_window.orderBy("length")) - count
    lengths = materialise_lookup_table(
        lengths.withColumns({"per_tile": per_tile, "shorter": offset}), "text-lengths"
    )
    part = F.expr("(shorter + pmod(xxhash64(text), count)) DIV per_tile")
    tile = F.struct("family", band.alias("band"), part.alias("part"))
    tiled = texts.join(lengths, ["family", "length"], "left").select(
        tile.alias("tile"), "length", "component", "text"
    )

    # Aggregate only after the shuffle, a few tiles per task. Map-side aggregation would buffer a task's entire input.
    total_chars = lengths.agg(F.sum(count * F.col("length"))).first()[0] or 0
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        total_chars // _GATHERED_CHARACTERS + 1,
    )
    length_bounds = F.min("length").alias("shortest"), F.max("length").alias("longest")
    items = F.collect_set(F.struct("component", "text")).alias("items")
    return (
        tiled.repartition(num_partitions, "tile")
        .groupBy("tile")
        .agg(*length_bounds, items)
    )


def _explode_families(rows: DataFrame) -> DataFrame:
    """Explode the `families` bitmask into one row per `family`, defaulting to family 0 if the column is absent."""
    family_mask = F.col("families") if "families" in rows.columns else F.lit(1)
    family_ids = F.filter(
        F.lit(list(range(MAX_FAMILIES))),
        lambda family: F.getbit(family_mask, family) == 1,
    )
    return rows.withColumn("family", F.explode(family_ids))


def _find_partition_edges(
    edit_share: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for items, other_items in zip(batch["items"], batch["others"]):
            texts, components = [], []
            for side in (side.values for side in (other_items, items) if side.is_valid):
                sorted_items = side.take(
                    pc.sort_indices(pc.utf8_length(side.field("text")))
                )
                texts += sorted_items.field("text").to_pylist()
                components.append(sorted_items.field("component").to_numpy())
            edges = _find_spanning_edges(
                texts, np.concatenate(components), len(components[0]), edit_share
            )
            src, dst = np.array(list(edges), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"one": src, "other": dst})
        release_freed_memory()


def _find_spanning_edges(
    texts: list[str], components: np.ndarray, split: int, edit_share: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges by comparing `texts[split:]` with `texts[:split]`, or all pairs if either side is empty."""
    labels = components.copy()
    lengths = _lengths(texts)
    if (labels == labels[0]).all():
        return
    for pairs in _iter_unconnected_pairs(texts, labels, split % len(texts), edit_share):
        max_lengths = lengths[pairs].max(axis=1)
        limits = max_lengths * edit_share.numerator // edit_share.denominator
        is_candidate = share_enough_trigrams(texts, pairs, max_lengths, limits)
        if is_candidate.any():
            is_candidate[is_candidate] = may_be_within_edits(
                texts, pairs[is_candidate], limits[is_candidate]
            )
        for (left, right), limit in zip(
            pairs[is_candidate].tolist(), limits[is_candidate].tolist()
        ):
            if labels[right] != labels[left] and within_edits(
                texts[left], texts[right], limit
            ):
                yield labels[left], labels[right]
                labels[labels == labels[left]] = labels[right]


def _iter_unconnected_pairs(
    texts: list[str], labels: np.ndarray, first: int, edit_share: Fraction
) -> Iterator[np.ndarray]:
    """Yield batches of candidate pairs, skipping those already in the same component when they are generated."""
    left_indices, right_indices = [], []
    for text_idx, matches in candidates(
        texts[first:], texts[:first] or None, edit_share
    ):
        right_indices += matches[labels[matches] != labels[first + text_idx]].tolist()
        left_indices += [first + text_idx] * (len(right_indices) - len(left_indices))
        if len(left_indices) >= _PAIRS_AT_ONCE:
            yield np.column_stack([left_indices, right_indices])
            left_indices, right_indices = [], []
    if left_indices:
        yield np.column_stack([left_indices, right_indices])


def candidates(
    texts: list[str],
    others: list[str] | None,
    edit_share: Fraction,
    own_bits: bool = False,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indices into `texts`, each with its candidate indices in `others`, or among earlier texts if that is None.

    Any input order is correct, but ascending length through `others` and then `texts` is fastest. A text sharing a bit
    with a member of a large cluster appears to match the whole cluster, so such strips are retried with `own_bits`.
    """
    is_self_join = others is None
    others = others or texts
    lengths = _lengths(texts)
    other_lengths = _lengths(others)
    config = _choose_segment_config(
        lengths,
        np.maximum(lengths, other_lengths.min())
        * edit_share.numerator
        // edit_share.denominator,
    )
    config = (
        config._replace(starts=range(config.size), sharing=1) if own_bits else config
    )
    slots_by_direction = {
        direction: _compute_segment_slots(texts, lengths, direction, config)
        for direction in (1, -1)
    }
    strip_size = min(
        _STRIP_BITS * config.sharing, 1 + _STRIP_CHARACTERS // other_lengths.max()
    )

    for start in range(0, len(others), strip_size):
        strip, strip_lengths = (
            others[start : start + strip_size],
            other_lengths[start : start + strip_size],
        )
        limits = (
            np.maximum(lengths, strip_lengths.max())
            * edit_share.numerator
            // edit_share.denominator
        )
        # Deletions minus insertions equals the length difference, which bounds how far an unchanged segment can shift.
        max_lag = (limits + lengths - strip_lengths.min()) // 2
        max_lead = (limits - lengths + strip_lengths.max()) // 2
        eligible = np.flatnonzero((max_lag >= 0) & (max_lead >= 0))
        eligible = eligible[eligible > start] if is_self_join else eligible
        if not len(eligible):
            continue
        rows = slice(eligible[0], eligible[-1] + 1)
        match_masks = []
        for direction, slots in slots_by_direction.items():
            bitmaps = _iter_window_bitmaps(
                strip,
                direction,
                len(slots),
                max_lag[eligible].max(),
                max_lead[eligible].max(),
                config,
            )
            match_masks.append(_iter_segment_match_masks(slots[:, :, rows], bitmaps))
        mask = _bit_count_at_least(
            chain(*match_masks),
            sum(map(len, slots_by_direction.values())) - limits[rows],
        )
        matched_rows = np.flatnonzero(mask.any(axis=1))
        text_indices, mask = (rows.start + matched_rows).tolist(), mask[matched_rows]
        if (
            config.sharing > 1
            and np.bitwise_count(mask).sum() * config.sharing > _PAIRS_AT_ONCE
        ):
            matches = candidates(
                [texts[i] for i in text_indices], strip, edit_share, own_bits=True
            )
        else:
            bits = np.unpackbits(mask.view(np.uint8), axis=1, bitorder="little").repeat(
                config.sharing, axis=1
            )
            matches = enumerate(
                row_bits.nonzero()[0] for row_bits in bits[:, : len(strip)].view(bool)
            )
        for row, indices in matches:
            yield text_indices[row], start + (
                indices[indices < text_indices[row] - start]
                if is_self_join
                else indices
            )


def _lengths(texts: list[str]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def _choose_segment_config(lengths: np.ndarray, limits: np.ndarray) -> _SegmentConfig:
    """Choose segment settings. Any choice gives a valid bound; more starts and less sharing run slower but prune more."""
    max_edits = int(limits.max())
    preferred_size = int((lengths / (1.1 * limits + 4)).min())
    max_size = int((lengths / (limits + 1)).min())
    size = max(1, min(2, max_size), min(preferred_size, _MAX_PIECE_CHARACTERS))
    stride, group_size = _STEP_AND_SHARING[
        max(threshold for threshold in _STEP_AND_SHARING if threshold <= max_edits)
    ]
    return _SegmentConfig(
        size,
        range(0, size, stride),
        group_size,
        min((20 * group_size * (max_edits + 16)).bit_length(), 18),
    )


def _hash_ngrams(
    texts: list[str], direction: int, num_positions: int, config: _SegmentConfig
) -> np.ndarray:
    """Return character n-gram hash slots indexed by (position, text), reading backwards if `direction` is -1."""
    width = num_positions + config.size
    code_points = to_code_point_matrix(
        texts if direction == 1 else [text[: -width - 1 : -1] for text in texts], width
    ).T.copy()
    hashes = np.zeros((num_positions, len(texts)), np.uint32)
    for offset in range(config.size):
        hashes += code_points[offset : offset + num_positions]
        hashes *= np.uint32(0x9E3779B1)
    return (hashes >> (32 - config.slot_bits)) + 1


def _compute_segment_slots(
    texts: list[str], lengths: np.ndarray, direction: int, config: _SegmentConfig
) -> np.ndarray:
    """Return the hash slots of each text's first half, or reversed second half, indexed by (block, start, text)."""
    prefix_lengths = (lengths // config.size + 1) // 2 * config.size
    half_lengths = prefix_lengths if direction == 1 else lengths - prefix_lengths
    positions = np.add.outer(
        config.size * np.arange(max(1, half_lengths.max() // config.size)),
        config.starts,
    )
    slots = np.empty((*positions.shape, len(texts)), np.intp)
    for batch in bounded_slices(lengths, _STRIP_CHARACTERS):
        hashes = _hash_ngrams(texts[batch], direction, positions.max() + 1, config)
        slots[:, :, batch] = np.where(
            positions[:, :, None] + config.size <= half_lengths[batch],
            hashes[positions],
            _NO_PIECE,
        )
    return slots


def _iter_window_bitmaps(
    strip: list[str],
    direction: int,
    num_blocks: int,
    max_lag: int,
    max_lead: int,
    config: _SegmentConfig,
) -> Iterator[np.ndarray]:
    """Yield a bitmap per block, with a row per slot and a bit per text group, set if the slot is in the group's window.

    The same array is updated in place. A segment's bit is set as it enters the sliding window and cleared as it leaves.
    """
    group_size = config.sharing
    blocks = np.arange(num_blocks)
    groups = np.arange(-(-len(strip) // config.sharing))
    starts = group_size * (blocks * config.size - np.minimum(blocks, max_lag))
    ends = group_size * (
        blocks * config.size + np.minimum(blocks, max_lead) + config.starts[-1] + 1
    )
    slots = _hash_ngrams(
        strip + [""] * (-len(strip) % group_size),
        direction,
        ends[-1] // group_size,
        config,
    )
    slots = (
        slots.reshape(-1, len(groups), group_size)
        .swapaxes(1, 2)
        .reshape(-1, len(groups))
    )

    # If a slot repeats within a group's window, only the first occurrence sets the bit and only the last clears it.
    rows = np.arange(len(slots))
    cols, prev_rows, next_rows = _find_repeated_slots(slots, int((ends - starts).max()))
    overlaps = (
        np.searchsorted(ends, rows, "right")[next_rows]
        < np.searchsorted(starts, rows, "right")[prev_rows]
    )
    to_set, to_clear = np.tile(1 << (groups % 64).astype(np.uint64), (2, len(rows), 1))
    to_set.ravel()[(next_rows * len(groups) + cols)[overlaps]] = to_clear.ravel()[
        (prev_rows * len(groups) + cols)[overlaps]
    ] = 0

    bitmap = np.zeros(((1 << config.slot_bits) + 1, -(-len(groups) // 64)), np.uint64)
    bitmap[_NO_PIECE] = ~np.uint64(0)
    word_indices = (slots * bitmap.shape[1] + (groups // 64).astype(np.uint32)).astype(
        np.intp
    )
    words = bitmap.ravel()
    for entering, leaving in zip(
        map(slice, [0, *ends], ends), map(slice, [0, *starts], starts)
    ):
        np.add.at(words, word_indices[entering].ravel(), to_set[entering].ravel())
        np.subtract.at(words, word_indices[leaving].ravel(), to_clear[leaving].ravel())
        yield bitmap


def _find_repeated_slots(
    slots: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column, row and next row of each slot that repeats in its column fewer than `window_size` rows later."""
    row_bits = (len(slots) + window_size).bit_length()
    # Sorting dominates the runtime, and 32-bit keys sort much faster. Only very long texts need 64-bit keys.
    key_dtype = (
        np.uint32 if int(slots.max()).bit_length() + row_bits <= 32 else np.uint64
    )
    keys = (
        slots.astype(key_dtype, copy=False) << row_bits
        | np.arange(len(slots), dtype=key_dtype)[:, None]
    ).T.copy()
    keys.sort()
    repeats = np.flatnonzero(np.diff(keys) < window_size)
    cols = repeats // max(1, len(slots) - 1)
    prev_rows, next_rows = (
        (keys.take(repeats + cols + step) & (1 << row_bits) - 1).astype(np.intp)
        for step in (0, 1)
    )
    return cols, prev_rows, next_rows


def _iter_segment_match_masks(
    pieces: np.ndarray, bitmaps: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield a mask per block, with a row per text and a bit per group, set if no unmatched segment starts in the block.

    Each pair has a cursor that advances to the next start offset while segments match. After a mismatch it skips to
    the same offset in the next block, so that unmatched segments do not overlap.
    """
    cursor_masks = None
    for block_slots, bitmap in zip(pieces, bitmaps):
        match_mask = bitmap.take(block_slots[0], axis=0)
        cursor_masks = cursor_masks or [
            np.zeros_like(match_mask) for _ in block_slots[1:]
        ]
        for cursor_mask, slots in zip(cursor_masks, block_slots[1:]):
            cursor_mask |= match_mask
            match_mask = bitmap.take(slots, axis=0)
            match_mask &= cursor_mask
        for cursor_mask in cursor_masks:
            cursor_mask ^= match_mask
        yield match_mask


def _bit_count_at_least(
    masks: Iterable[np.ndarray], thresholds: np.ndarray
) -> np.ndarray:
    """Return the bits set in at least `thresholds[row]` masks. The masks are overwritten as bit-sliced counters."""
    bit_planes: list[list[np.ndarray]] = [[] for _ in range(63)]

    def carry_save_add(bits: np.ndarray, plane: int) -> None:
        while len(bit_planes[plane]) == 2:
            parity, carry = bit_planes[plane]
            parity ^= carry
            carry ^= bits
            bits ^= parity
            carry |= parity
            carry ^= bits
            bit_planes[plane] = [bits]
            bits, plane = carry, plane + 1
        bit_planes[plane].append(bits)

    for bits in masks:
        carry_save_add(bits, 0)
    thresholds = np.maximum(thresholds, 0).repeat(bits.shape[1]).reshape(bits.shape)
    result = ~np.zeros_like(bits)
    for plane in range(len(bit_planes)):
        if len(bit_planes[plane]) == 2:
            carry_save_add(np.zeros_like(result), plane)
        if not bit_planes[plane]:
            break
        threshold_bit_unset = ((thresholds >> plane & 1) - 1).view(np.uint64)
        result = result & bit_planes[plane][0] | threshold_bit_unset & (
            result | bit_planes[plane][0]
        )
    return np.where(thresholds >> plane, 0, result)
