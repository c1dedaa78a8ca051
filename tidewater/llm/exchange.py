"""Brown word classes by exchange clustering (Kneser and Ney, 1993), distributed following Uszkoreit and Brants (2008).

The items being clustered are called units and have integer ids. In each sweep, every task iterates over its partition
of the units and moves each to the class that most increases the likelihood of the class bigram model. The class counts
are synchronised between sweeps. Only the class assignments and class bigram counts are collected to the driver.

Most units are too rare to affect each other's assignment. Bounds on their likelihood gains let many of them be assigned
in one vectorised step, with the same result as sequential processing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from tidewater.llm.tables import store
from tidewater.llm.texts import release_freed_memory

# Unit 0 marks the boundary between texts. Class 0 is reserved for it.
BORDER = 0
_PAIRS_AT_ONCE = 2_000_000
PAIRS_PER_LANE, _LANES_MERGED = 250_000_000, 8
_CELLS_PER_SHARD = 6_000_000
# Tasks cannot see each other's moves, so each sweep updates only a third of the units to avoid overshooting.
_SWEEPS_PER_PASS = 3
_CELLS_PER_ROW = 65_536
# Nearly all bigrams are rare, so counts are serialised as two bytes. Larger counts are split across several entries.
_COUNT = np.uint16
_MIN_BLOCK_UNITS, _MAX_BLOCK_UNITS = 12, 192
_NARROWINGS = 2
# A class is pruned only if its gain falls short by this margin, which is well above floating-point error.
_CLEAR_GAIN = 1e-3
_PARTIAL_COUNTS = "shard int, cells binary, counts binary"
_CONTEXTS = "turn int, unit int, neighbours binary, counts binary"

# Maps record batches to pairs of equal-length arrays: the first and second unit of each bigram.
BigramExtractor = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def count_contexts(
    rows: DataFrame, extract_bigrams: BigramExtractor, n_units: int, expected_pairs: int
) -> DataFrame:
    """Count all bigrams and return one row per unit with its sweep (`turn`) and `neighbours` and `counts` arrays.

    Neighbour n encodes unit n as a successor, and `n_units + n` as a predecessor. Tasks pre-aggregate their bigrams
    and shuffle them packed by shard. Each shard merges these sparse counts incrementally. For larger corpora, a unit's
    counts are salted across more partitions (lanes) and combined by tree aggregation. A neighbour may appear more than
    once, in which case its counts must be summed.
    """
    expected_cells = 2 * min(n_units * n_units, expected_pairs)
    n_shards = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        expected_cells // _CELLS_PER_SHARD + 1,
    )
    # A cell key packs a unit's slot above a 32-bit neighbour. Slots are ordered by shard, so sorted cells are too.
    shard_size = ceil(n_units / n_shards)

    def pack_by_shard(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cells, counts = _split_large_counts(cells, counts)
        shard_offsets = np.searchsorted(
            cells, np.arange(n_shards + 1) * shard_size << 32
        )
        offsets = np.union1d(shard_offsets, np.arange(0, len(cells), _CELLS_PER_ROW))
        arrays = {
            "cells": to_binary_array(cells, offsets),
            "counts": to_binary_array(counts, offsets),
        }
        return pa.record_batch(
            {
                "shard": (cells[offsets[:-1]] >> 32).astype(np.int32) // shard_size,
                **arrays,
            }
        )

    def pack_by_unit(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cells, counts = _split_large_counts(cells, counts)
        offsets = run_offsets(cells >> 32)
        shard, local_index = np.divmod(
            (cells[offsets[:-1]] >> 32).astype(np.int32), shard_size
        )
        arrays = {
            "neighbours": to_binary_array(cells.astype(np.int32), offsets),
            "counts": to_binary_array(counts, offsets),
        }
        return pa.record_batch(
            {
                "turn": shard % _SWEEPS_PER_PASS,
                "unit": local_index * n_shards + shard,
                **arrays,
            }
        )

    def count_pairs(
        pairs: list[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        left, right = (np.concatenate(side, dtype=np.int32) for side in zip(*pairs))
        local_index, shard = np.divmod(np.arange(n_units), n_shards)
        key_prefixes = shard * shard_size + local_index << 32
        for units, neighbours in ((left, right), (right, n_units + left)):
            yield pack_by_shard(
                *np.unique(key_prefixes[units] | neighbours, return_counts=True)
            )

    def count_partition(batches):
        pairs = []
        for pair in extract_bigrams(batches):
            pairs.append(pair)
            if sum(len(left) for left, _ in pairs) >= _PAIRS_AT_ONCE:
                yield from count_pairs(pairs)
                pairs = []
        if pairs:
            yield from count_pairs(pairs)

    def aggregate_shard(pack, batches):
        partials = []
        for batch in batches:
            partials.append(
                (
                    from_binary_array(batch["cells"], np.int64)[0],
                    from_binary_array(batch["counts"], _COUNT)[0],
                )
            )
            if sum(len(cells) for cells, _ in partials[1:]) >= _PAIRS_AT_ONCE // 2:
                partials = [_merge_counts(partials)]
        if partials:
            yield pack(*_merge_counts(partials))
        partials.clear()
        release_freed_memory()

    lanes_per_level = [expected_pairs // PAIRS_PER_LANE + 1]
    while lanes_per_level[-1] > 1:
        lanes_per_level.append(ceil(lanes_per_level[-1] / _LANES_MERGED))
    contexts = rows.mapInArrow(count_partition, _PARTIAL_COUNTS)
    for n_lanes in lanes_per_level:
        n_partitions = max(n_shards, n_lanes)
        pack, schema = (
            (pack_by_shard, _PARTIAL_COUNTS)
            if n_lanes > 1
            else (pack_by_unit, _CONTEXTS)
        )
        salted = contexts.withColumn(
            "task", (F.col("shard") + F.spark_partition_id() % n_lanes) % n_partitions
        )
        contexts = salted.repartitionById(n_partitions, "task").mapInArrow(
            partial(aggregate_shard, pack), schema
        )
    return store(contexts, "bigram-contexts")


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial `(keys, counts)` arrays into sorted distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    counts = counts.take(order)
    offsets = run_offsets(keys)
    return keys.take(offsets[:-1]), np.diff(lengths_to_offsets(counts).take(offsets))


def _split_large_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Downcast counts to _COUNT, splitting any that would overflow across repeated keys."""
    max_count = np.iinfo(_COUNT).max
    downcast = counts.astype(_COUNT)
    overflow_indices = np.flatnonzero(counts > max_count)
    if not len(overflow_indices):
        return keys, downcast
    n_extra, downcast[overflow_indices] = np.divmod(counts[overflow_indices], max_count)
    positions = np.repeat(overflow_indices, n_extra)
    return np.insert(keys, positions, keys[positions]), np.insert(
        downcast, positions, max_count
    )


def exchange_classes(
    contexts: DataFrame, n_units: int, classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class assignments and class bigram counts after `passes` passes over all units.

    Classes are initialised round-robin, so the most frequent units should have the lowest ids.
    """
    class_of = np.append(BORDER, 1 + np.arange(n_units - 1) % (classes - 1)).astype(
        np.min_scalar_type(classes)
    )
    bigrams = _compute_bigram_deltas(
        contexts, np.full_like(class_of, classes), class_of, classes
    )
    for sweep in range(passes * _SWEEPS_PER_PASS):
        active = contexts.filter(
            (F.col("unit") != BORDER) & (F.col("turn") == sweep % _SWEEPS_PER_PASS)
        )
        moves = active.mapInArrow(
            partial(_compute_class_moves, class_of, bigrams), "unit int, class long"
        ).toArrow()
        if moves.num_rows:
            old_labels = class_of.copy()
            class_of[moves["unit"].to_numpy()] = moves["class"].to_numpy()
            bigrams += _compute_bigram_deltas(active, old_labels, class_of, classes)
    return class_of.astype(np.int64), bigrams


def _compute_bigram_deltas(
    contexts: DataFrame, old_labels: np.ndarray, new_labels: np.ndarray, classes: int
) -> np.ndarray:
    """Compute the change in class bigram counts when units move from `old_labels` to `new_labels`.

    A label equal to `classes` means unassigned. Only the contexts of the moved units are required.
    """

    def compute_partition_deltas(batches):
        moved = old_labels != new_labels
        width = classes + 1
        # Side 0: successors. Side 1: predecessors. Side 2 is dropped so a pair of moved units counts only at its first.
        sides = width * np.append(
            np.zeros(len(moved), np.int32), moved.astype(np.int32) + 1
        )
        states = [
            (sign, class_of, sides + np.tile(class_of, 2))
            for sign, class_of in ((-1, old_labels), (1, new_labels))
        ]
        totals = np.zeros(width * 3 * width)
        for batch in batches:
            batch = batch.filter(moved[batch["unit"].to_numpy()])
            neighbours, offsets = from_binary_array(batch["neighbours"], np.int32)
            counts = from_binary_array(batch["counts"], _COUNT)[0].astype(float)
            for sign, class_of, side_and_class in states:
                cells = np.repeat(
                    class_of[batch["unit"].to_numpy()].astype(np.int64) * 3 * width,
                    np.diff(offsets),
                )
                cells += side_and_class.take(neighbours)
                totals += sign * np.bincount(cells, counts, len(totals))
        totals = totals.reshape(width, 3, width)[:classes, :, :classes]
        deltas = totals[:, 0] + totals[:, 1].T
        yield pa.record_batch(
            {"cell": np.flatnonzero(deltas), "count": deltas[deltas != 0]}
        )

    cells = (
        contexts.mapInArrow(compute_partition_deltas, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), classes * classes
    ).reshape(classes, classes)


def _compute_class_moves(
    class_of: np.ndarray, bigrams: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    class_of, bigrams, classes = class_of.astype(np.int32), bigrams.copy(), len(bigrams)
    side_and_class = np.append(class_of, classes + class_of).astype(
        np.min_scalar_type(2 * classes)
    )
    for batch in batches:
        units, (neighbours, offsets) = batch["unit"].to_numpy(), from_binary_array(
            batch["neighbours"], np.int32
        )
        counts = from_binary_array(batch["counts"], _COUNT)[0]
        row_indices = offsets_to_parent_indices(offsets)
        self_loops, last_conflicts = _find_self_loops_and_conflicts(
            units, len(class_of), row_indices, neighbours, counts
        )
        for block in _blocks(last_conflicts):
            block_units = units[block]
            span = slice(offsets[block.start], offsets[block.stop])
            cells = (row_indices[span] - block.start) * (
                2 * classes
            ) + side_and_class.take(neighbours[span])
            contexts = np.bincount(
                cells, counts[span], len(block_units) * 2 * classes
            ).reshape(len(block_units), -1)
            new_labels = _move_sequentially(
                bigrams, class_of[block_units], contexts, self_loops[block]
            )
            side_and_class[block_units], side_and_class[len(class_of) + block_units] = (
                new_labels,
                classes + new_labels,
            )
        moved = units[side_and_class[units] != class_of[units]]
        yield pa.record_batch(
            {"unit": moved, "class": side_and_class[moved].astype(np.int64)}
        )


def _find_self_loops_and_conflicts(
    units: np.ndarray,
    n_units: int,
    row_indices: np.ndarray,
    neighbours: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's self-loop count and the index of its closest earlier neighbour in `units` (-1 if none)."""
    positions = np.full(2 * n_units, -1, np.int32)
    positions[units] = positions[n_units + units] = np.arange(len(units))
    in_batch = np.flatnonzero((positions >= 0).take(neighbours))
    row_indices = row_indices[in_batch]
    neighbours = neighbours[in_batch]
    last_conflicts = np.full(len(units), -1)
    np.maximum.at(
        last_conflicts,
        row_indices,
        np.where(positions[neighbours] < row_indices, positions[neighbours], -1),
    )
    return (
        np.bincount(
            row_indices,
            counts[in_batch] * (neighbours == units[row_indices]),
            len(units),
        ),
        last_conflicts,
    )


def _blocks(last_conflicts: np.ndarray) -> Iterator[slice]:
    """Split units into contiguous blocks with no two neighbours, so a move cannot change a context in its block."""
    start = 0
    for position, neighbour in enumerate(last_conflicts.tolist()):
        if neighbour >= start or position - start == _MAX_BLOCK_UNITS:
            yield slice(start, position)
            start = position
    if len(last_conflicts):
        yield slice(start, len(last_conflicts))


def _move_sequentially(
    bigrams: np.ndarray,
    old_labels: np.ndarray,
    contexts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Reassign units as if calling `move_to_best` on each row of `contexts`. No two units may be neighbours."""
    classes = len(bigrams)

    def move_unit(row: int) -> int:
        return move_to_best(
            bigrams,
            old_labels[row],
            contexts[row, :classes],
            contexts[row, classes:],
            self_loops[row],
        )

    if len(old_labels) < _MIN_BLOCK_UNITS:
        return np.array([move_unit(row) for row in range(len(old_labels))])
    current_mask = np.arange(classes) == old_labels[:, None]
    unit_counts = np.column_stack(
        [contexts - np.tile(current_mask * self_loops[:, None], 2), self_loops]
    )
    candidate_mask = _candidate_class_mask(bigrams, current_mask, unit_counts)
    new_labels = candidate_mask.argmax(axis=1)
    deltas = candidate_mask.astype(float) - current_mask
    start = 0
    for row in np.flatnonzero(candidate_mask.sum(axis=1) > 1).tolist():
        if start < row:
            bigrams += _count_class_pairs(deltas[start:row], unit_counts[start:row])
        new_labels[row], start = move_unit(row), row + 1
    bigrams += _count_class_pairs(deltas[start:], unit_counts[start:])
    return new_labels


def _count_class_pairs(weights: np.ndarray, unit_counts: np.ndarray) -> np.ndarray:
    """Compute the units' contribution to the class bigram counts, given one row of class `weights` per unit.

    Each row of `unit_counts` holds successor counts by class, then predecessor counts by class (both excluding
    self-loops), and finally the self-loop count.
    """
    classes = weights.shape[1]
    sums = weights.T.astype(float) @ unit_counts
    return sums[:, :classes] + sums[:, classes:-1].T + np.diag(sums[:, -1])


def _candidate_class_mask(
    bigrams: np.ndarray, current_mask: np.ndarray, unit_counts: np.ndarray
) -> np.ndarray:
    """Return a unit-by-class mask that is false where the class cannot be chosen, whichever units move first.

    The marginal gain of n log n is bounded by its derivatives at the minimum and maximum reachable n. The bounds
    tighten as candidate classes are pruned.
    """
    classes = len(bigrams)

    def bound_gains(pair_counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        slopes, sizes = (
            1 + np.log(np.maximum(counts, 1 / np.e)) for counts in (pair_counts, sizes)
        )
        return unit_counts @ np.vstack(
            [slopes.T - 2 * sizes, slopes, slopes.diagonal() - 2 * sizes]
        )

    totals = unit_counts[:, :classes].sum(axis=1) + unit_counts[:, -1]
    min_counts = bigrams - _count_class_pairs(current_mask, unit_counts)
    min_sizes = bigrams.sum(axis=1) - totals @ current_mask
    mask = np.tile(np.arange(classes) != BORDER, (len(unit_counts), 1))
    for _ in range(_NARROWINGS):
        reachable = (mask | current_mask).astype(float)
        min_gain = np.where(
            mask, bound_gains(min_counts, min_sizes + totals @ reachable), -np.inf
        ).max(axis=1, keepdims=True)
        mask &= (
            bound_gains(
                min_counts + _count_class_pairs(reachable, unit_counts), min_sizes
            )
            >= min_gain - _CLEAR_GAIN
        )
    return mask


def move_to_best(
    bigrams: np.ndarray,
    old_label: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> int:
    """Move a unit to the class that maximises the likelihood, updating `bigrams` in place, and return that class.

    `following` and `preceding` count its neighbours by class. Both include `self_loops`, the number of times the unit
    follows itself.
    """
    if self_loops:
        following = following.copy()
        preceding = preceding.copy()
        following[old_label] -= self_loops
        preceding[old_label] -= self_loops
    size = following.sum() + self_loops
    class_sizes = bigrams.sum(axis=1)
    class_sizes[old_label] -= size
    bigrams[old_label] -= following
    bigrams[:, old_label] -= preceding
    bigrams[old_label, old_label] -= self_loops

    # One column per class. Its gain is the sum of n log n over the first half of the rows minus the second half.
    successors = following.nonzero()[0]
    predecessors = preceding.nonzero()[0]
    diagonal = bigrams.diagonal()[None]
    cells = np.concatenate([bigrams.T[successors], bigrams.take(predecessors, axis=0)])
    increments = np.concatenate([following[successors], preceding[predecessors]])[
        :, None
    ]
    sizes = class_sizes[None]
    new_sizes = class_sizes[None] + size
    diagonal_with_following = diagonal + following
    positive_terms = (
        cells + increments,
        diagonal_with_following + preceding + self_loops,
        diagonal,
        sizes,
        sizes,
    )
    terms = np.concatenate(
        [
            *positive_terms,
            cells,
            diagonal_with_following,
            diagonal + preceding,
            new_sizes,
            new_sizes,
        ]
    )
    np.maximum(terms, 1.0, out=terms)
    terms *= np.log(terms)
    gains = (terms[: len(terms) // 2] - terms[len(terms) // 2 :]).sum(axis=0)
    gains[BORDER] = -np.inf
    best_label = int(gains.argmax())
    new_label = best_label if gains[best_label] > gains[old_label] + 1e-6 else old_label

    bigrams[new_label] += following
    bigrams[:, new_label] += preceding
    bigrams[new_label, new_label] += self_loops
    return new_label
