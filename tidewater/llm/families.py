"""Blocking of texts into overlapping families, such as languages, so that any two similar texts share a family.

Each pair of families partitions the set of all trigrams. If two texts each have few trigrams from the other's family,
their overlap is too small for them to be similar. A text is therefore assigned to its nearest family and to every other
family for which its trigram count reaches that threshold. This holds for any partitioning of the trigrams, so the
training sample affects only performance.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import compress
from typing import NamedTuple

import numpy as np

from tidewater.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tidewater.llm.trigrams import SLOT_BITS, Trigrams, to_code_points, hash_trigrams

# A 64-bit word packs one byte per family, so a single addition updates all counters.
MAX_FAMILIES = 8
_MAX_TRIGRAMS_PER_SUM = 255
_CHARACTERS_PER_BATCH = 50_000
_PROFILE_SYMBOLS = 251
_CLUSTERING_PASSES = 10


class FamilyModel(NamedTuple):
    """Lookup tables from trigram hash slots to families.

    `owners` flags the family in which each slot is most frequent. For each family and slot, `ceded` flags the families
    that outrank it.
    """

    edit_share: Fraction
    owners: np.ndarray
    ceded: np.ndarray

    def of(self, texts: list[str]) -> np.ndarray:
        """Return a family membership bitmask for each text, independent of the other texts."""
        bitmasks = np.ones(len(texts), np.int32)
        if len(self.ceded) > 1:
            for batch in bounded_slices(
                np.fromiter(map(len, texts), np.int64), _CHARACTERS_PER_BATCH
            ):
                bitmasks[batch] = np.packbits(
                    _compute_memberships(self, hash_trigrams(texts[batch])),
                    bitorder="little",
                )
        return bitmasks


def fit_families(sample: list[str], edit_share: Fraction) -> FamilyModel:
    """Cluster the sample, repeatedly merge the two clusters that overlap most, and return the lowest-cost model."""
    best_model = _build_family_model(edit_share, np.ones((1, 1)))
    best_cost = 1.0
    if not sample or 3 * edit_share >= 1:
        return best_model
    sizes, labels = np.fromiter(map(len, sample), np.int64), _cluster_texts(sample)
    while (labels != labels[0]).any():
        labels = np.unique(labels, return_inverse=True)[1]
        clusters = (
            list(compress(sample, labels == family))
            for family in range(labels.max() + 1)
        )
        counts = np.array(
            [
                np.bincount(hash_trigrams(texts).slots, minlength=1 << SLOT_BITS)
                for texts in clusters
            ]
        )
        model = _build_family_model(
            edit_share, counts / counts.sum(axis=1, keepdims=True)
        )
        memberships = model.of(sample)[:, None] >> np.arange(len(counts)) & 1
        proportions = sizes @ memberships / sizes.sum()
        # Estimate the cost as the remaining candidate pairs weighted by the replication factor.
        cost = (proportions @ proportions) * proportions.sum()
        if cost < best_cost:
            best_model, best_cost = model, cost
        overlaps = np.array(
            [
                memberships[labels == family].mean(axis=0)
                for family in range(len(counts))
            ]
        )
        np.fill_diagonal(overlaps, -1)
        source, target = divmod(overlaps.argmax(), len(counts))
        labels[labels == source] = target
    return best_model


def _build_family_model(edit_share: Fraction, frequencies: np.ndarray) -> FamilyModel:
    slot_freqs = np.zeros((frequencies.shape[1], MAX_FAMILIES))
    slot_freqs[:, : len(frequencies)] = frequencies.T
    owners = slot_freqs.argmax(axis=1, keepdims=True) == np.arange(MAX_FAMILIES)
    # Break ties in favour of the lower index, so exactly one family in each pair gets the slot.
    own_freqs = frequencies[:, :, None]
    is_earlier = np.arange(MAX_FAMILIES) < np.arange(len(frequencies))[:, None, None]
    ceded = (slot_freqs > own_freqs) | (slot_freqs == own_freqs) & is_earlier
    return FamilyModel(
        edit_share, owners.view(np.uint64)[:, 0], ceded.view(np.uint64)[:, :, 0]
    )


def _compute_memberships(model: FamilyModel, trigrams: Trigrams) -> np.ndarray:
    """Return a boolean text-by-family membership matrix.

    The threshold for joining an additional family is half the number of trigrams guaranteed to be unaffected by edits.
    """
    sizes, (edits, characters) = (
        np.diff(trigrams.offsets),
        model.edit_share.as_integer_ratio(),
    )
    nearest = _sum_flags_by_family(
        model.owners.take(trigrams.slots), trigrams.offsets
    ).argmax(axis=1)
    other_counts = _sum_flags_by_family(
        model.ceded.take((nearest << SLOT_BITS).repeat(sizes) | trigrams.slots),
        trigrams.offsets,
    )
    min_unchanged = sizes * characters - 3 * edits * (sizes - 2)
    memberships = 2 * characters * other_counts >= min_unchanged[:, None]
    memberships[np.arange(len(sizes)), nearest] = True
    return memberships


def _sum_flags_by_family(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each text's flags by family, in chunks small enough that the one-byte counters cannot overflow."""
    n_chunks = -(-np.diff(offsets) // _MAX_TRIGRAMS_PER_SUM)
    sums = np.add.reduceat(
        flags,
        offsets[:-1].repeat(n_chunks)
        + _MAX_TRIGRAMS_PER_SUM * concat_ranges(0, n_chunks),
    )
    return np.add.reduceat(
        sums.view(np.uint8).reshape(-1, MAX_FAMILIES),
        lengths_to_offsets(n_chunks)[:-1],
        dtype=np.int64,
    )


def _cluster_texts(texts: list[str]) -> np.ndarray:
    """Return each text's k-means cluster label, using character frequencies and k-means++ style initialisation."""
    cells = (
        offsets_to_parent_indices(lengths_to_offsets(list(map(len, texts))))
        * _PROFILE_SYMBOLS
    )
    cells += to_code_points("".join(texts)) % _PROFILE_SYMBOLS
    counts = np.bincount(cells, minlength=len(texts) * _PROFILE_SYMBOLS).reshape(
        len(texts), -1
    )

    def to_unit_vectors(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1))

    features = to_unit_vectors(counts)
    rng = np.random.default_rng(0)
    centroids = features[:1]
    while len(centroids) < MAX_FAMILIES:
        weights = (
            np.maximum(1 - (features @ centroids.T).max(axis=1), 0) * counts.sum(axis=1)
            + 1e-9
        )
        centroids = np.vstack(
            [centroids, features[rng.choice(len(texts), p=weights / weights.sum())]]
        )
    for _ in range(_CLUSTERING_PASSES):
        labels = (features @ centroids.T).argmax(axis=1)
        centroids = to_unit_vectors(np.eye(MAX_FAMILIES)[labels].T @ counts)
    return labels
