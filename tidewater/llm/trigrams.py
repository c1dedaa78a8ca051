"""Character trigrams. Padded at both ends, a text of length n has n + 2 trigrams, and one edit changes at most three."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidewater.llm.arrays import bounded_slices, lengths_to_offsets

SLOT_BITS = 16
_COUNTS_PER_BATCH = 1_000_000


class Trigrams(NamedTuple):
    """Hashed trigrams for a batch of texts: the hash slots of text i are `slots[offsets[i]:offsets[i + 1]]`."""

    slots: np.ndarray
    offsets: np.ndarray


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_trigrams(texts: list[str]) -> Trigrams:
    """Hash the trigrams of each text. Collisions can only overestimate the overlap between texts."""
    code_points = to_code_points("\0\0".join(["", *texts, ""]))
    hashes = np.zeros(len(code_points) - 2, np.uint32)
    for offset in range(3):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return Trigrams(
        (hashes >> (32 - SLOT_BITS)).astype(np.intp),
        lengths_to_offsets([len(text) + 2 for text in texts]),
    )


def share_enough_trigrams(
    texts: list[str], pairs: np.ndarray, max_lengths: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair of indices into `texts` shares enough trigrams to possibly be within `max_edits` edits.

    `max_lengths` holds the length of each pair's longer text. Overlap is a multiset intersection, which distinguishes
    a text that repeats a few words from the many texts that contain each of those words once.
    """
    hash_bits = min(int(4 * max_lengths.max()).bit_length(), SLOT_BITS)
    count_type = np.min_scalar_type(max_lengths.max() + 2).type
    overlap = np.empty(len(pairs), np.int64)
    for chunk in bounded_slices(
        np.maximum(4 * max_lengths, 1 << hash_bits), _COUNTS_PER_BATCH
    ):
        text_indices, local_pairs = np.unique(pairs[chunk], return_inverse=True)
        slots, offsets = hash_trigrams([texts[i] for i in text_indices.tolist()])
        slots >>= SLOT_BITS - hash_bits
        slots += (np.arange(len(text_indices)) << hash_bits).repeat(np.diff(offsets))
        counts = np.zeros((len(text_indices), 1 << hash_bits), count_type)
        np.add.at(counts.ravel(), slots, count_type(1))
        overlap[chunk] = np.minimum(
            counts[local_pairs[:, 0]], counts[local_pairs[:, 1]]
        ).sum(axis=1, dtype=count_type)
    return overlap >= max_lengths + 2 - 3 * max_edits
