"""Edit distance threshold checks that short-circuit on cheap bounds where possible."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np

# (left, right) word offsets to try when realigning after a mismatch, nearest first.
_SKIP_OFFSETS = [
    (left, total - left) for total in range(1, 9) for left in range(total + 1)
]
# Characters are hashed into an alphabet of this size. Collisions can only lower the distance.
_ALPHABET_SIZE = 61
# Below this many pairs per 64-character block, vectorising is slower than checking pairs individually.
_MIN_PAIRS_PER_WORD = 12
_CHARACTERS_PER_BATCH = 2_000_000


def within_edits(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most `limit`."""
    if abs(len(left) - len(right)) > limit:
        return False
    if _word_alignment_cost(left.split(" "), right.split(" "), limit) <= limit:
        return True
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([left, right]))
        left, right = left[prefix_length:][::-1], right[prefix_length:][::-1]
    # Distances never decrease along a diagonal of the DP matrix, so its first ninth rejects most unrelated texts.
    trim_lengths = 2 * min(len(left), len(right)) // 3, 0
    return all(
        edit_distance(left[: len(left) - trim], right[: len(right) - trim]) <= limit
        for trim in trim_lengths
    )


def _word_alignment_cost(left: list[str], right: list[str], limit: int) -> int:
    """Return a linear-time upper bound on the edit distance by greedily aligning words and replacing the gaps."""

    def replacement_cost(old: list[str], new: list[str]) -> int:
        return max(sum(map(len, old)) + len(old), sum(map(len, new)) + len(new))

    cost = i = j = 0
    while i < len(left) and j < len(right) and cost <= limit:
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        matches = (
            (a, b)
            for a, b in _SKIP_OFFSETS
            if left[i + a : i + a + 2] == right[j + b : j + b + 2]
        )
        left_skip, right_skip = next(matches, (1, 1))
        cost += replacement_cost(left[i : i + left_skip], right[j : j + right_skip])
        i, j = i + left_skip, j + right_skip
    return cost + replacement_cost(left[i:], right[j:])


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance, encoding each DP matrix column as bit vectors of its deltas (Myers, 1999)."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    v_pos, v_neg = column_mask, 0
    for character in right:
        matches = char_masks.get(character, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = (v_neg | column_mask ^ (diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | column_mask ^ (diag_zero | h_pos)) & column_mask
        v_neg = h_pos & diag_zero & column_mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def to_code_point_matrix(texts: list[str], width: int) -> np.ndarray:
    """Return one row of code points per text, truncated or zero-padded to `width`."""
    return np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width)


def may_be_within_edits(
    texts: list[str], pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return a mask over pairs of indices into `texts`, false where the prefixes alone exceed the edit limit."""
    num_blocks = int(limits.max()) * 7 // 4 // 64 + 1
    is_candidate = np.ones(len(pairs), bool)
    batch_size = 1 + _CHARACTERS_PER_BATCH // (64 * num_blocks)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(pairs), batch_size)
    ):
        if len(pairs[batch]) < _MIN_PAIRS_PER_WORD * num_blocks:
            break
        text_indices, local_pairs = np.unique(pairs[batch], return_inverse=True)
        batch_texts = [texts[i] for i in text_indices.tolist()]
        lengths = np.fromiter(map(len, batch_texts), np.int64)
        shorter, longer = np.take_along_axis(
            local_pairs, lengths[local_pairs].argsort(axis=1), axis=1
        ).T
        symbols = (
            to_code_point_matrix(batch_texts, 64 * num_blocks) % _ALPHABET_SIZE
        ).astype(np.uint8)
        deltas = _compute_last_row_deltas(
            symbols[longer].T.copy(), symbols[shorter].T.copy()
        )
        # Read the last row where it crosses the diagonal ending at the full distance. Matching padding adds no edits.
        before_diagonal = np.arange(len(deltas))[:, None] < len(deltas) - (
            lengths[longer] - lengths[shorter]
        )
        is_candidate[batch] = (
            len(deltas) + (deltas * before_diagonal).sum(axis=0) <= limits[batch]
        )
    return is_candidate


def _compute_last_row_deltas(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the last DP row's deltas for each column of symbols, vectorising `edit_distance` in 64-row blocks."""
    num_pairs = left.shape[1]
    carry_pos = np.ones_like(right)
    carry_neg = np.zeros_like(right)
    offsets = _ALPHABET_SIZE * np.arange(num_pairs)
    for block in left.reshape(-1, 64, num_pairs):
        char_masks = np.zeros(_ALPHABET_SIZE * num_pairs, np.uint64)
        for position, symbols in enumerate(block):
            np.add.at(char_masks, offsets + symbols, np.uint64(1 << position))
        v_pos = ~np.zeros(num_pairs, np.uint64)
        v_neg = np.zeros(num_pairs, np.uint64)
        for position, symbols in enumerate(right):
            matches = char_masks.take(offsets + symbols) | v_neg | carry_neg[position]
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = v_pos & diag_zero
            h_pos_shifted = h_pos << 1 | carry_pos[position]
            h_neg_shifted = h_neg << 1 | carry_neg[position]
            carry_pos[position], carry_neg[position] = h_pos >> 63, h_neg >> 63
            v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
            v_neg = h_pos_shifted & diag_zero
    return carry_pos.view(np.int8) - carry_neg.view(np.int8)
