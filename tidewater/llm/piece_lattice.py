"""Segment a batch of words into SentencePiece pieces using a suffix array.

The words are concatenated and their suffixes sorted. A binary search for each piece finds the range of suffixes that
start with it, which gives every edge of the lattice. Edges are relaxed in position order, vectorised across words.

A unigram model selects the highest-scoring path (Viterbi). A BPE model accepts an edge only if applying the merges
would leave it and the preceding piece unchanged. Exactly one path consists of such compatible pairs, and it matches
the BPE encoding of the whole word (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidewater.llm.arrays import (
    to_binary_array,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tidewater.llm.piece_model import BYTE, NORMAL, PieceModel

_CHARACTERS_PER_BATCH = 200_000
# Relaxation is vectorised up to this position in a word. So few words are longer that a scalar loop is faster there.
_VECTORISED_STEPS = 48
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of every suffix, sorted by at least the first `depth` symbols using prefix doubling."""
    keys = symbols.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        if keys.max() >> 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        shifted_keys = np.pad(keys, (0, prefix_length))[prefix_length:]
        keys = keys * (keys.max() + 1) + shifted_keys
        prefix_length = 2 * prefix_length
    return np.argsort(keys)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Segmenter:
    """Segments words using precomputed lookup tables. Piece id `_unknown` marks one out-of-vocabulary character."""

    def __init__(self, model: PieceModel):
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if model.kinds[piece_id] == NORMAL
        }
        self._unknown = len(model.pieces)
        self._lengths = np.array([*map(len, model.pieces), 1])
        self._searched = np.array([vocab[piece] for piece in sorted(vocab)])
        self._scores = np.append(
            model.scores, model.scores[self._searched].min() - _UNKNOWN_PENALTY
        )
        self._depth = int(self._lengths[self._searched].max())
        self._byte_ids = np.array(
            sorted(np.flatnonzero(model.kinds == BYTE), key=model.pieces.__getitem__)
        )

        # Symbol 0 terminates a word, 1 is any character outside the alphabet, and the rest follow in code point order.
        alphabet = np.unique(_to_code_points("".join(vocab)))
        self._symbols = np.ones(
            alphabet[-1] + 2, np.min_scalar_type(len(alphabet) + 2).newbyteorder(">")
        )
        self._symbols[alphabet] = 2 + np.arange(len(alphabet))
        self._lowest, self._highest = (
            self._search_keys(sorted(vocab), fill_value)
            for fill_value in (0, len(alphabet) + 2)
        )
        self._merges = (
            _MergeHistories(model, vocab, self._depth) if model.merges_pairs else None
        )

        # Text can be split at a character boundary if no piece contains the byte pair that spans it.
        self.cuts = np.ones((256, 256), bool)
        self.cuts[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in vocab), np.uint8
        )
        self.cuts[vocab_bytes[:-1], vocab_bytes[1:]] = False

    def _search_keys(self, pieces: list[str], fill_value: int) -> np.ndarray:
        keys = np.full((len(pieces), self._depth), fill_value, self._symbols.dtype)
        piece_mask = np.arange(self._depth) < self._lengths[self._searched, None]
        keys[piece_mask] = self._symbols[_to_code_points("".join(pieces))]
        return keys.view(f"S{keys.strides[0]}").ravel()

    def encode(self, words: list[str]) -> Iterator[bytes]:
        """Yield the token ids of each non-empty word as packed uint32 bytes."""
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        for batch_slice in bounded_slices(word_lengths, _CHARACTERS_PER_BATCH):
            yield from self._encode_batch(
                "\0".join(words[batch_slice]) + "\0", word_lengths[batch_slice]
            )

    def _encode_batch(self, text: str, word_lengths: np.ndarray) -> np.ndarray:
        code_points = _to_code_points(text)
        word_offsets = lengths_to_offsets(word_lengths + 1)
        symbols = self._symbols.take(code_points, mode="clip")
        symbols[word_offsets[1:] - 1] = 0
        last_pieces = self._relax(
            *self._edges(symbols), depths=concat_ranges(0, word_lengths + 1)
        )

        on_path = np.zeros(len(symbols), bool)
        word_starts = word_offsets[:-1]
        ends = word_offsets[1:] - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_pieces[ends]]
            word_starts, ends = (
                word_starts[ends > word_starts],
                ends[ends > word_starts],
            )
        ends = np.flatnonzero(on_path)

        pieces = last_pieces[ends]
        token_counts = np.ones(len(ends), np.int64)
        unknown_chars = code_points[ends[pieces == self._unknown] - 1]
        token_counts[pieces == self._unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        token_ids = np.repeat(pieces, token_counts).astype(np.uint32)
        token_ids[token_ids == self._unknown] = self._byte_ids[
            list(unknown_chars.tobytes().decode("utf-32-le").encode())
        ]
        return to_binary_array(
            token_ids,
            lengths_to_offsets(token_counts)[np.searchsorted(ends, word_offsets)],
        ).to_numpy(zero_copy_only=False)

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every lattice edge."""
        suffix_array = build_suffix_array(symbols, self._depth)
        prefixes = np.lib.stride_tricks.sliding_window_view(
            np.pad(symbols, (0, self._depth)), self._depth
        )[suffix_array]
        prefixes = (
            prefixes.astype(self._symbols.dtype, copy=False)
            .view(self._lowest.dtype)
            .ravel()
        )
        range_starts = np.searchsorted(prefixes, self._lowest)
        match_counts = np.searchsorted(prefixes, self._highest, "right") - range_starts
        starts = suffix_array[concat_ranges(range_starts, match_counts)]
        pieces = np.repeat(self._searched, match_counts)

        is_unknown = symbols != 0
        is_unknown[starts[self._lengths[pieces] == 1]] = False
        unknown_starts = np.flatnonzero(is_unknown)
        return np.append(starts, unknown_starts), np.append(
            pieces, np.full(len(unknown_starts), self._unknown)
        )

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Return the last piece of the best path to each position. `depths` is each position's offset in its word."""
        ends = starts + self._lengths[pieces]
        lattice = np.full((len(depths), self._depth + 2), self._unknown, np.int32)
        lattice[starts, ends - starts] = pieces
        steps = np.minimum(depths, _VECTORISED_STEPS + 1).astype(np.uint8)[ends]
        vectorised_edges, scalar_edges = np.split(
            np.argsort(steps, kind="stable"),
            [np.count_nonzero(steps <= _VECTORISED_STEPS)],
        )

        best_scores = np.where(depths == 0, 0, -np.inf)
        last_pieces = np.full(len(depths), self._unknown)
        for edges in np.split(
            vectorised_edges, run_offsets(steps[vectorised_edges])[1:-1]
        ):
            start = starts[edges]
            end = ends[edges]
            piece = pieces[edges]
            if self._merges:
                selected = self._merges.stay_apart(
                    last_pieces[start], piece, start, lattice
                )
            else:
                path_scores = best_scores[start] + self._scores[piece]
                ranked = np.lexsort((start, -path_scores, end))
                selected = ranked[run_offsets(end[ranked])[:-1]]
                best_scores[end[selected]] = path_scores[selected]
            last_pieces[end[selected]] = piece[selected]

        compatibility_cache: dict[tuple[int, int], bool] = {}
        scalar_edges = scalar_edges[
            np.lexsort((starts[scalar_edges], ends[scalar_edges]))
        ]
        for start, end, piece in zip(
            starts[scalar_edges], ends[scalar_edges], pieces[scalar_edges]
        ):
            pair = (last_pieces[start], piece)
            path_score = best_scores[start] + self._scores[piece]
            if self._merges and pair not in compatibility_cache:
                (compatibility_cache[pair],) = self._merges.stay_apart(
                    *np.reshape([*pair, start], (3, 1)), lattice
                )
            if (
                compatibility_cache[pair]
                if self._merges
                else path_score > best_scores[end]
            ):
                last_pieces[end], best_scores[end] = piece, path_score
        return last_pieces


class _MergeHistories:
    """The BPE merges that build each piece from its characters, stored as one row of states per piece.

    Each state holds the score of the next merge and the lengths of the current first and last parts.
    """

    def __init__(self, model: PieceModel, vocab: dict[str, int], max_piece_length: int):
        self._depth = max_piece_length
        self._unknown = len(model.pieces)
        self._scores = np.append(model.scores, -np.inf).astype(np.float32)
        self._next_score = np.full(
            len(self._scores) * max_piece_length, -np.inf, np.float32
        )
        self._first, self._last = np.ones((2, len(self._next_score)), np.int16)
        self._built = np.ones(len(self._scores), bool)
        piece_scores = {
            piece: model.scores[piece_id].item() for piece, piece_id in vocab.items()
        }
        for piece, piece_id in vocab.items():
            parts = list(piece)
            for state in range(
                piece_id * max_piece_length, piece_id * max_piece_length + len(piece)
            ):
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                best_score = max(merge_scores, default=-np.inf)
                self._next_score[state], self._first[state], self._last[state] = (
                    best_score,
                    len(parts[0]),
                    len(parts[-1]),
                )
                if best_score == -np.inf:
                    break
                merge_index = merge_scores.index(best_score)
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            self._built[piece_id] = len(parts) == 1

    def stay_apart(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        boundaries: np.ndarray,
        lattice: np.ndarray,
    ) -> np.ndarray:
        """Return, for each pair of adjacent pieces, whether BPE encodes their combined text as those same two pieces.

        Replays both merge histories, highest score first and leftmost on ties, until a merge across the boundary
        would take priority. `lattice[start, length]` is the id of the piece that spans those characters.
        """
        is_compatible = self._built[right_ids]
        pairs = np.flatnonzero(is_compatible & (left_ids != self._unknown))
        left_state = left_ids[pairs] * self._depth
        right_state = right_ids[pairs] * self._depth
        boundary = boundaries[pairs]
        while len(pairs):
            left_length = self._last[left_state]
            cross_score = self._scores[
                lattice[
                    boundary - left_length,
                    np.minimum(left_length + self._first[right_state], self._depth + 1),
                ]
            ]
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_compatible[pairs[merges_across]] = False
            active = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            )
            left_state = (left_state + (left_score >= right_score))[active]
            right_state = (right_state + (left_score < right_score))[active]
            pairs, boundary = pairs[active], boundary[active]
        return is_compatible
