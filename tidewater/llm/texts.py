"""Split text batches into words within a task, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.arrays import (
    to_binary_array,
    bounded_slices,
    from_binary_array,
    mix64,
    lengths_to_offsets,
)

# Bytes of text a task processes at once. Working memory is tens of times this, or the longest text if that is larger.
BATCH_BYTES = 2 << 20
MAX_CACHE_BYTES = 24 << 20

_SHORT_STRING_BYTES = 16
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitise_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about BATCH_BYTES over a text column, without splitting individual texts."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about BATCH_BYTES of text."""
    for batch in batches:
        for chunk in iter_text_slices(batch[text_col]):
            yield batch[chunk]
    release_freed_memory()


def release_freed_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks, and each allocator would retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text i is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def without_empty(self) -> TokenizedTexts:
        """Return a copy with empty words removed."""
        empty_indices = np.flatnonzero(
            (pc.binary_length(self.distinct).to_numpy() == 0)[self.codes]
        )
        return TokenizedTexts(
            self.distinct,
            np.delete(self.codes, empty_indices),
            self.offsets - np.searchsorted(empty_indices, self.offsets),
        )


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    word_lists = pc.ascii_split_whitespace(texts)
    return _dictionary_encode(
        word_lists.flatten(), lengths_to_offsets(word_lists.value_lengths().to_numpy())
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return _split_on_whitespace(texts).without_empty()


def normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, keeping only letters, marks and digits. `distinct` may contain duplicates."""
    words = _split_on_whitespace(texts)
    lowercased = pc.utf8_lower(pc.ascii_rtrim(words.distinct, ".,"))
    needs_cleaning = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_cleaning), r"[^\pL\pM\pN]+", ""
    )
    return words._replace(
        distinct=pc.replace_with_mask(lowercased, needs_cleaning, cleaned)
    ).without_empty()


def split_at_byte_pairs(texts: pa.Array, split_table: np.ndarray) -> TokenizedTexts:
    """Split between adjacent bytes a, b wherever `split_table[a, b]` is true. No bytes are dropped."""
    data, offsets = from_binary_array(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.ravel()[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        to_binary_array(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes. Hashing is vectorised for short strings."""
    data, offsets = from_binary_array(strings)
    lengths = np.diff(offsets)
    padded = np.pad(data, (0, _SHORT_STRING_BYTES))
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = mix64(lengths)
    for start in range(0, _SHORT_STRING_BYTES, 8):
        hashes = mix64(
            hashes
            ^ uint64_windows[offsets[:-1] + start]
            & _PREFIX_BYTE_MASKS[np.clip(lengths - start, 0, 8)]
        )
    long_indices = np.flatnonzero(lengths > _SHORT_STRING_BYTES)
    long_strings = (
        strings.take(long_indices)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_strings), np.uint64, len(long_indices)
    )
    return hashes


class WordTokenCache:
    """A size-limited cache of token ids per word that calls `encode` only for cache misses.

    `encode` must return each word's ids as packed uint32 bytes.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.large_binary()
        )

    def ids_of(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        batch_indices = pc.index_in(self._words, words.distinct)
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self._encode(misses.to_pylist()), pa.large_binary())]
        )
        ids, id_offsets = from_binary_array(
            self._ids.take(cache_indices).take(words.codes), np.uint32
        )
        return ids, id_offsets[words.offsets]
