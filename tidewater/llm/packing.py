"""Pack tokenised documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k + 1) of a sequence and at most 1/k belongs to size class k, and a sequence of class k holds
exactly k pieces. Placement never depends on other sequences, so each partition is packed without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewater.llm.texts import sanitise_text, release_freed_memory, iter_text_batches
from tidewater.llm.tokens import TextEncoder

_SEQUENCE_BITS = 32
_PIECES_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("sequence_id", "offset", "doc_id", "doc_tokens", "start", "length")
    ]
    + [("ids", pa.binary())]
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    classes: int = 32,
    max_slack: float = 0.03,
) -> DataFrame:
    """Tokenise documents (`doc_id, text`), append `end_id` to each, and pack them into sequences of `capacity` tokens.

    Returns one row per piece: `sequence_id`, `offset` in the sequence (pieces are contiguous), `doc_id`, the document's
    token count `doc_tokens`, `start` in the document, `length`, and the token `ids` as little-endian uint32 values.
    Every token belongs to exactly one piece. Sequence ids are unique but not consecutive.

    A document is split only if it exceeds the capacity or would leave more than `max_slack` of its size class's slot
    empty, so `max_slack=1` never splits a document that fits. A null or blank text produces only `end_id`. All rows are
    packed, including duplicates and rows with a null id; other columns are ignored.
    """
    if capacity < 1 or classes < 1 or max_slack < 0:
        raise ValueError(
            "capacity and classes must be positive, and the slack cannot be negative"
        )
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches):
        encode = TextEncoder(tokenizer_definition)
        packer = HarmonicPacker(capacity, classes, max_slack)
        release_freed_memory()
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in iter_text_batches(batches):
            token_ids, offsets = encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            documents = zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )
            completed_sequences = [
                sequence for document in documents for sequence in packer.add(*document)
            ]
            yield _to_record_batch(completed_sequences, next_sequence_id)
            next_sequence_id += len(completed_sequences)
        yield _to_record_batch(packer.finish(), next_sequence_id)

    # Sort within partitions so that packing is deterministic across task retries.
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def sequence_padding(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Count `tokens` and `padding` per sequence. Each is padded to `capacity` unless its length is a power of two."""
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"))
    return sequences.withColumn(
        "padding",
        F.when(F.bit_count("tokens") == 1, 0).otherwise(capacity - F.col("tokens")),
    )


class HarmonicPacker:
    """Keeps one open sequence per size class. The last class holds the shortest pieces and is packed with next-fit."""

    def __init__(self, capacity: int, classes: int, max_slack: float):
        self._capacity = capacity
        self._last_class = classes
        self._max_slack = max_slack
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._last_class_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> Iterator[list[Piece]]:
        """Add a document and yield any sequences it completes."""
        start = 0
        while start < len(token_ids):
            length = self._next_length(len(token_ids) - start)
            yield from self._place(
                Piece(
                    doc_id,
                    len(token_ids),
                    start,
                    length,
                    token_ids[start : start + length].tobytes(),
                )
            )
            start += length

    def finish(self) -> list[list[Piece]]:
        """Repack the pieces of all open sequences using first-fit decreasing."""
        sequences: list[list[Piece]] = []
        free_space: list[int] = []
        for piece in sorted(
            (piece for pending in self._open.values() for piece in pending),
            key=lambda piece: -piece.length,
        ):
            index = next(
                (
                    index
                    for index, available in enumerate(free_space)
                    if available >= piece.length
                ),
                len(free_space),
            )
            if index == len(free_space):
                sequences.append([])
                free_space.append(self._capacity)
            sequences[index].append(piece)
            free_space[index] -= piece.length
        return sequences

    def _next_length(self, remaining: int) -> int:
        """Return `remaining` if it is in the last class or within the slack limit, else the next class's slot size."""
        size_class = self._capacity // remaining
        if (
            size_class >= self._last_class
            or size_class
            and remaining >= (1 - self._max_slack) * (self._capacity // size_class)
        ):
            return remaining
        return self._capacity // (size_class + 1)

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        size_class = min(self._capacity // piece.length, self._last_class)
        if size_class == self._last_class:
            self._last_class_tokens += piece.length
            if self._last_class_tokens > self._capacity:
                self._last_class_tokens = piece.length
                yield self._open.pop(size_class)
        self._open[size_class].append(piece)
        if size_class < self._last_class and len(self._open[size_class]) == size_class:
            yield self._open.pop(size_class)


def _to_record_batch(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in pieces:
            rows.append((sequence_id, offset, *piece))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES_SCHEMA)))
