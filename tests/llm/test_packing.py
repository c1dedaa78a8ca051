"""Tests that harmonic packing includes every token exactly once, matches the tokenizer and adds little padding."""

import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, dirtiest_data, physical_plan
from tidewater.llm import jobs
from tidewater.llm.packing import HarmonicPacker, pack_documents, sequence_padding
from tidewater.llm.tokens import TextEncoder, resolve_tokenizer_path

TOKENIZER_PATH = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = TextEncoder(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
EDGE_CASE_FRAGMENTS = [
    *"aSt'.,!1 \n\t\x0b\x1c ̸́<Σéİ語😀",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def ids_of(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def packed(lengths, *packer_args):
    packer = HarmonicPacker(*packer_args)
    full_sequences = [
        sequence
        for n, length in enumerate(lengths)
        for sequence in packer.add(n, np.zeros(length, np.uint32))
    ]
    return full_sequences, packer.finish()


def assert_contiguous(pieces, capacity):
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence in groupby(sorted_pieces, key=lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= capacity
            and min(lengths) > 0
        )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    ids, offsets = ENCODER(pa.array(texts))
    assert ENCODER.word_by_word
    assert [
        [*token_ids.tolist(), 2] for token_ids in np.split(ids, offsets[1:-1])
    ] == list(map(ids_of, texts))


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "one  two\n\n\nthree, four\n\n"
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"))
    assert not encoder.word_by_word
    assert (
        encoder(pa.array([text]))[0].tolist()
        == Tokenizer.from_file(path).encode(text).ids
    )


def test_each_size_class_packs_a_fixed_number_of_whole_documents():
    full_sequences, flushed_sequences = packed(
        [60, 34, 26, 50, 33, 30, 40, 51, 20], 100, 10, 1.0
    )
    assert [[piece.length for piece in sequence] for sequence in full_sequences] == [
        [60],
        [34, 50],
        [26, 33, 30],
        [51],
    ]
    assert [[piece.length for piece in sequence] for sequence in flushed_sequences] == [
        [40, 20]
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3000), max_size=60),
    st.integers(1, 1000),
    st.integers(1, 40),
    st.floats(0, 1),
)
def test_packs_every_token_once_within_capacity(lengths, capacity, num_classes, slack):
    sequences = sum(packed(lengths, capacity, num_classes, slack), [])
    assert all(
        0 < sum(piece.length for piece in sequence) <= capacity
        for sequence in sequences
    )
    end_offsets = Counter()
    for piece in sorted(piece for sequence in sequences for piece in sequence):
        assert piece.start == end_offsets[piece.doc_id]
        end_offsets[piece.doc_id] += piece.length
    assert end_offsets == dict(enumerate(lengths))


def test_job_packs_every_document_with_little_padding(spark):
    result_df = jobs.harmonic_packing(spark, dirtiest_data())
    pieces = sorted(result_df.collect())
    end_offsets = Counter()
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in read_table_rows(
            dirtiest_data(), "documents", "doc_id", "text"
        )
    }
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            end_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
        end_offsets[piece.doc_id] += piece.length
    assert end_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert_contiguous(pieces, 4096)
    assert (
        sequence_padding(result_df).groupBy().sum("padding").first()[0]
        < 0.015 * end_offsets.total()
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "no id"), (4, "twice"), (4, "twice")]
    rows.append((5, " ".join(generate_words(100_000, seed=0))))
    result_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        TOKENIZER_PATH,
        end_id=2,
        capacity=512,
    )
    assert "Exchange" not in physical_plan(result_df)
    pieces = sorted(result_df.collect(), key=lambda piece: piece.start)
    assert_contiguous(pieces, 512)
    for (doc_id, text), copies in Counter(rows).items():
        id_bytes = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert np.frombuffer(id_bytes, "<u4").tolist() == ids_of(text) * copies
    assert (
        pack_documents(documents(spark, []), TOKENIZER_PATH, end_id=2).collect() == []
    )


def test_packing_is_independent_of_input_row_order(spark):
    rows = [(n, "word " * (n * 37 % 400)) for n in range(100)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, input_rows).coalesce(1), TOKENIZER_PATH, 2, 256)
        for input_rows in (rows, rows[::-1])
    )
    assert_rows(forward_df, reversed_df.collect())


def test_only_power_of_two_lengths_need_no_padding(spark):
    pieces_df = documents(
        spark,
        [(1, 1000), (1, 24), (2, 1025), (3, 4096)],
        "sequence_id long, length long",
    )
    assert_rows(
        sequence_padding(pieces_df), [(1, 1024, 0), (2, 1025, 3071), (3, 4096, 0)]
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("vocabulary.json")
