"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    documents,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, dirtiest_data, physical_plan
from tidewater.llm import jobs
from tidewater.llm.piece_lattice import Segmenter, build_suffix_array
from tidewater.llm.piece_model import BYTE, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from tidewater.llm.pieces import decode_pieces, encode_pieces
from tidewater.llm.texts import WordTokenCache, split_at_byte_pairs
from tidewater.llm.tokens import resolve_tokenizer_path

MODEL_PATH = resolve_tokenizer_path(jobs.PIECE_MODEL)
MODEL = PieceModel.load(MODEL_PATH)
LIBRARY = SentencePieceProcessor(model_file=MODEL_PATH)
SEGMENTER = Segmenter(MODEL)
EDGE_CASE_FRAGMENTS = [
    *"aeinst.=-1 \n\0é語😀\U0010ffff",
    "   ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "........",
    "Привет",
]


def segment_texts(segmenter, texts):
    ids, offsets = WordTokenCache(segmenter.encode).ids_of(
        split_at_byte_pairs(pa.array([f" {t}" for t in texts]), segmenter.cuts)
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def write_model(path, model_kind, seed, squeezes_spaces=False):
    """Write a synthetic SentencePiece model with random scores that follow no training order."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(seed)
    ngrams = [
        "".join(letters)
        for size in (2, 3, 4, 5)
        for letters in product(f"ab{SPACE_MARK}", repeat=size)
    ]
    vocabulary = [*f"ab{SPACE_MARK}", *(text for text in ngrams if rng.random() < 0.6)]
    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    pieces += [
        encode_piece(text, -rng.randint(1, 40) / 4, NORMAL) for text in vocabulary
    ]
    byte_fallback = b"\x98\x02\x01"
    specs = encode_field(2, bytes([0x18, model_kind]) + byte_fallback) + encode_field(
        3, bytes([0x20, squeezes_spaces])
    )
    path.write_bytes(b"".join(pieces) + specs)
    return str(path)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 4000]), min_size=1, max_size=200),
    st.integers(1, 20),
)
def test_suffixes_are_sorted_to_the_given_depth(symbols, depth):
    prefixes = [
        symbols[start : start + depth]
        for start in build_suffix_array(np.array(symbols), depth)
    ]
    assert prefixes == sorted(
        symbols[start : start + depth] for start in range(len(symbols))
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=40).map(
            "".join
        ),
        min_size=1,
        max_size=8,
    )
)
def test_segmentation_matches_sentencepiece(texts):
    assert segment_texts(SEGMENTER, texts) == LIBRARY.encode(texts)


@pytest.mark.parametrize("model_kind, seed", list(product((1, 2), range(4))))
def test_synthetic_unigram_and_bpe_models_match_sentencepiece(
    tmp_path, model_kind, seed
):
    path = write_model(tmp_path / "made-up.model", model_kind, seed)
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("ab é", [9, 9, 4, 1], k=rng.randint(1, 60)))
        for _ in range(500)
    ]
    texts += ["".join(rng.choices("ab ", k=300)) for _ in range(10)]
    assert segment_texts(
        Segmenter(PieceModel.load(path)), texts
    ) == SentencePieceProcessor(model_file=path).encode(texts)


def test_rejects_model_with_lossy_normalisation(tmp_path):
    with pytest.raises(ValueError, match="normalises its text"):
        PieceModel.load(
            write_model(tmp_path / "made-up.model", 2, 0, squeezes_spaces=True)
        )


def test_job_matches_sentencepiece_and_encodes_once(spark):
    result_df = jobs.sentencepiece_round_trip(spark, dirtiest_data())
    rows = read_table_rows(dirtiest_data(), "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: None if text is None else LIBRARY.encode(text) for doc_id, text in rows
    }
    assert physical_plan(result_df).count("encode(") == 1
    assert_rows(
        result_df,
        [
            (doc_id, None if ids is None else len(ids), ids, True)
            for doc_id, ids in ids_by_doc.items()
        ],
    )


def test_handles_edge_case_rows(spark):
    texts = ["", " ", "  two  spaces ", f"a{SPACE_MARK} b", "x", "x"]
    texts += [" ".join(generate_words(100_000, seed=0)), "ab" * 200_000, "." * 50_001]
    docs_df = documents(spark, [(None, text) for text in [*texts, None]])
    docs_df = with_conflicting_columns(docs_df).selectExpr("*", "1 AS ids")
    result_df = decode_pieces(encode_pieces(docs_df, MODEL), MODEL)
    assert result_df.columns == docs_df.columns and "Exchange" not in physical_plan(
        result_df
    )
    expected = [(text.replace(SPACE_MARK, " "), LIBRARY.encode(text)) for text in texts]
    assert_rows(result_df.select("text", "ids"), [*expected, (None, None)])
    assert_rows(
        encode_pieces(docs_df, MODEL, round_trip="same")
        .filter("NOT same")
        .select("text"),
        [(texts[3],)],
    )
    assert (
        decode_pieces(encode_pieces(documents(spark, []), MODEL), MODEL).collect() == []
    )


def test_decodes_valid_and_invalid_token_ids(spark):
    word_id = LIBRARY.piece_to_id(f"{SPACE_MARK}word")
    space_id = LIBRARY.piece_to_id(SPACE_MARK)
    first_byte_id = 3
    valid_sequences = [
        [],
        [1, word_id, word_id, 2],
        [1, 2],
        [0, word_id],
        [space_id, word_id],
        [first_byte_id + 0xC3, first_byte_id + 0xA9, word_id],
    ]
    expected = [
        (ids, LIBRARY.decode(ids))
        for ids in [
            *valid_sequences,
            [first_byte_id + 0xFF, word_id],
            [first_byte_id + 0x20, word_id],
        ]
    ]
    expected += [([word_id, 99_999, None, -1], "word" + " ⁇ " * 3), (None, None)]
    ids_df = documents(spark, [(ids,) for ids, _ in expected], "ids array<long>")
    assert_rows(decode_pieces(ids_df, MODEL), expected)
