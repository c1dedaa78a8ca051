"""SentencePiece encoding and decoding of a text column, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import quoted
from tidewater.llm.arrays import to_list_array, bounded_slices, lengths_to_offsets
from tidewater.llm.piece_lattice import Segmenter
from tidewater.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from tidewater.llm.texts import WordTokenCache, split_at_byte_pairs, iter_text_slices

_IDS_PER_BATCH = 1 << 20


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    ids_col: str = "ids",
    round_trip: str | None = None,
) -> DataFrame:
    """Encode the full text in `text_col` into piece ids, adding or replacing `ids_col`.

    Null text encodes to null and empty text to an empty list. Out-of-vocabulary characters fall back to byte pieces.
    SentencePiece represents spaces as U+2581, so that character is treated as a space. All rows and other columns are
    preserved.

    If `round_trip` is set, the same task also decodes the ids and adds a boolean column of that name indicating
    whether the result matches the input text.
    """
    segmenter = Segmenter(model)

    @F.arrow_udf("struct<ids: array<int>, same: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordTokenCache(segmenter.encode)
        decoder = _PieceDecoder(model)
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch.fill_null(""))
        ):
            values, offsets = cache.ids_of(
                split_at_byte_pairs(_normalise_texts(texts, model), segmenter.cuts)
            )
            id_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), values.view(np.int32), mask=texts.is_null()
            )
            decoded = (
                decoder.spell(id_lists)
                if round_trip
                else pa.nulls(len(texts), pa.binary())
            )
            matches_input = pc.equal(decoded, texts.cast(pa.binary())).fill_null(True)
            yield pa.StructArray.from_arrays([id_lists, matches_input], ["ids", "same"])

    # Mark the UDF nondeterministic so Spark evaluates it once, however often the result is referenced downstream.
    encoded = encode.asNondeterministic()(F.make_valid_utf8(quoted(text_col)))
    row = F.col("row").withField(quoted(ids_col), F.col("encoded.ids"))
    row = (
        row.withField(quoted(round_trip), F.col("encoded.same")) if round_trip else row
    )
    return (
        docs.select(F.struct("*").alias("row"), encoded.alias("encoded"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _normalise_texts(texts: pa.Array, model: PieceModel) -> pa.Array:
    normalised = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
    )
    return pc.binary_join_element_wise(
        pc.if_else(pc.equal(normalised, ""), "", " " * model.adds_space), normalised, ""
    )


def decode_pieces(
    docs: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode the piece ids in `ids_col` into text, adding or replacing `text_col`.

    A null list decodes to null. Control pieces are skipped, null or out-of-vocabulary ids decode as the unknown piece,
    and byte pieces that form invalid UTF-8 become replacement characters. All rows and other columns are preserved.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _PieceDecoder(model)
        for id_lists in batches:
            for chunk in bounded_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            ):
                yield decoder.spell(id_lists[chunk])

    return docs.withColumn(
        text_col, F.make_valid_utf8(decode(quoted(ids_col)).cast("string"))
    )


class _PieceDecoder:
    """Decodes piece ids using a lookup table of surface forms.

    The second half of the table holds the start-of-text variants, which omit the prefix space added by encoding.
    """

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        trim_mask = (model.kinds == NORMAL) & model.adds_space
        start_surfaces = [
            surface.removeprefix(b" ") if trim else surface
            for surface, trim in zip(surfaces, trim_mask)
        ]
        self._surfaces = pa.array(surfaces + start_surfaces)
        self._kinds = model.kinds

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._kinds)
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, np.argmax(self._kinds == UNKNOWN)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        control_indices = np.flatnonzero((self._kinds == CONTROL)[ids])
        ids = np.delete(ids, control_indices)
        offsets = offsets - np.searchsorted(control_indices, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b""),
            None,
        )
