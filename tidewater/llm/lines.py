"""Deduplicate exact and near-duplicate lines across a corpus.

Each distinct normalised line gets a SimHash of its words, which is split into blocking keys. Lines that share a key
are verified by edit distance, which connects large clusters of near-duplicates in linear time. Edit distance does not
bound SimHash distance, so an exact similarity join then finds the remaining matches. That join is partitioned by
family, which never separates a similar pair. The first occurrence in each group is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    from_binary_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from tidewater.llm.collisions import find_shared_keys
from tidewater.llm.components import add_edges
from tidewater.llm.edit_join import find_edit_distance_edges
from tidewater.llm.edits import within_edits
from tidewater.llm.families import FamilyModel, fit_families
from tidewater.llm.linking import ITEMS_PER_TILE, find_similar_groups
from tidewater.llm.tables import broadcast_if_small, materialise_lookup_table, store
from tidewater.llm.texts import (
    TokenizedTexts,
    hash_strings,
    normalised_words,
    sanitise_text,
    iter_text_batches,
)

SIMHASH_BITS = 512
SIMHASH_BYTES = SIMHASH_BITS // 8
MAX_HAMMING_DISTANCE = SIMHASH_BITS // 4
# Cap on a word's SimHash weight, which is 1 plus 1 per four bytes so that short common words don't cause false matches.
MAX_VOTES = 3
_MAX_WORDS_PER_SUM = 255 // MAX_VOTES
_WORDS_PER_BATCH = 2048
_DOCUMENT_SAMPLE_SIZE = 4000
_EXCERPT_CHARACTERS = 500
_POSITION_COLUMNS = ["doc_id", "row_key", "line_no"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    block_bytes: int = 4,
    tile_items: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Deduplicate lines across documents (`doc_id, text`), keeping the first of each group of equal or similar lines.

    Text is split on line feeds, and lines are compared ignoring case, punctuation and extra whitespace. Two lines are
    similar if their edit distance is at most `1 - min_similarity` times the longer length. All such pairs are found,
    in time quadratic in the number of distinct lines; `block_bytes` and `tile_items` do not affect the result.
    Occurrences are ordered by id (nulls first), then by text hash if different texts share an id, then by line number.

    Returns all input rows and columns, with the updated `text` and a `lines_removed` count that overwrites any column
    of that name. Lines with no letter or digit are always kept, as are null and empty texts. Long lines are never
    truncated. Rows with the same id and text are treated as one document and get the same result.
    """
    if not 0 < min_similarity <= 1 or not 1 <= block_bytes <= 8:
        raise ValueError(
            "the similarity must lie above 0 and at most at 1, and a block has 1 to 8 bytes"
        )
    key_cols = F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias(
        "row_key"
    )
    keyed_docs = docs.select(
        *key_cols, sanitise_text("text").alias("text"), F.struct("*").alias("row")
    )
    texts = keyed_docs.drop("row")
    max_edit_ratio = 1 - Fraction(min_similarity).limit_denominator(1_000_000)
    families = fit_families(
        _sample_lines(texts) if max_edit_ratio else [], max_edit_ratio
    )
    base_schema = "doc_id long, row_key long, line_no int, digest_high long, digest_low long, simhash binary, length int"
    occurrences = store(
        texts.mapInArrow(
            partial(_compute_fingerprints, families), f"{base_schema}, families int"
        ),
        "lines",
    )
    lines = store(_get_distinct_lines(occurrences), "distinct-lines")

    expected_keys = lines.count() * (SIMHASH_BYTES // block_bytes)
    buckets = find_shared_keys(
        lines.select("node", "simhash"),
        partial(_extract_blocking_keys, block_bytes),
        expected_keys,
    )
    comparator_factory = partial(_LineComparator, max_edit_ratio)
    groups = find_similar_groups(
        buckets,
        partial(_get_line_contents, texts, lines),
        comparator_factory,
        tile_items,
    )
    if max_edit_ratio:
        groups = add_edges(
            groups,
            find_edit_distance_edges(
                _get_texts_with_components(texts, lines, groups), max_edit_ratio, lines
            ),
        )

    return _remove_lines(
        _join_documents(
            keyed_docs, _find_lines_to_remove(occurrences, lines, groups), "left"
        )
    )


def _sample_lines(texts: DataFrame) -> list[str]:
    """Return a bounded sample of normalised lines for fitting families: the longest from each mid-document excerpt."""
    sampled_docs = texts.sample(
        _DOCUMENT_SAMPLE_SIZE / max(texts.count(), _DOCUMENT_SAMPLE_SIZE), seed=0
    )
    start = F.expr(f"greatest(1, (length(text) - {_EXCERPT_CHARACTERS}) DIV 2)")
    excerpts = sampled_docs.select(
        F.substr("text", start, F.lit(_EXCERPT_CHARACTERS))
    ).collect()
    longest_lines = pa.array(
        [max(excerpt.split("\n"), key=len) for (excerpt,) in excerpts], pa.string()
    )
    return [
        line.decode()
        for line in _join_words(normalised_words(longest_lines)).to_pylist()
        if line
    ]


def _get_distinct_lines(occurrences: DataFrame) -> DataFrame:
    first_occurrence = F.min(
        F.struct(*_POSITION_COLUMNS, "simhash", "length", "families")
    ).alias("first")
    lines = occurrences.groupBy(_DIGEST_COLUMNS).agg(
        first_occurrence, F.count("*").alias("copies")
    )
    return lines.select(
        F.monotonically_increasing_id().alias("node"),
        *_DIGEST_COLUMNS,
        "copies",
        "first.*",
    )


def _join_documents(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    lookup = materialise_lookup_table(
        lookup.withColumnsRenamed({"doc_id": "other_id", "row_key": "other_key"}),
        "line-numbers",
    )
    return docs.join(lookup, F.expr("doc_id <=> other_id AND row_key = other_key"), how)


def _get_line_contents(
    texts: DataFrame, lines: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Return the `content` of each node in `wanted`: its SimHash followed by its normalised text."""

    def normalise(batches):
        for batch in iter_text_batches(batches):
            words = normalised_words(batch["text"])
            simhash = _fingerprints_to_arrow(
                compute_simhashes(words, hash_strings(words.distinct))
            )
            content = pc.binary_join_element_wise(simhash, _join_words(words), b"")
            yield pa.record_batch({"node": batch["node"], "content": content})

    line_texts = _get_line_texts(
        texts, lines.join(materialise_lookup_table(wanted, "wanted-lines"), "node")
    )
    return line_texts.mapInArrow(normalise, "node long, content binary").dropDuplicates(
        ["node"]
    )


def _get_texts_with_components(
    texts: DataFrame, lines: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return each line's normalised `text`, `families` and `component`. Ungrouped lines use their own node id."""

    def normalise(batches):
        for batch in iter_text_batches(batches):
            text = _join_words(normalised_words(batch["text"])).cast(pa.string())
            yield pa.record_batch(
                {
                    "component": batch["node"],
                    "families": batch["families"],
                    "text": text,
                }
            )

    labelled_lines = lines.join(broadcast_if_small(groups), "node", "left").withColumn(
        "node", F.coalesce("component", "node")
    )
    return _get_line_texts(texts, labelled_lines).mapInArrow(
        normalise, "component long, families int, text string"
    )


def _join_words(words: TokenizedTexts) -> pa.Array:
    return pc.binary_join(
        to_list_array(
            words.distinct.cast(pa.binary()).take(words.codes), words.offsets
        ),
        b" ",
    )


def _get_line_texts(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `node, families, text` from each line's first occurrence. Duplicates in `texts` produce duplicate rows."""
    lines_by_doc = lines.groupBy("doc_id", "row_key")
    lines_by_doc = lines_by_doc.agg(
        F.collect_list(F.struct("node", "families", "line_no")).alias("wanted")
    )
    matched_docs = _join_documents(texts, lines_by_doc, "inner")
    matched_docs = matched_docs.select(
        "wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines")
    )
    return matched_docs.selectExpr(
        "inline(transform(wanted, w -> struct(w.node, w.families, lines[w.line_no] AS text)))"
    )


def _find_lines_to_remove(
    occurrences: DataFrame, lines: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the sorted line numbers to drop (`removed`) for each affected document."""
    lines = lines.select(
        "node", *_DIGEST_COLUMNS, "copies", F.struct(*_POSITION_COLUMNS).alias("first")
    )
    repeated_lines = lines.join(broadcast_if_small(groups), "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    repeated_lines = store(
        repeated_lines.select(
            *_DIGEST_COLUMNS, "first", F.coalesce("component", "node").alias("group")
        ),
        "repeats",
    )
    first_occurrences = materialise_lookup_table(
        repeated_lines.groupBy("group").agg(F.min("first").alias("keeper")),
        "kept-lines",
    )
    duplicates = occurrences.join(
        broadcast_if_small(repeated_lines), _DIGEST_COLUMNS
    ).join(first_occurrences, "group")
    duplicates = duplicates.filter(F.struct(*_POSITION_COLUMNS) != F.col("keeper"))
    return duplicates.groupBy("doc_id", "row_key").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )


def _remove_lines(docs: DataFrame) -> DataFrame:
    # Wrapping the split in explode stops the optimizer from re-evaluating it for every line lookup.
    lines = F.explode(
        F.array(F.when(F.col("removed").isNotNull(), F.split("text", "\n")))
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    removed_count = F.coalesce(F.array_size("removed"), F.lit(0)).cast("long")
    row = F.col("row").withField("text", text).withField("lines_removed", removed_count)
    return docs.withColumn("lines", lines).select(row.alias("row")).select("row.*")


def _compute_fingerprints(
    families: FamilyModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the position, 128-bit digest, SimHash, length and families of each non-empty normalised line."""
    for batch in iter_text_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        line_offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
        words = normalised_words(lines.flatten())
        non_empty_indices = np.flatnonzero(np.diff(words.offsets))
        words = words._replace(offsets=np.unique(words.offsets))
        doc_indices = offsets_to_parent_indices(line_offsets)[non_empty_indices]

        hashes = hash_strings(words.distinct)
        positional_hashes = mix64(
            hashes[words.codes]
            + concat_ranges(0, np.diff(words.offsets)).view(np.uint64)
        )
        lengths_with_space = pc.utf8_length(words.distinct).to_numpy()[words.codes] + 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "row_key": batch["row_key"].take(doc_indices),
                "line_no": (non_empty_indices - line_offsets[doc_indices]).astype(
                    np.int32
                ),
                "digest_high": list_sums(positional_hashes, words.offsets).view(
                    np.int64
                ),
                "digest_low": list_sums(mix64(positional_hashes), words.offsets).view(
                    np.int64
                ),
                "simhash": _fingerprints_to_arrow(compute_simhashes(words, hashes)),
                "length": (list_sums(lengths_with_space, words.offsets) - 1).astype(
                    np.int32
                ),
                "families": families.of(
                    _join_words(words).cast(pa.string()).to_pylist()
                ),
            }
        )


def _fingerprints_to_arrow(fingerprints: np.ndarray) -> pa.Array:
    return to_binary_array(
        fingerprints.ravel(), SIMHASH_BYTES * np.arange(len(fingerprints) + 1)
    )


def compute_simhashes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return a row of SIMHASH_BYTES per non-empty line. Each bit is a weighted majority vote of its distinct words."""
    encoded_hashes = pa.array(hashes).dictionary_encode()
    hashes, hash_indices = (
        encoded_hashes.dictionary.to_numpy(),
        encoded_hashes.indices.to_numpy(),
    )
    weights = np.empty(len(hashes), np.uint8)
    weights[hash_indices] = np.minimum(
        pc.binary_length(words.distinct).to_numpy() // 4 + 1, MAX_VOTES
    )
    bit_patterns = np.column_stack(
        [mix64(hashes + seed) for seed in mix64(np.arange(SIMHASH_BYTES // 8))]
    ).view(np.uint8)
    word_ids = np.sort(
        offsets_to_parent_indices(words.offsets) << 32 | hash_indices[words.codes]
    )
    word_ids = word_ids[run_offsets(word_ids)[:-1]]
    offsets = run_offsets(word_ids >> 32)
    word_ids = word_ids & 0xFFFFFFFF

    # Batch lines with the same word count so they can be processed as a single 2-D array.
    word_counts = np.diff(offsets)
    sort_order = np.argsort(word_counts)
    simhashes = np.empty((len(word_counts), SIMHASH_BYTES), np.uint8)
    for size_group in np.split(sort_order, run_offsets(word_counts[sort_order])[1:-1]):
        for batch_slice in bounded_slices(word_counts[size_group], _WORDS_PER_BATCH):
            lines = size_group[batch_slice]
            simhashes[lines] = _majority_vote(
                word_ids[offsets[lines] + np.arange(word_counts[lines[0]])[:, None]],
                bit_patterns,
                weights,
            )
    return simhashes


def _majority_vote(
    word_ids: np.ndarray, bit_patterns: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted majority bits for each column of `word_ids`, summing in chunks to avoid uint8 overflow."""
    bit_totals = np.zeros((word_ids.shape[1], SIMHASH_BITS), np.int32)
    for start in range(0, len(word_ids), _MAX_WORDS_PER_SUM):
        chunk = word_ids[start : start + _MAX_WORDS_PER_SUM]
        weighted_bits = np.unpackbits(bit_patterns.take(chunk, axis=0)).reshape(
            *chunk.shape, SIMHASH_BITS
        )
        weighted_bits *= weights[chunk][:, :, None]
        bit_totals += weighted_bits.sum(axis=0, dtype=np.uint8)
    return np.packbits(
        bit_totals > weights[word_ids].sum(axis=0, dtype=np.int32)[:, None] // 2, axis=1
    )


def _blocks(fingerprints: np.ndarray, block_bytes: int) -> np.ndarray:
    """Split each SimHash into blocks of `block_bytes` bytes and return one integer per block."""
    num_blocks = SIMHASH_BYTES // block_bytes
    padded = np.zeros((len(fingerprints), num_blocks, 8), np.uint8)
    padded[:, :, :block_bytes] = fingerprints[:, : num_blocks * block_bytes].reshape(
        -1, num_blocks, block_bytes
    )
    return padded.view(np.uint64)[:, :, 0]


def _extract_blocking_keys(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        blocks = _blocks(
            from_binary_array(batch["simhash"])[0].reshape(-1, SIMHASH_BYTES),
            block_bytes,
        )
        keys = mix64(blocks + mix64(np.arange(blocks.shape[1])))
        yield np.repeat(batch["node"].to_numpy(), blocks.shape[1]), keys.ravel()


class _LineComparator:
    """Compares the lines in a tile: filters by SimHash Hamming distance, then verifies by edit distance."""

    def __init__(self, max_edit_ratio: Fraction, contents: list[bytes]):
        self._edits, self._characters = max_edit_ratio.as_integer_ratio()
        self._texts = [content[SIMHASH_BYTES:].decode() for content in contents]
        simhash_buffer = b"".join(content[:SIMHASH_BYTES] for content in contents)
        self._simhashes = np.frombuffer(simhash_buffer, np.uint64).reshape(
            len(contents), -1
        )

    def candidates(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            self._simhashes[other_indices] ^ self._simhashes[index]
        ).sum(axis=1)
        return other_indices[hamming_distances <= MAX_HAMMING_DISTANCE]

    def is_link(self, index: int, other_index: int) -> bool:
        left = self._texts[index]
        right = self._texts[other_index]
        return within_edits(
            left, right, max(len(left), len(right)) * self._edits // self._characters
        )
