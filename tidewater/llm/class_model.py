"""Text scoring with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Each frequent word is its own clustering unit.
Rare words have too little data to cluster individually, so they are grouped by suffix, which also assigns a class to
out-of-vocabulary words. Exact counts are kept for all words: those of the most frequent words are shipped in the task
closure, and the rest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import to_list_array, list_sums, lengths_to_offsets
from tidewater.llm.exchange import BORDER, count_contexts, exchange_classes
from tidewater.llm.tables import store
from tidewater.llm.texts import (
    TokenizedTexts,
    hash_strings,
    sanitise_text,
    split_words,
    iter_text_batches,
)

# End-of-text token. A space cannot collide with a real word.
END = " "
ENDING_CHARACTERS = 3
# Absolute discount subtracted from each observed word and class bigram count and redistributed to unseen ones.
DISCOUNT = 0.75
# Additive smoothing constant for the baseline unigram model.
BASE_SMOOTHING = 0.1
_WORDS_BEFORE_MERGING = 1_000_000
_LEADING_BITS = 20


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters, split each text into words and append the END token."""
    words = split_words(pc.ascii_lower(texts))
    vocab = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([END])])
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return TokenizedTexts(vocab, codes, words.offsets + np.arange(len(words.offsets)))


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _LEADING_BITS).astype(np.intp)


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary of END and the most frequent words, with their counts.

    The first `clustered` words each have their own unit ID, followed by the IDs of the `endings` suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int
    endings: int

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the hash index: sorted hashes, their word indices and the start offset of each hash prefix."""
        hashes = hash_strings(self.words)
        order = np.argsort(hashes)
        bucket_sizes = np.bincount(_leading_bits(hashes), minlength=1 << _LEADING_BITS)
        return (
            hashes[order],
            order,
            np.minimum(lengths_to_offsets(bucket_sizes), len(order) - 1).astype(
                np.int32
            ),
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or the lexicon size if it is missing. The hash index is reused across batches."""
        (sorted_hashes, order, bucket_starts), hashes = self._by_hash, hash_strings(
            words
        )
        probes = bucket_starts[_leading_bits(hashes)]
        pending = np.arange(len(hashes))
        while len(
            pending := pending[
                (sorted_hashes[probes[pending]] < hashes[pending])
                & (probes[pending] < len(sorted_hashes) - 1)
            ]
        ):
            probes[pending] += 1
        is_match = pc.equal(self.words.take(order[probes]), words).to_numpy(
            zero_copy_only=False
        )
        indices = np.where(is_match, order[probes], len(self.words))
        is_collision = (sorted_hashes[probes] == hashes) & ~is_match
        if is_collision.any():
            indices[is_collision] = (
                pc.index_in(words.filter(is_collision), self.words)
                .fill_null(len(self.words))
                .to_numpy()
            )
        return indices

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's clustering unit and count. Words outside the lexicon have a count of 0."""
        indices = self._places(words)
        units = indices.astype(np.int32)
        rare_positions = np.flatnonzero(indices >= self.clustered)
        suffixes = pc.utf8_slice_codeunits(
            words.take(rare_positions), -ENDING_CHARACTERS
        )
        units[rare_positions] = self.clustered + hash_strings(suffixes) % self.endings
        return units, np.where(
            indices < len(self.words), self.counts.take(indices, mode="clip"), 0
        )

    def unit_pairs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in iter_text_batches(batches):
            tokens = tokenize_texts(batch["text"])
            units = self.look_up(tokens.distinct)[0][tokens.codes]
            yield np.append(BORDER, units[:-1]), units

    def units_alone(self) -> Lexicon:
        """Return a lexicon pruned to the individually clustered words, with the same word-to-unit mapping."""
        words = self.words.take(np.arange(self.clustered))
        return Lexicon(
            words, self.counts[: self.clustered], self.clustered, self.endings
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `word_counts` holds every training `word` and its `count`; other fields are bounded in size."""

    word_counts: DataFrame
    lexicon: Lexicon
    class_of_unit: np.ndarray
    class_bigrams: np.ndarray
    class_words: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.class_bigrams.sum())

    def transitions(self) -> np.ndarray:
        """Return the class transition probabilities, redistributing the discounted mass by class frequency."""
        class_counts = self.class_bigrams.sum(axis=0)
        discounted = (
            np.maximum(self.class_bigrams - DISCOUNT, 0)
            / np.maximum(class_counts, 1)[:, None]
        )
        return (
            discounted
            + (1 - discounted.sum(axis=1, keepdims=True))
            * (class_counts + 1)
            / (class_counts + 1).sum()
        )

    def unseen_counts(self) -> np.ndarray:
        """Return the pseudocount of each class's unknown token. Observed words use their count minus DISCOUNT."""
        return DISCOUNT * self.class_words + 1


def fit_class_model(
    docs_df: DataFrame,
    classes: int = 64,
    passes: int = 3,
    clustered_words: int | None = None,
    min_count: int = 10,
    endings: int = 2048,
    listed_words: int = 200_000,
) -> ClassModel:
    """Count the tokens and bigrams in the `text` column and fit `classes` word classes, one reserved for END.

    Words that occur at least `min_count` times are clustered individually, up to `clustered_words` if set. All other
    words are hashed into `endings` suffix buckets. Tasks receive the clustered words and the counts of at least
    `listed_words` words; that setting does not affect scores. Null text is treated as empty and duplicate rows are
    counted each time. Empty input produces a model that treats every token as unknown.
    """
    if classes < 2 or endings < 1:
        raise ValueError("there must be at least two classes and one ending")
    texts_df = docs_df.select(sanitise_text("text").alias("text"))
    counts_df = texts_df.mapInArrow(_count_words, "word string, count long").groupBy(
        "word"
    )
    counts_df = store(counts_df.agg(F.sum("count").alias("count")), "word-counts")

    num_frequent = counts_df.filter(
        (F.col("word") != END) & (F.col("count") >= min_count)
    ).count()
    num_clustered = 1 + (
        num_frequent if clustered_words is None else min(clustered_words, num_frequent)
    )
    ranked_df = counts_df.orderBy(F.col("word") != END, F.desc("count"), "word")
    top_words = ranked_df.limit(max(1 + listed_words, num_clustered)).toArrow()
    top_words = (
        top_words if top_words.num_rows else pa.table({"word": [END], "count": [0]})
    )
    frequencies = top_words["count"].to_numpy()
    lexicon = Lexicon(
        top_words["word"].combine_chunks().cast(pa.string()),
        frequencies,
        num_clustered,
        endings,
    )

    contexts = count_contexts(
        texts_df,
        lexicon.units_alone().unit_pairs,
        num_clustered + endings,
        int(frequencies.sum()),
    )
    class_of_unit, bigrams = exchange_classes(
        contexts, num_clustered + endings, classes, passes
    )
    class_words = _count_words_per_class(
        counts_df, lexicon.units_alone(), class_of_unit, classes
    )
    return ClassModel(counts_df, lexicon, class_of_unit, bigrams, class_words)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns(["word", "count"]).to_batches()

    partial_counts = []
    for batch in iter_text_batches(batches):
        tokens = tokenize_texts(batch["text"])
        counts = np.bincount(tokens.codes)
        partial_counts.append(
            pa.table({"word": tokens.distinct, "count": counts}).filter(counts > 0)
        )
        if sum(map(len, partial_counts)) >= _WORDS_BEFORE_MERGING:
            yield from merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from merge_counts(partial_counts)


def _count_words_per_class(
    counts: DataFrame, lexicon: Lexicon, class_of_unit: np.ndarray, classes: int
) -> np.ndarray:
    def classify(batches):
        for batch in batches:
            yield pa.record_batch(
                {"class": class_of_unit[lexicon.look_up(batch["word"])[0]]}
            )

    class_sizes = (
        counts.select("word")
        .mapInArrow(classify, "class long")
        .groupBy("class")
        .count()
        .toArrow()
    )
    return np.bincount(
        class_sizes["class"].to_numpy(), class_sizes["count"].to_numpy(), classes
    )


def score_texts(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Score each `doc_id, text` row, including duplicates and rows with a null ID. Other input columns are ignored.

    The output columns are `doc_id`, `n_tokens` (including END), `n_known` (tokens seen in training), `base_score` and
    `score` (the text's log10 probability under the smoothed unigram baseline and the class model, respectively), and
    the class model's `perplexity`. Null or blank text is scored as a single END token.
    """
    lexicon = model.lexicon
    class_of_unit = model.class_of_unit
    unseen_counts = model.unseen_counts()
    transition_scores = np.log10(
        model.transitions() / (model.class_bigrams.sum(axis=0) + 1)
    )

    def score_with_lexicon(batches):
        """Score each text with out-of-lexicon words treated as unseen, and emit those words for later correction."""
        for batch in iter_text_batches(batches):
            vocab, codes, offsets = tokenize_texts(batch["text"])
            units, counts = lexicon.look_up(vocab)
            word_classes = class_of_unit[units]
            emissions = np.log10(
                np.where(counts > 0, counts - DISCOUNT, unseen_counts[word_classes])
            )
            classes = word_classes[codes]
            unmatched = np.flatnonzero((counts == 0)[codes])
            unmatched_offsets = np.searchsorted(unmatched, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.diff(offsets) - np.diff(unmatched_offsets),
                    "base_score": list_sums(
                        np.log10(counts + BASE_SMOOTHING)[codes], offsets
                    ),
                    "score": list_sums(
                        transition_scores[np.append(BORDER, classes[:-1]), classes]
                        + emissions[codes],
                        offsets,
                    ),
                    "word": to_list_array(
                        vocab.take(codes[unmatched]), unmatched_offsets
                    ),
                    "class": to_list_array(
                        classes[unmatched].astype(np.int32), unmatched_offsets
                    ),
                }
            )

    score_schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    scored_df = texts_df.mapInArrow(
        score_with_lexicon, f"{score_schema}, word array<string>, class array<int>"
    )
    scored_df = store(
        scored_df.withColumn("row", F.monotonically_increasing_id()),
        "listed-word-scores",
    )

    # This join has no hot keys: an out-of-lexicon word accounts for at most 1 / listed_words of the training tokens.
    unmatched_df = scored_df.select("row", F.inline(F.arrays_zip("word", "class")))
    unseen_count = F.get(F.lit(unseen_counts.tolist()), F.col("class"))
    corrections_df = unmatched_df.join(model.word_counts, "word").groupBy("row")
    corrections_df = corrections_df.agg(
        F.count("*").alias("n_known"),
        F.sum(F.log10(F.col("count") / BASE_SMOOTHING + 1)).alias("base_score"),
        F.sum(F.log10((F.col("count") - DISCOUNT) / unseen_count)).alias("score"),
    )
    metric_names = corrections_df.columns[1:]
    corrected_cols = [
        (scored_df[name] + F.coalesce(corrections_df[name], F.lit(0))).alias(name)
        for name in metric_names
    ]
    totals_df = scored_df.join(corrections_df, "row", "left").select(
        "doc_id", "n_tokens", *corrected_cols
    )
    base_log_normalizer = np.log10(
        model.train_tokens + BASE_SMOOTHING * (model.class_words.sum() + 1)
    )
    return totals_df.withColumns(
        {
            "base_score": F.col("base_score")
            - F.col("n_tokens") * float(base_log_normalizer),
            "perplexity": F.pow(10, -F.col("score") / F.col("n_tokens")),
        }
    )
