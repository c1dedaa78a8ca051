"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import to_binary_array, from_binary_array
from tidewater.llm.convolution import TextNetwork, train_network, word_buckets
from tidewater.llm.tables import materialise_lookup_table, store
from tidewater.llm.texts import sanitise_text, release_freed_memory, iter_text_batches

MAX_EXAMPLES = 16_000
MAX_EXAMPLE_WORDS = 8_000_000
DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 100
# Moving a threshold by 0.1 is penalised as one error, so languages with few labels stay near the default.
_ERRORS_PER_UNIT_MOVED = 10


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_words: int = MAX_EXAMPLE_WORDS,
) -> TextNetwork:
    """Train the classifier on a bounded sample of the documents (`doc_id, text`) that have labels (`doc_id, toxic`).

    Sampling is by id hash: at most `max_examples` full texts, with up to a quarter of that limit toxic, and at most
    `max_words` words in total. Labels with a null id or a value other than 0 or 1 are ignored; an id with conflicting
    labels is treated as toxic. If several texts share an id, only one is used.
    """
    valid_labels = _clean_labels(labels).withColumn("draw", F.xxhash64("doc_id"))
    positives = (
        valid_labels.filter("toxic = 1").orderBy("draw").limit(max_examples // 4)
    )
    negatives = (
        valid_labels.filter("toxic = 0")
        .orderBy("draw")
        .limit(max_examples - max_examples // 4)
    )
    sampled_labels = materialise_lookup_table(
        positives.union(negatives), "drawn-labels"
    )
    examples = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    ).join(sampled_labels, "doc_id")
    examples = examples.mapInArrow(
        _hash_word_features, "doc_id long, toxic int, buckets binary"
    )
    examples = examples.groupBy("doc_id", "toxic").agg(
        F.min("buckets").alias("buckets")
    )

    # The sample size is bounded, so it is safe to sort in a single task and train on the driver.
    word_count = F.length("buckets") / 4
    running_total = F.sum(word_count).over(
        Window.partitionBy(F.col("doc_id").isNull()).orderBy(F.hash("doc_id"), "doc_id")
    )
    sample = (
        examples.filter(word_count <= max_words)
        .withColumn("so_far", running_total)
        .filter(F.col("so_far") <= max_words)
    )
    sample = sample.toArrow().sort_by("doc_id")
    buckets, offsets = from_binary_array(sample["buckets"].combine_chunks(), np.int32)
    return train_network(
        np.split(buckets, offsets[1:])[:-1], sample["toxic"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: TextNetwork) -> DataFrame:
    """Return `doc_id, row_key, lang, score` for each document. Scores range from 0 to 1 and depend only on the full text.

    Null text is scored as empty text. `row_key` is a hash that distinguishes different rows with the same id.
    """

    def score_batches(batches):
        for batch in iter_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(model.score(batch["text"]))
            )

    columns = (
        F.col("doc_id").cast("long"),
        _row_key(docs).alias("row_key"),
        F.col("lang").cast("string"),
    )
    texts = docs.select(*columns, sanitise_text("text").alias("text"))
    return texts.mapInArrow(
        score_batches, "doc_id long, row_key long, lang string, score double"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """For each `lang` with labels, return the `threshold` that minimises errors over all its labelled scores.

    Distance from `default` is penalised, and ties go to the lower threshold. Null is treated as a separate language.
    """
    labelled = scores.join(_clean_labels(labels), "doc_id")
    histogram = labelled.groupBy(
        "lang", "toxic", F.floor(F.col("score") * THRESHOLD_STEPS).alias("bin")
    ).count()
    candidates = histogram.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    error_count = F.when(
        (F.col("bin") >= F.col("step")) != (F.col("toxic") == 1), F.col("count")
    ).otherwise(0)
    threshold = (F.col("step") / THRESHOLD_STEPS).alias("threshold")
    errors = candidates.groupBy("lang", threshold).agg(
        F.sum(error_count).alias("errors")
    )
    cost = F.col("errors") + _ERRORS_PER_UNIT_MOVED * F.abs(
        F.col("threshold") - default
    )
    return errors.groupBy("lang").agg(
        F.min(F.struct(cost, "threshold"))["threshold"].alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    **sample_limits: int,
) -> DataFrame:
    """Fit, score and calibrate, returning the `score_toxicity` output plus the per-language `threshold` and `rejected`.

    `docs` needs the columns `doc_id, text, lang`; others are ignored. Every row is scored, including duplicates and
    rows with a null id. With no labels, all scores are 0.5 and nothing is rejected at DEFAULT_THRESHOLD.
    """
    model = fit_toxicity(docs, labels, **sample_limits)
    release_freed_memory()
    scores = store(score_toxicity(docs, model), "toxicity-scores")
    thresholds = materialise_lookup_table(
        calibrate_thresholds(scores, labels, default), "toxicity-thresholds"
    )
    joined = scores.join(
        thresholds.withColumnRenamed("lang", "calibrated"),
        F.expr("lang <=> calibrated"),
        "left",
    )
    threshold = F.coalesce("threshold", F.lit(default))
    return joined.select(
        *scores.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop the documents rejected by `classify_toxicity`, preserving all columns."""
    rejected = (
        classify_toxicity(docs, labels, **options)
        .filter("rejected")
        .select("doc_id", "row_key")
        .distinct()
    )
    rejected = materialise_lookup_table(rejected, "toxic-documents")
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        _row_key(docs) == rejected["row_key"]
    )
    return docs.join(rejected, join_condition, "left_anti")


def _row_key(docs: DataFrame):
    return F.xxhash64(docs["doc_id"], docs["text"], docs["lang"])


def _clean_labels(labels: DataFrame) -> DataFrame:
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    return (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )


def _hash_word_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        buckets, codes, offsets = word_buckets(batch["text"])
        yield batch.select(["doc_id", "toxic"]).append_column(
            "buckets", to_binary_array(buckets[codes], offsets)
        )
