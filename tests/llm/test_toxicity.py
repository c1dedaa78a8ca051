"""Tests for the toxicity classifier: held-out accuracy, gradients and threshold calibration."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir
from tidewater.llm import jobs, toxicity
from tidewater.llm.convolution import POSITIVE_CLASS_WEIGHT, train_network, word_buckets
from tidewater.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    classify_toxicity,
)

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"
VOCABULARY = generate_words(300, seed=0)


def generate_labelled_texts(count, markers, seed=0):
    """Generate synthetic texts, each containing a marker phrase for its label (its index modulo 2)."""
    rng, texts = random.Random(seed), []
    for index in range(count):
        words = rng.choices(VOCABULARY, k=rng.randint(5, 60))
        words.insert(rng.randrange(len(words)), rng.choice(markers[index % 2]))
        texts.append(" ".join(words))
    return texts


def train_on_texts(texts, **options):
    buckets, codes, offsets = word_buckets(pa.array(texts))
    return train_network(
        np.split(buckets[codes], offsets[1:-1]), np.arange(len(texts)) % 2, **options
    )


def test_classifies_held_out_documents_accurately(spark):
    labels = dict(read_table_rows(data_dir("sf0.1"), "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, data_dir("sf0.1")).collect()
    assert len(rows) == len(read_table_rows(data_dir("sf0.1"), "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
        assert np.mean([row.rejected == label for row in held_out_rows]) >= min_recall


def test_wider_filters_learn_word_order():
    markers = (["blarg snorf"], ["snorf blarg"])
    scores = train_on_texts(generate_labelled_texts(2000, markers), epochs=20).score(
        pa.array(generate_labelled_texts(200, markers, seed=1))
    )
    assert np.mean((scores >= 0.5) == np.arange(200) % 2) >= 0.95


def test_gradients_match_finite_differences():
    texts = generate_labelled_texts(20, (["fine"], ["snorf"]))
    labels = np.arange(1, 21) % 2
    network = train_on_texts(texts)
    network.filter_biases += 0.3
    buckets, codes, offsets = word_buckets(pa.array(texts))
    dense_grads, embedding_rows, row_grads = network.gradients(
        network.rows_of(buckets)[codes], offsets, labels
    )
    embedding_grads = np.zeros(network.embeddings.shape)
    np.add.at(embedding_grads, embedding_rows, row_grads)

    def compute_loss():
        return -np.mean(
            np.log(np.abs(1 - labels - network.score(pa.array(texts))))
            * POSITIVE_CLASS_WEIGHT**labels
        )

    for parameter, gradient in zip(
        [*network.dense_parameters(), network.embeddings],
        [*dense_grads, embedding_grads],
    ):
        index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        parameter.flat[index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient.flat[index], rel=0.05
        )
        parameter.flat[index] -= 1e-3


def test_score_covers_full_text_and_is_independent_of_batch():
    network = train_on_texts(generate_labelled_texts(200, (["fine"], ["snorf"])))
    filler = " ".join(random.Random(1).choices(VOCABULARY, k=200_000))
    texts = [filler, f"{filler} Snorf!", "", "snorf", "fine"]
    scores = network.score(pa.array(texts))
    assert (scores >= 0.7).tolist() == [False, True, False, True, False]
    assert scores.tolist() == [network.score(pa.array([text]))[0] for text in texts]


def test_calibrates_thresholds_per_language(spark):
    lang_scores = {
        "low": (0.1, 0.4),
        "high": (0.8, 0.95),
        "usual": (0.1, 0.9),
        None: (0.2, 0.505),
    }
    rows = [
        (lang, label, scores[label])
        for lang, scores in lang_scores.items()
        for label in (0, 1)
        for _ in range(10)
    ]
    rows.append(("rare", 1, 0.3))
    schema = "doc_id long, lang string, y int, score double"
    scores = documents(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    thresholds = calibrate_thresholds(
        scores.drop("y"), scores.selectExpr("doc_id", "y AS toxic")
    )
    assert_rows(
        thresholds,
        [("low", 0.4), ("high", 0.81), ("usual", 0.7), (None, 0.5), ("rare", 0.7)],
    )


def test_training_sample_respects_example_and_word_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train_network",
        lambda texts, labels: ([len(text) for text in texts], labels),
    )
    docs = documents(spark, [(n, "word " * 10, "en") for n in range(200)], DOCUMENTS)
    labels = documents(spark, [(n, n % 2) for n in range(200)], LABELS)
    lengths, sampled_labels = fit_toxicity(docs, labels, max_examples=40)
    assert lengths == [10] * 40 and sampled_labels.sum() == 10
    assert fit_toxicity(docs, labels, max_words=255)[0] == [10] * 25


def test_handles_nulls_duplicates_and_invalid_labels(spark):
    rows = [
        (n, text, "en")
        for n, text in enumerate(generate_labelled_texts(100, (["fine"], ["snorf"])))
    ]
    clean = [
        (200, None, "en"),
        (201, "", None),
        (None, "fine", "xx"),
        (202, "fine", "en"),
        (202, "fine", "en"),
    ]
    toxic = [
        (None, "snorf", None),
        (202, "snorf", "en"),
        (203, "snorf", "xx"),
        (203, "snorf", "xx"),
    ]
    labels = [(n, n % 2) for n in range(100)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 7),
        (200, 0),
        (999, 1),
        (3, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows + clean + toxic, DOCUMENTS))
    filtered_docs = drop_toxic(
        docs, with_conflicting_columns(documents(spark, labels, LABELS))
    )
    assert filtered_docs.columns == docs.columns
    assert_rows(filtered_docs.select("doc_id", "text", "lang"), rows[::2] + clean)


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "snorf", "en")], DOCUMENTS)
    empty_labels = documents(spark, [], LABELS)
    assert_rows(
        classify_toxicity(docs, empty_labels).select("doc_id", "score", "rejected"),
        [(1, 0.5, False)],
    )
    assert (
        classify_toxicity(docs.limit(0), documents(spark, [(1, 1)], LABELS)).collect()
        == []
    )
