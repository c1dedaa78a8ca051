"""Tests for the class-based language model against a count-based reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    generate_words,
    fetch_sql_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows, dirtiest_data, physical_plan
from tidewater.llm import class_model, exchange, jobs, sql
from tidewater.llm.class_model import (
    DISCOUNT,
    END,
    Lexicon,
    fit_class_model,
    score_texts,
)
from tidewater.llm.exchange import move_to_best

WORDS_BY_ROLE = [generate_words(12, seed=role) for role in range(4)]


def generate_sentences(count, seed):
    """Generate sentences that cycle through the four word roles in a fixed order."""
    rng = random.Random(seed)
    return [
        " ".join(
            rng.choice(role_words) for role_words in WORDS_BY_ROLE * rng.randint(1, 4)
        )
        for _ in range(count)
    ]


def get_word_classes(model, words):
    return model.class_of_unit[model.lexicon.look_up(pa.array(words))[0]].tolist()


def log_likelihood(bigrams):
    return sum(n * math.log(n) for n in bigrams.flat if n) - 2 * sum(
        n * math.log(n) for n in bigrams.sum(axis=1) if n
    )


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(spark):
    scores_df = jobs.class_model_scores(spark, dirtiest_data())
    assert_rows(
        scores_df.drop("score", "perplexity"),
        fetch_sql_rows(sql.UNIGRAM_SCORES, dirtiest_data()),
    )
    model_score, base_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < model_score < 0


def test_move_to_best_maximises_log_likelihood():
    rng = np.random.default_rng(0)
    unit_ids = rng.integers(12, size=400) ** 2 // 12
    unit_classes = 1 + np.arange(12) % 4

    def count_class_bigrams(classes):
        return (
            np.bincount(
                classes[unit_ids] * 5 + classes[np.roll(unit_ids, -1)], minlength=25
            )
            .reshape(5, 5)
            .astype(float)
        )

    for unit in np.unique(unit_ids):
        scores = [
            log_likelihood(
                count_class_bigrams(
                    np.where(np.arange(12) == unit, target, unit_classes)
                )
            )
            for target in range(1, 5)
        ]
        next_ids, prev_ids = (
            np.roll(unit_ids, -1)[unit_ids == unit],
            np.roll(unit_ids, 1)[unit_ids == unit],
        )
        contexts = (
            np.bincount(unit_classes[ids], minlength=5).astype(float)
            for ids in (next_ids, prev_ids)
        )
        bigrams = count_class_bigrams(unit_classes)
        unit_classes[unit] = move_to_best(
            bigrams, unit_classes[unit], *contexts, (next_ids == unit).sum()
        )
        assert (bigrams == count_class_bigrams(unit_classes)).all()
        assert log_likelihood(bigrams) == pytest.approx(max(scores))


def test_model_separates_word_roles_and_scores_training_order_higher(spark):
    model = fit_class_model(
        documents(spark, enumerate(generate_sentences(600, seed=0))),
        classes=9,
        passes=4,
    )
    classes_by_role = [
        set(get_word_classes(model, role_words)) for role_words in WORDS_BY_ROLE
    ]
    assert sum(map(len, classes_by_role)) == len(set.union(*classes_by_role))

    sentence = generate_sentences(1, seed=1)[0]
    docs_df = documents(
        spark, [(0, sentence), (1, " ".join(reversed(sentence.split())))]
    )
    original_row, reversed_row = sorted(score_texts(docs_df, model).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.perplexity < 20 < 1000 < reversed_row.perplexity


def test_frequent_words_in_large_vocabulary_are_clustered_individually(spark):
    nouns, verbs = ([f"{role}{n}ing" for n in range(4500)] for role in "nv")
    texts = [
        " ".join(f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs))
    ] * 10
    model = fit_class_model(documents(spark, enumerate([*texts, "seldom"])))
    units = model.lexicon.look_up(pa.array([*nouns, *verbs, "seldom"]))[0]
    assert (
        len(set(units[:-1])) == 9000
        and units[:-1].max() < model.lexicon.clustered <= units[-1]
    )
    assert not set(get_word_classes(model, nouns)) & set(get_word_classes(model, verbs))


def test_scores_match_reference_when_most_words_require_join(spark, monkeypatch):
    monkeypatch.setattr(exchange, "PAIRS_PER_LANE", 40_000)
    rare_words = generate_words(300, seed=9)
    texts = generate_sentences(80, seed=2) + [
        " ".join(rare_words),
        " ".join(rare_words[:50]).upper(),
        None,
        "",
        "É é\x0bx y",
    ]
    train_rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "nameless"),
        (500, f"{WORDS_BY_ROLE[0][0]} " * 100_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, train_rows))
    model = fit_class_model(
        docs_df, classes=6, passes=1, clustered_words=20, endings=16, listed_words=30
    )

    eval_rows = [*train_rows, (600, f"never seen {rare_words[0]} {rare_words[299]}")]
    vocabulary = sorted(
        {token for _, text in eval_rows for token in [*tokenize(text), END]}
    )
    word_classes = dict(zip(vocabulary, get_word_classes(model, vocabulary)))
    tokens = [token for _, text in train_rows for token in [*tokenize(text), END]]
    word_counts = Counter(tokens)
    class_counts = Counter(map(word_classes.get, tokens))
    type_counts = Counter(map(word_classes.get, set(tokens)))
    bigrams = Counter(
        (word_classes[a], word_classes[b]) for a, b in zip([END, *tokens], tokens)
    )
    successor_counts = Counter(a for a, _ in bigrams)

    def compute_probability(prev_word, word):
        a, b = word_classes[prev_word], word_classes[word]
        backoff_weight = (
            DISCOUNT * successor_counts[a] / class_counts[a] if class_counts[a] else 1
        )
        transition_prob = max(bigrams[a, b] - DISCOUNT, 0) / max(
            class_counts[a], 1
        ) + backoff_weight * (class_counts[b] + 1) / (len(tokens) + 6)
        return (
            transition_prob
            * (
                word_counts[word] - DISCOUNT
                if word_counts[word]
                else DISCOUNT * type_counts[b] + 1
            )
            / (class_counts[b] + 1)
        )

    def build_expected_row(doc_id, text):
        words = [*tokenize(text), END]
        base_score = sum(
            math.log10(
                (word_counts[word] + 0.1) / (len(tokens) + 0.1 * (len(word_counts) + 1))
            )
            for word in words
        )
        score = sum(
            math.log10(compute_probability(a, b)) for a, b in zip([END, *words], words)
        )
        return (
            doc_id,
            len(words),
            sum(word in word_counts for word in words),
            base_score,
            score,
            10 ** (-score / len(words)),
        )

    assert_rows(
        score_texts(with_conflicting_columns(documents(spark, eval_rows)), model),
        [build_expected_row(*row) for row in eval_rows],
    )
    assert model.transitions().sum(axis=1) == pytest.approx(1)


def test_class_bigram_counts_stay_exact_when_contexts_are_filtered_by_turn(spark):
    unit_ids = np.random.default_rng(0).integers(40, size=3000) ** 2 // 40
    pairs_df = documents(
        spark,
        zip(unit_ids.tolist(), np.roll(unit_ids, -1).tolist()),
        "first long, second long",
    )

    def extract_pairs(batches):
        return (
            (batch["first"].to_numpy(), batch["second"].to_numpy()) for batch in batches
        )

    contexts_df = exchange.count_contexts(pairs_df, extract_pairs, 40, len(unit_ids))
    assert "EqualTo(turn,1)" in physical_plan(contexts_df.filter("turn = 1"))
    unit_classes, bigrams = exchange.exchange_classes(
        contexts_df, 40, classes=5, passes=1
    )
    assert (unit_classes[1:] != 1 + np.arange(39) % 4).any()
    assert (
        bigrams.ravel()
        == np.bincount(
            unit_classes[unit_ids] * 5 + unit_classes[np.roll(unit_ids, -1)],
            minlength=25,
        )
    ).all()


def count_ring_contexts(spark, unit_ids, num_units):
    def extract_pairs(batches):
        return (
            (unit_ids[indices], unit_ids[(indices + 1) % len(unit_ids)])
            for indices in (b["id"].to_numpy() for b in batches)
        )

    return exchange.count_contexts(
        spark.range(len(unit_ids), numPartitions=2),
        extract_pairs,
        num_units,
        len(unit_ids),
    )


@pytest.mark.parametrize("classes, most_singly", [(4, 0.25), (9, 0.5), (64, 1)])
def test_batched_moves_of_rare_units_match_sequential_moves(
    spark, monkeypatch, classes, most_singly
):
    rng = np.random.default_rng(classes)
    num_units = 3000
    unit_ids = np.where(
        rng.random(600_000) < 0.03,
        rng.integers(num_units, size=600_000),
        rng.integers(40, size=600_000),
    )
    unit_ids = np.repeat(unit_ids, rng.choice([1, 2], len(unit_ids), p=[0.8, 0.2]))
    unit_classes = np.append(0, 1 + np.arange(num_units - 1) % (classes - 1))
    next_ids = np.roll(unit_ids, -1)
    bigrams = (
        np.bincount(
            unit_classes[unit_ids] * classes + unit_classes[next_ids],
            minlength=classes**2,
        ).reshape(classes, -1)
        * 1.0
    )
    contexts = (
        count_ring_contexts(spark, unit_ids, num_units)
        .filter("unit > 0")
        .toArrow()
        .sort_by("unit")
    )

    unbatched_calls = []
    monkeypatch.setattr(
        exchange,
        "move_to_best",
        lambda *args: unbatched_calls.append(1) or move_to_best(*args),
    )
    moves = pa.Table.from_batches(
        exchange._compute_class_moves(unit_classes, bigrams, contexts.to_batches(1000))
    )

    expected = unit_classes.copy()
    for unit in contexts["unit"].to_pylist():
        indices = np.flatnonzero(unit_ids == unit)
        context_counts = (
            np.bincount(expected[ids], minlength=classes) * 1.0
            for ids in (next_ids[indices], unit_ids[indices - 1])
        )
        expected[unit] = move_to_best(
            bigrams,
            unit_classes[unit],
            *context_counts,
            (next_ids[indices] == unit).sum(),
        )
    moved_units = np.flatnonzero(expected != unit_classes)
    assert moves.to_pydict() == {
        "unit": moved_units.tolist(),
        "class": expected[moved_units].tolist(),
    }
    assert (
        len(moved_units) > num_units / 2
        and len(unbatched_calls) <= most_singly * num_units
    )


def test_contexts_use_six_bytes_per_neighbour_and_preserve_large_counts(spark):
    unit_ids = np.repeat([0, 1, 2, 3, 4], [1, 65_536, 65_537, 2 * 65_535 + 1, 400_000])
    contexts_df = count_ring_contexts(spark, unit_ids, 5)
    assert contexts_df.filter("length(neighbours) != 2 * length(counts)").isEmpty()
    bigrams = exchange.exchange_classes(contexts_df, 5, classes=5, passes=0)[1]
    assert (
        bigrams.ravel()
        == np.bincount(unit_ids * 5 + np.roll(unit_ids, -1), minlength=25)
    ).all()


def test_lexicon_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        class_model,
        "hash_strings",
        lambda words: np.array([len(w) for w in words.to_pylist()]),
    )
    lexicon = Lexicon(
        pa.array([END, "one", "two", "three"]),
        np.array([9, 1, 2, 3]),
        clustered=4,
        endings=8,
    )
    words = pa.array(["two", "six", "three", "one", "eleven", "", "two", END])
    assert lexicon.look_up(words)[1].tolist() == [2, 0, 3, 1, 0, 0, 2, 9]


def test_fit_and_score_handle_empty_input(spark):
    model = fit_class_model(documents(spark, []), passes=1)
    assert (
        model.train_tokens == 0
        and score_texts(documents(spark, []), model).collect() == []
    )
    (row,) = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
