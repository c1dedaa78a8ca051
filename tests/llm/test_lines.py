"""Tests for fuzzy line deduplication against a brute-force reference and hand-written cases."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    generate_words,
    reference_connected_components,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, dirtiest_data, physical_plan
from tidewater.llm import components, edit_join, jobs
from tidewater.llm.edits import edit_distance, may_be_within_edits, within_edits
from tidewater.llm.lines import dedup_lines, compute_simhashes
from tidewater.llm.tables import store
from tidewater.llm.texts import hash_strings, normalised_words
from tidewater.llm.trigrams import share_enough_trigrams
from tidewater.session import changed_settings


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def compute_line_simhashes(lines):
    words = normalised_words(pa.array(lines))
    return compute_simhashes(words, hash_strings(words.distinct))


def brute_force_dedup(rows):
    """Deduplicate lines by comparing every pair. Assumes the lines are already normalised."""
    lines = {
        (doc_id, n): line
        for doc_id, text in rows
        for n, line in enumerate(text.split("\n"))
    }

    def is_similar(a, b):
        return 5 * edit_distance(lines[a], lines[b]) <= max(
            len(lines[a]), len(lines[b])
        )

    retained_keys = set(
        reference_connected_components(
            lines, [pair for pair in combinations(lines, 2) if is_similar(*pair)]
        ).values()
    )
    lines_by_doc = {
        doc_id: [lines[key] for key in sorted(retained_keys) if key[0] == doc_id]
        for doc_id, _ in rows
    }
    return [
        (
            doc_id,
            "\n".join(lines_by_doc[doc_id]),
            text.count("\n") + 1 - len(lines_by_doc[doc_id]),
        )
        for doc_id, text in rows
    ]


@settings(deadline=None, max_examples=300)
@given(st.text("ab é", max_size=80), st.text("ab é", max_size=80))
def test_edit_distance_matches_reference(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


def test_simhash_is_independent_of_other_lines_in_batch():
    lines = [
        " ".join(generate_words(length, seed=length))
        for length in (1, 2, 85, 86, 400, 5000)
    ]
    batch_hashes = compute_line_simhashes(lines)
    assert all(
        (compute_line_simhashes([line])[0] == simhash).all()
        for line, simhash in zip(lines, batch_hashes)
    )
    assert all(
        200 < np.bitwise_count(a ^ b).sum() < 312
        for a, b in combinations(batch_hashes, 2)
    )


def test_large_clusters_of_edited_lines_match_brute_force(spark):
    rng = random.Random(0)
    originals = [
        generate_words(length, seed=length) for length in (4, 12, 30, 31, 70, 200)
    ]

    def apply_edits(words):
        return " ".join(word if rng.random() > 0.02 else word[::-1] for word in words)

    rows = [
        (n, "\n".join(apply_edits(rng.choice(originals)) for _ in range(4)))
        for n in range(110)
    ]
    assert_rows(
        dedup_lines(documents(spark, rows), tile_items=8), brute_force_dedup(rows)
    )


def test_removes_typo_duplicates_and_keeps_other_lines(spark):
    lines = [" ".join(generate_words(60, seed=n)) for n in range(200)]
    typos = [(1000 + n, f"{line[:100]}x{line[100:]}") for n, line in enumerate(lines)]
    reordered = [
        (2000 + n, " ".join(sorted(line.split()))) for n, line in enumerate(lines)
    ]
    result_df = dedup_lines(documents(spark, [*enumerate(lines), *typos, *reordered]))
    changed_ids = [
        row.doc_id for row in result_df.filter("lines_removed > 0").collect()
    ]
    assert sorted(changed_ids) == list(range(1000, 1200))


def test_lines_without_shared_words_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "TILE_TEXTS", 5)
    # The words and typos are synthetic.
    lines = [generate_words(1 + n % 12, seed=n) for n in range(60)]
    typos = [
        [word + "é" * (1 + n % 3) for word in words] for n, words in enumerate(lines)
    ]
    rows = list(enumerate(map(" ".join, lines + typos)))
    expected = brute_force_dedup(rows)
    assert 20 <= sum(removed for *_, removed in expected) < 60
    assert_rows(dedup_lines(documents(spark, rows)), expected)


@pytest.mark.parametrize("share", [Fraction(1, 20), Fraction(1, 5), Fraction(3, 5)])
@pytest.mark.parametrize("length", [1, 5, 24, 100, 400])
@pytest.mark.parametrize("kinds", ["s", "d", "i", "di", "id", "sdi"])
def test_candidates_include_all_pairs_at_max_edit_distance(share, length, kinds):
    rng = random.Random(length)
    num_edits = int(length * share)

    def apply_edits(text):
        spaced_indices = [n * length // num_edits for n in range(num_edits)]
        boundary_indices = [
            *range(num_edits // 2),
            *range(length - num_edits + num_edits // 2, length),
        ]
        characters = list(text)
        for n, index in enumerate(
            rng.choice(
                [
                    spaced_indices,
                    boundary_indices,
                    sorted(rng.sample(range(length), num_edits)),
                ]
            )
        ):
            characters[index] = {"s": "é", "d": "", "i": text[index] + "é"}[
                kinds[n * len(kinds) // num_edits]
            ]
        return "".join(characters)

    def get_candidate_pairs(texts, other_texts):
        return {
            (left, right)
            for left, candidates in edit_join.candidates(texts, other_texts, share)
            for right in candidates.tolist()
        }

    texts = ["".join(rng.choices("abcdefghijklmnop", k=length)) for _ in range(270)]
    edited_texts = list(map(apply_edits, texts))
    assert {(n, n) for n in range(270)} <= get_candidate_pairs(
        texts, edited_texts
    ) & get_candidate_pairs(edited_texts, texts)
    assert {(140 + n, n) for n in range(140)} <= get_candidate_pairs(
        texts[:140] + edited_texts[:140], None
    )


@pytest.mark.parametrize(("rows", "reach"), [(1, 1), (64, 64), (8185, 6), (8186, 6)])
def test_finds_repeated_slots_with_narrow_and_wide_keys(rows, reach):
    slots = np.random.default_rng(rows).choice(
        np.array([1, 2, 2**18 - 1, 2**18], np.uint32), (rows, 3)
    )
    expected, last_seen = set(), {}
    for (row, column), slot in np.ndenumerate(slots):
        if row - last_seen.get((column, slot), -reach) < reach:
            expected.add((column, last_seen[column, slot], row))
        last_seen[column, slot] = row
    assert sorted(zip(*edit_join._find_repeated_slots(slots, reach))) == sorted(
        expected
    )


@pytest.mark.parametrize("length", [3, 64, 150, 600])
def test_batch_prefilter_keeps_pairs_at_max_edit_distance(length):
    rng = random.Random(length)
    # The texts and edits are synthetic.
    texts = ["".join(rng.choices("ab é😀z", k=length)) for _ in range(150)]
    texts += [
        "".join(rng.choices([c, "", "x", c + "a"], [25, 2, 1, 1])[0] for c in text)
        for text in texts
    ]
    pairs = np.arange(300).reshape(2, -1).T
    distances = np.array(
        [edit_distance(texts[left], texts[right]) for left, right in pairs]
    )
    assert may_be_within_edits(texts, pairs, distances).all()

    unrelated_pairs = np.column_stack([pairs[:, 0], pairs[::-1, 1]])
    max_edits = length // 10
    expected = [
        edit_distance(texts[left], texts[right]) <= max_edits
        for left, right in unrelated_pairs
    ]
    assert (
        may_be_within_edits(texts, unrelated_pairs, np.full(150, max_edits)).tolist()
        == expected
    )


def test_prunes_most_small_vocabulary_pairs_before_verification(monkeypatch):
    rng, verified_pairs = random.Random(0), []
    # The lines and typos are synthetic. With such a small vocabulary, all lines share most of their n-grams.
    lines = [
        " ".join(rng.choices(["thean", "onere", "is", "hat", "ndst"], k=90))[:400]
        for _ in range(120)
    ]
    lines += [line[:200] + "é" * 80 + line[280:] for line in lines[:10]]
    monkeypatch.setattr(
        edit_join,
        "within_edits",
        lambda *args: verified_pairs.append(args) or within_edits(*args),
    )
    edges = edit_join._find_spanning_edges(lines, np.arange(130), 130, Fraction(1, 5))
    assert sorted(edges) == [(120 + n, n) for n in range(10)]
    assert len(verified_pairs) < 130 * 129 / 2 / 5


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab é😀", max_size=40),
    st.text("ab é😀", max_size=40),
    st.sampled_from([1, 230, 254, 65_534]),
)
def test_trigram_filter_keeps_pairs_at_max_edit_distance(left, right, prefix_length):
    texts = ["a" * prefix_length + left, "a" * prefix_length + right]
    distance = np.array([reference_edit_distance(left, right)])
    assert share_enough_trigrams(
        texts, np.array([[0, 1]]), np.array([max(map(len, texts))]), distance
    ).all()


def test_repeated_word_line_is_not_aligned_with_every_line_containing_the_word(
    monkeypatch,
):
    def record_aligned_pairs(texts, pairs, limits):
        aligned_pairs.extend(pairs.tolist())
        return may_be_within_edits(texts, pairs, limits)

    # The lines and typos are synthetic.
    lines = [" again ".join(generate_words(60, seed=n))[:600] for n in range(100)]
    aligned_pairs = []
    lines += ["again " * 100, "again " * 40 + "é" * 120 + "again " * 40]
    monkeypatch.setattr(edit_join, "may_be_within_edits", record_aligned_pairs)
    assert list(
        edit_join._find_spanning_edges(lines, np.arange(102), 102, Fraction(1, 5))
    ) == [(101, 100)]
    assert [pair for pair in aligned_pairs if 100 in pair] == [[101, 100]]


def test_candidates_exclude_unrelated_lines_interleaved_with_large_cluster():
    # The lines are synthetic.
    random_lines = [" ".join(generate_words(40, seed=n))[:120] for n in range(401)]
    lines = [
        line
        for n in range(400)
        for line in (f"{random_lines[400][:116]} {n:03}", random_lines[n])
    ]
    pairs = {
        (left, right)
        for left, candidates in edit_join.candidates(lines, None, Fraction(1, 5))
        for right in candidates
    }
    assert pairs == set(combinations(range(798, -1, -2), 2))


def test_high_shuffle_partition_count_does_not_add_join_tasks(spark):
    rows = [(length, "a" * length) for length in range(1, 60)]
    spark_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, spark_conf):
        edges_df = edit_join.find_edit_distance_edges(
            documents(spark, rows, "component long, text string"), Fraction(1, 5)
        )
        assert edges_df.rdd.getNumPartitions() == 1
        assert {node for edge in edges_df.collect() for node in edge} == set(
            range(4, 60)
        )


def test_stores_each_line_once_and_precomputes_its_length(spark, monkeypatch):
    stored_tables = {}
    for module in ("lines", "edit_join"):
        monkeypatch.setattr(
            f"tidewater.llm.{module}.store",
            lambda df, name: stored_tables.setdefault(name, store(df, name)),
        )
    rows = [(1, "Été,  😀 X 123\n---\nanother line")] * 3
    assert_rows(dedup_lines(documents(spark, rows)), [(*row, 0) for row in rows])
    assert not any("text" in df.columns for df in stored_tables.values())
    assert_rows(
        stored_tables["text-tiles"].selectExpr("explode(items.text)"),
        [("été x 123",), ("another line",)],
    )
    assert_rows(stored_tables["distinct-lines"].select("length"), [(9,), (12,)])


def test_edge_search_and_component_merging_run_in_separate_tasks(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        components,
        "store",
        lambda df, name: plans.append(physical_plan(df)) or store(df, name),
    )
    # The typo is synthetic.
    result_df = dedup_lines(
        documents(spark, [(1, "harbourmaster"), (2, "harbormaster")])
    )
    assert_rows(result_df, [(1, "harbourmaster", 0), (2, "", 1)])
    assert max(plan.count("MapInArrow") for plan in plans) == 1


def test_handles_edge_case_rows(spark):
    long_line = " ".join(generate_words(100_000, seed=1))
    cases = [
        (
            2,
            "Hello,  World!\n\n---\nown line\nhello world\r\n---\n",
            "Hello,  World!\n\n---\nown line\n---\n",
            1,
        ),
        (3, "HELLO – “world”\nÉté 123\nété 456", "Été 123\nété 456", 1),
        (4, "own line", "", 1),
        (5, None, None, 0),
        (6, "", "", 0),
        (7, "twice\nown line", "twice", 1),
        (7, "twice\nown line", "twice", 1),
        (7, "another text\nnameless", "another text", 1),
        (None, "nameless\nnameless", "nameless", 1),
        (8, long_line, long_line, 0),
        (9, f"kept\n{long_line[:300_000]} more {long_line[300_000:]}", "kept", 1),
        (10, "again\n" * 50_000, "again\n", 49_999),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "lines_removed"]
    assert_rows(
        result_df.select("doc_id", "text", "lines_removed", "row"),
        [(doc_id, *expected, "extra") for doc_id, _, *expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_job_removes_duplicate_lines(spark):
    before = dict(read_table_rows(dirtiest_data(), "documents", "doc_id", "text"))
    after = {
        row.doc_id: row.text
        for row in jobs.fuzzy_line_dedup(spark, dirtiest_data()).collect()
    }
    assert after.keys() == before.keys()
    input_lines, output_lines = (
        [line for text in texts.values() if text for line in text.split("\n")]
        for texts in (before, after)
    )
    content_lines = [line for line in output_lines if any(map(str.isalnum, line))]
    assert len(content_lines) == len(set(content_lines)) > 0.9 * len(set(input_lines))
    assert set(output_lines) <= set(input_lines)
