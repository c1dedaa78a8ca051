"""Tests for the Jaccard similarity join and its graph algorithms against brute-force references."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    documents,
    generate_words,
    reference_connected_components,
    fetch_sql_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows, dirtiest_data
from tidewater.llm import jaccard, jobs, sql
from tidewater.llm.components import connected_components
from tidewater.llm.jaccard import jaccard_groups, jaccard_pairs, dedup_documents
from tidewater.llm.linking import find_similar_groups


def compute_shingles_and_edges(rows, threshold=Fraction(3, 4), width=5):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize(text)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    pairs = combinations(sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2)
    return shingles, [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]


def brute_force_groups(rows, *jaccard_args):
    shingles, edges = compute_shingles_and_edges(rows, *jaccard_args)
    return [
        (doc_id, len(shingles[doc_id]), group_id)
        for doc_id, group_id in reference_connected_components(shingles, edges).items()
    ]


def families(lengths, copies, seed):
    """Generate near-duplicate texts, edited and truncated to fall on both sides of the similarity threshold."""
    rng, texts = random.Random(seed), []
    for index, length in enumerate(lengths):
        original = generate_words(length, seed=(seed * 1000 + index))
        for _ in range(copies):
            words = (
                original[: max(1, round(length * rng.uniform(0.7, 1)))]
                if rng.random() < 0.5
                else original
            )
            texts.append(
                " ".join(
                    word if rng.random() > 0.015 else f"{rng.random()}"
                    for word in words
                )
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_job_matches_reference_sql(spark):
    data_dir = dirtiest_data()
    assert_rows(
        jobs.near_duplicate_groups(spark, data_dir),
        fetch_sql_rows(sql.NEAR_DUPLICATE_GROUPS, data_dir),
    )


@pytest.mark.parametrize("threshold, width", [(Fraction(3, 4), 5), (Fraction(2, 5), 3)])
def test_finds_matches_at_size_band_boundaries(spark, threshold, width):
    rows = families(
        [*range(1, 24), 36, 40, 68, 75, 132, 150, 260, 300, 516, 600, 1100],
        copies=6,
        seed=width,
    )
    result_df = jaccard_groups(documents(spark, rows), float(threshold), width)
    assert_rows(result_df, brute_force_groups(rows, threshold, width))


def test_large_clusters_match_brute_force_with_small_tiles_and_hot_keys(spark):
    rows = families([120, 130], copies=150, seed=1)
    passage = " ".join(generate_words(80, seed="passage"))
    rows += [
        (1000 + n, f"{passage} {' '.join(generate_words(n % 30, seed=n))}")
        for n in range(90)
    ]
    assert_rows(
        jaccard_groups(documents(spark, rows), tile_items=16, hot_key_nodes=40),
        brute_force_groups(rows),
    )


def test_jaccard_pairs_returns_all_edges_between_distinct_texts(spark):
    rows = families([7, 60, 64, 130], copies=40, seed=4)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    pairs_df, members_df = jaccard_pairs(documents(spark, rows), tile_items=16)
    assert_rows(members_df, [(doc_id, first_id_by_text[text]) for doc_id, text in rows])
    assert_rows(
        pairs_df,
        compute_shingles_and_edges(
            (doc_id, text) for text, doc_id in first_id_by_text.items()
        )[1],
    )


def test_sets_with_too_few_non_empty_blocks_join_on_empty_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SURPLUS", 1.0)
    monkeypatch.setattr(jaccard, "EXTRA_BLOCKS", 1)
    rows = families([*range(5, 40)] * 2, copies=4, seed=2)
    assert_rows(jaccard_groups(documents(spark, rows)), brute_force_groups(rows))


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(200_000, seed=3)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[
            (5, "One two"),
            (6, "one\x0b TWO\r\n"),
            (7, "Über"),
            (8, "über"),
            (9, "one two"),
        ],
        *[(10, "a b c d e f g"), (-11, "a b c d e f g h"), (12, "a b c d e f")],
        *[
            (13, " ".join(long_doc_words)),
            (14, " ".join(long_doc_words[30_000:])),
            (15, "x " * 1000),
            (16, "x x x x x"),
        ],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[4], rows[9], rows[9], (None, "one two")])
    )
    expected = brute_force_groups(rows)
    assert {(10, 3, -11), (12, 2, 12), (14, 169_996, 13), (8, 1, 8), (2, 0, 2)} <= set(
        expected
    )
    assert_rows(jaccard_groups(docs_df), expected)


def test_uses_one_text_per_duplicate_doc_id(spark):
    docs_df = documents(spark, [(1, "b"), (2, "a"), (3, "a"), (3, "b")])
    assert_rows(jaccard_groups(docs_df), [(1, 1, 1), (2, 1, 2), (3, 1, 1)])


def test_dedup_documents_preserves_all_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(2, "a b"), (1, "A B"), (3, None), (4, None), (None, "a b")])
    )
    deduped_df = dedup_documents(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), [(1,), (3,), (4,), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_contraction_connects_long_paths_and_large_stars(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(-1, -2), (-2, -1)]
    )
    assignments = connected_components(
        documents(spark, edges, "one long, other long"), max_links_in_task=30
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(node for node, _ in assignments) == sorted(nodes)
    assert len({component for _, component in assignments}) == 3
    assert reference_connected_components(
        nodes, assignments
    ) == reference_connected_components(nodes, edges)


def test_small_edge_list_is_not_coalesced_into_one_partition(spark, monkeypatch):
    edges_df = spark.range(0, 400, 1, 4).selectExpr("id AS one", "id + 2 AS other")
    partition_counts = []
    map_in_arrow = type(edges_df).mapInArrow

    def record_partition_count(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges_df), "mapInArrow", record_partition_count)
    assignments = connected_components(edges_df).collect()
    assert partition_counts[0] == 4
    assert (
        len(assignments) == 402
        and len({component for _, component in assignments}) == 2
    )
    assert reference_connected_components(range(402), assignments) == {
        node: node % 2 for node in range(402)
    }


def test_finds_single_edge_between_two_large_clusters(spark):
    class StubMatcher:
        def __init__(self, contents):
            self.numbers = [int(content) for content in contents]

        def candidates(self, item, others):
            return others

        def is_link(self, item, other):
            low, high = sorted([self.numbers[item], self.numbers[other]])
            return (
                high < 300
                and low // 100 == high // 100
                or (low, high) in {(17, 170), (250, 305), (301, 319)}
            )

    buckets_df = spark.range(320).selectExpr("id AS node", "7L AS bucket")
    groups_df = find_similar_groups(
        buckets_df,
        lambda df: df.selectExpr("node", "binary(string(node)) AS content"),
        StubMatcher,
        10,
    )
    assert sorted(
        row["count"] for row in groups_df.groupBy("component").count().collect()
    ) == [2, 101, 200]
