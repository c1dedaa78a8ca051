"""Tests for exact and approximate vector search against a brute-force baseline."""

from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    fetch_sql_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir, dirtiest_data, physical_plan
from tidewater.llm import jobs, sql
from tidewater.llm.mtree import MTree, exact_neighbours
from tidewater.llm.projected_search import (
    KdTree,
    ProjectedIndex,
    approximate_neighbours,
    chi_square_quantile,
)
from tidewater.llm.vectors import TopKCollector

NAN, INFINITY = float("nan"), float("inf")


def create_vectors_df(spark, rows):
    return documents(spark, rows, "vec_id long, embedding array<float>")


def brute_force_top_k(ids, matrix, query_stride, k):
    neighbours = []
    for query_id, query in zip(ids, matrix):
        if query_id % query_stride == 0:
            scores = (matrix * query).sum(axis=1).tolist()
            ranked = sorted(
                (-score, n) for n, score in zip(ids, scores) if n != query_id
            )
            neighbours += [
                (query_id, rank, n, -score)
                for rank, (score, n) in enumerate(ranked[:k], 1)
            ]
    return neighbours


def clustered(count, dimensions, spread, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(40, dimensions))[rng.integers(40, size=count)]
    points += spread * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_skewed_vectors():
    """Generate vectors with varying norms, a third of which are identical."""
    matrix = (
        clustered(2400, 12, 0.5) * np.random.default_rng(1).uniform(0.1, 3, (2400, 1))
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    return matrix.astype(float)


def assert_recall(result, ids, matrix, query_stride, k):
    actual = result.collect()
    expected = brute_force_top_k(ids, matrix, query_stride, k)
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.95 * len(expected)
    vectors = dict(zip(ids, matrix))
    assert [row.score for row in actual] == pytest.approx(
        [vectors[q] @ vectors[n] for q, _, n, _ in actual], abs=1e-13
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


@pytest.mark.parametrize("folder", [dirtiest_data, lambda: data_dir("sf0.1")])
def test_exact_search_job_matches_sql(spark, folder):
    result = jobs.exact_vector_search(spark, folder())
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result, fetch_sql_rows(sql.EXACT_VECTOR_SEARCH, folder()))
    assert "Join" not in physical_plan(result) and "Cartesian" not in physical_plan(
        result
    )


def test_approximate_search_job_has_high_recall(spark):
    ids, embeddings = zip(
        *sorted(read_table_rows(data_dir("sf0.1"), "embeddings", "vec_id", "embedding"))
    )
    assert_recall(
        jobs.approximate_vector_search(spark, data_dir("sf0.1")),
        ids,
        np.array(embeddings),
        20,
        20,
    )


def test_sharded_search_handles_varying_norms_and_duplicates(spark):
    matrix = generate_skewed_vectors()
    ids = range(len(matrix))
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id % 25 = 0")
    block_options = {"shard_rows": 900, "block_queries": 40}
    expected = brute_force_top_k(ids, np.floor(256 * matrix).astype(int), 25, 5)
    assert_rows(exact_neighbours(queries, vectors, **block_options), expected)
    assert_recall(
        approximate_neighbours(queries, vectors, **block_options), ids, matrix, 25, 20
    )


@pytest.mark.parametrize("scale", [2, 256])
def test_deep_m_tree_matches_brute_force_with_many_ties(scale):
    matrix = np.floor(scale * generate_skewed_vectors()).astype(int)
    ids, actual = np.arange(len(matrix)), []
    tree = MTree(ids, matrix, page_entries=6)
    for query_id in ids[::40]:
        tree.search(matrix[query_id], top_k := TopKCollector(5, query_id, matrix.dtype))
        actual += [
            (query_id, rank, *pair)
            for rank, pair in enumerate(zip(top_k.ids, top_k.scores), 1)
        ]
    assert actual == brute_force_top_k(ids, matrix, 40, 5)


def test_m_tree_prunes_most_candidates_on_clustered_data():
    quantised = np.floor(256 * clustered(20_000, 32, 0.1)).astype(int)
    tree = MTree(np.arange(len(quantised)), quantised, page_entries=64)
    with mock.patch.object(
        TopKCollector, "offer", autospec=True, side_effect=TopKCollector.offer
    ) as offer_spy:
        for query_id in range(20):
            tree.search(
                quantised[query_id], TopKCollector(5, query_id, quantised.dtype)
            )
    assert sum(len(call.args[1]) for call in offer_spy.call_args_list) / 20 < 0.2 * len(
        quantised
    )


def test_chi_square_criterion_stops_early_on_clustered_data():
    matrix = clustered(20_000, 32, 0.1)
    index = ProjectedIndex(
        10, chi_square_quantile(0.95, 10), 0, np.arange(len(matrix)), matrix
    )
    with mock.patch.object(index, "_within", wraps=index._within) as within_spy:
        for query_id in range(20):
            index.search(matrix[query_id], TopKCollector(5, query_id, matrix.dtype))
    assert sum(
        len(call.args[0]) for call in within_spy.call_args_list
    ) / 20 < 0.2 * len(matrix)


def test_kd_tree_yields_each_point_once_in_batches_of_increasing_distance():
    points = np.random.default_rng(0).normal(size=(3000, 4))
    tree = KdTree(points)
    seen = []
    previous_frontier = 0
    for indices, squared_distances, frontier in tree.outwards(np.ones(4)):
        assert squared_distances == pytest.approx(
            ((points[tree.rows[indices]] - 1) ** 2).sum(axis=1)
        )
        assert (squared_distances >= previous_frontier).all() and (
            squared_distances <= frontier
        ).all()
        seen = [*seen, *tree.rows[indices]]
        previous_frontier = frontier
    assert sorted(seen) == list(range(3000))


def test_chi_square_quantiles_match_published_values():
    actual = [
        chi_square_quantile(p, degrees)
        for p, degrees in [(0.95, 1), (0.95, 10), (0.99, 7), (0.5, 2)]
    ]
    assert actual == pytest.approx([3.841, 18.307, 18.475, 1.386], abs=1e-3)


def test_handles_null_duplicate_and_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [0.5, 0.5]),
        (2, [0.5, -1]),
        (3, [0, 0]),
        (4, [-0.001953125, 0]),
        (1, [9, 9]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [1, None]),
        (8, [NAN, 1]),
        (9, [INFINITY, 1]),
        (None, [5, 5]),
        (10, [1, 1, 1]),
    ]
    vectors = with_conflicting_columns(
        create_vectors_df(spark, [*rows, (11, [-(2.0**100), 0])])
    )
    queries = vectors.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 4, 11)")
    approximate = [
        (0, 1, 1, 0.5),
        (0, 2, 2, 0.5),
        (0, 3, 4, -0.001953125),
        (0, 4, 11, -(2.0**100)),
    ]
    assert_rows(approximate_neighbours(queries, vectors), approximate)
    exact = [(0, 1, 1, 32768), (0, 2, 2, 32768), (0, 3, 3, 0), (0, 4, 4, -256)]
    assert_rows(
        exact_neighbours(queries, vectors),
        [*exact, (3, 1, 0, 0), (3, 2, 1, 0), (3, 3, 2, 0), (3, 4, 4, 0)],
    )


@pytest.mark.parametrize("search", [approximate_neighbours, exact_neighbours])
def test_returns_no_rows_without_queries_or_candidates(spark, search):
    single = create_vectors_df(spark, [(0, [1.0])])
    empty = create_vectors_df(spark, [])
    assert all(
        search(*inputs).collect() == []
        for inputs in [(empty, single), (single, empty), (single, single)]
    )


def test_exact_search_shuffles_rows_into_blocks_once(spark):
    vectors = create_vectors_df(spark, [(n, [1.0, n]) for n in range(100)])
    plan = physical_plan(
        exact_neighbours(vectors, vectors, shard_rows=30, block_queries=50)
    )
    assert plan.count("Exchange") == 3 and "WindowGroupLimit" in plan
