"""Tests for running aggregates, row numbering and block assignment against plain Python on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest

from tests.support import assert_rows, physical_plan, collect_rows, utc
from tidewater.operators.cuts import RANGE_ID
from tidewater.operators.documents import collect_sorted_distinct
from tidewater.operators.numbering import (
    assign_blocks,
    number_rows,
    add_exclusive_cumsum,
)
from tidewater.operators.ranges import GroupRanges, RunningAggregate
from tidewater.session import changed_settings
from tidewater.sources.literal import create_dataframe

SCHEMA = "key string, place bigint, value bigint"


def generate_skewed_rows(count=1_500):
    """Generate rows where about half have the key 'hot' and about a quarter have a null key."""
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghié")
    positions = rng.sample(range(-10 * count, 10 * count), count)
    return [
        (rng.choice(keys), position, rng.choice([None, *range(9)]))
        for position in positions
    ]


def sort_and_group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.fixture(scope="module")
def table(spark):
    return create_dataframe(spark, generate_skewed_rows(), SCHEMA)


def test_only_large_groups_are_split_into_ranges(table):
    range_sizes = Counter(
        collect_rows(
            GroupRanges(table, ["key"], ["place"]).assign(table).select("key", RANGE_ID)
        )
    )
    assert max(range_sizes.values()) < 0.1 * table.count()
    assert any(range_id is None for _, range_id in range_sizes)


def test_running_aggregates_span_ranges_in_both_directions(table):
    ranges = GroupRanges(table, ["key"], ["place"])
    preceding_df = ranges.before(
        ranges.assign(table),
        {
            "total": RunningAggregate("sum", "value"),
            "last": RunningAggregate("max", "place"),
        },
    )
    result_df = ranges.after(
        preceding_df, {"next": RunningAggregate("min", "place")}
    ).drop(RANGE_ID)
    expected = []
    for group in sort_and_group_by_key(generate_skewed_rows()):
        positions = [None, *(row[1] for row in group), None]
        totals = accumulate((row[2] or 0 for row in group), initial=0)
        expected += [
            (*row, *aggregates)
            for row, *aggregates in zip(group, totals, positions, positions[2:])
        ]
    assert_rows(result_df, expected)


def test_rows_are_numbered_within_groups(table):
    expected = [
        (*row, row_index)
        for group in sort_and_group_by_key(generate_skewed_rows())
        for row_index, row in enumerate(group)
    ]
    assert_rows(number_rows(table, ["place"], by=["key"]), expected)


def test_global_numbering_and_sort_use_one_shuffle(table):
    numbered_df = number_rows(table, ["place"], sort=True)
    assert physical_plan(numbered_df).count("Exchange") == 1
    sorted_rows = sorted(generate_skewed_rows(), key=lambda row: row[1])
    assert collect_rows(numbered_df) == [
        (*row, row_index) for row_index, row in enumerate(sorted_rows)
    ]


def test_order_columns_support_nulls_nan_timestamps_and_special_character_names(spark):
    values = [None, float("-inf"), -1.5, 2.0, float("inf"), float("nan")]
    rows = [
        (value, utc(f"2024-03-10 02:30:00.{micros:06d}"))
        for value in values
        for micros in range(60)
    ]
    df = create_dataframe(
        spark,
        [(*row, row_index) for row_index, row in enumerate(rows)],
        "`a.b` double, `c d` timestamp, n bigint",
    )
    assert number_rows(df, ["a.b", "c d"]).filter("row_index <> n").isEmpty()


def test_thousands_of_ranges_do_not_trigger_codegen_fallback(spark):
    with changed_settings(
        spark,
        {"spark.sql.shuffle.partitions": "1000", "spark.sql.codegen.fallback": "false"},
    ):
        assert (
            number_rows(spark.range(250_000), ["id"])
            .filter("row_index <> id")
            .isEmpty()
        )


def test_exclusive_cumsum_sums_all_preceding_rows(table):
    sorted_rows = sorted(generate_skewed_rows(), key=lambda row: row[1])
    totals = accumulate((row[2] or 0 for row in sorted_rows), initial=0)
    assert_rows(
        add_exclusive_cumsum(table, ["place"], "value", "total"),
        [(*row, total) for row, total in zip(sorted_rows, totals)],
    )


@pytest.mark.parametrize("sizes", [[700], [0, 1, 0, 499, 1_000, 0], [1_500], [0]])
def test_assign_blocks_produces_exact_sizes_without_shuffle(table, sizes):
    blocks_df = assign_blocks(table, ["place"], lambda num_rows: sizes, "block")
    assert "Exchange" not in physical_plan(blocks_df)
    expected = [
        block
        for block, size in enumerate([*sizes, 1_500 - sum(sizes)])
        for _ in range(size)
    ]
    assert [
        block for _, block in sorted(collect_rows(blocks_df.select("place", "block")))
    ] == expected


def test_empty_input_returns_empty_output(spark):
    empty_df = create_dataframe(spark, [], SCHEMA)
    assert number_rows(empty_df, ["place"]).isEmpty()
    assert number_rows(empty_df, ["place"], by=["key"]).isEmpty()
    assert assign_blocks(
        empty_df, ["place"], lambda num_rows: [0, 0], "block"
    ).isEmpty()


def test_collect_sorted_distinct_merges_hot_key_ranges_in_order(spark):
    df = spark.range(6_000).selectExpr(
        "least(id % 10, 2) AS key", "nullif(id * 7919 % 2003, 5) AS value", "1 AS n"
    )
    expected = defaultdict(list)
    for key, value, _ in df.collect():
        expected[key].append(value)
    result_df = collect_sorted_distinct(df, ["key"], "value", "values", {"n": "sum"})
    assert_rows(
        result_df,
        [
            (key, sorted(set(values) - {None}), len(values))
            for key, values in expected.items()
        ],
    )
