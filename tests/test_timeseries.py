"""Tests for time-series operators against brute force, using events with ties, nulls, duplicates and a hot key."""

import random

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.support import assert_rows, physical_plan, collect_rows
from tidewater.operators import timeseries
from tidewater.session import changed_settings
from tidewater.sources.literal import create_dataframe

SCHEMA = "seq bigint, id bigint, ts bigint, a double, b double"


def random_events(seed, count=900):
    """Generate skewed events: key 1 has about half of the rows, and about half of those share one timestamp."""
    rng = random.Random(seed)
    rows = []
    for seq in range(count):
        key = rng.choice([1] * 8 + [None, 2, 3, 4, 5, 6, 7, 10 + seed])
        ts = (
            50
            if key == 1 and rng.random() < 0.5
            else rng.choice([None, *range(-20, 120)])
        )
        rows.append(
            (
                seq,
                key,
                ts,
                *(
                    float(seq) if rng.random() < non_null_rate else None
                    for non_null_rate in (0.7, 0.02)
                ),
            )
        )
    return rows + rng.sample(rows, count // 10)


def get_row_as_of(rows, key, ts):
    """Return the latest row for `key` at or before `ts`, breaking ties by the highest seq."""
    if key is None or ts is None:
        return None
    candidates = [
        row for row in rows if row[1] == key and row[2] is not None and row[2] <= ts
    ]
    return max(candidates, key=lambda row: (row[2], row[0]), default=None)


def get_value_as_of(rows, key, ts, col_index):
    latest_row = get_row_as_of(
        [row for row in rows if row[col_index] is not None], key, ts
    )
    return latest_row and latest_row[col_index]


def reference_forward_fill(rows):
    return [
        (
            *row[:3],
            *(
                (
                    get_value_as_of(rows, *row[1:3], col_index)
                    if row[col_index] is None
                    else row[col_index]
                )
                for col_index in (3, 4)
            ),
        )
        for row in rows
    ]


def fill(spark, rows):
    return timeseries.forward_fill(
        create_dataframe(spark, rows, SCHEMA), ["id"], "ts", ["a", "b"], ["seq"]
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_forward_fill_matches_reference(spark, seed):
    rows = random_events(seed)
    assert_rows(fill(spark, rows), reference_forward_fill(rows))


NULLABLE_SMALL_INTS = strategies.none() | strategies.integers(0, 2)
NULLABLE_FLOATS = strategies.none() | strategies.floats(-9, 9)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.tuples(
            NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS, NULLABLE_FLOATS, NULLABLE_FLOATS
        ),
        max_size=12,
    )
)
def test_forward_fill_matches_reference_on_arbitrary_small_inputs(spark, events):
    rows = [(seq, *event) for seq, event in enumerate(events)]
    assert_rows(fill(spark, rows), reference_forward_fill(rows))


@pytest.mark.parametrize(("key", "filled_rows"), [("1L", 40_000), ("bigint(NULL)", 1)])
def test_forward_fill_avoids_partition_skew_on_tied_timestamps_and_null_keys(
    spark, key, filled_rows
):
    skewed_df = spark.range(40_000, numPartitions=32).selectExpr(
        f"{key} AS key", "5L AS ts", "IF(id = 7, 2D, NULL) AS value"
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = timeseries.forward_fill(skewed_df, ["key"], "ts", ["value"])
        partition_counts = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("value"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_counts) < 40_000 / 3
    assert (
        sum(non_null_count for _, _, non_null_count in partition_counts) == filled_rows
    )


def test_asof_join_takes_all_values_from_latest_row(spark):
    left = random_events(2, 400)
    right = random_events(3)
    dfs = create_dataframe(spark, left, SCHEMA), create_dataframe(spark, right, SCHEMA)
    joined_df = timeseries.asof_join(
        *dfs, ["id"], "ts", {"match": "seq", "their_a": "a"}, ["seq"]
    )
    assert "SortMergeJoin" not in physical_plan(joined_df)
    matches = (get_row_as_of(right, *row[1:3]) or [None] * 4 for row in left)
    assert_rows(
        joined_df, [(*row, match[0], match[3]) for row, match in zip(left, matches)]
    )


def test_union_and_fill_modes_differ_when_latest_row_has_null(spark):
    prices_df = create_dataframe(
        spark, [(1, 10, 5.0), (1, 20, None)], "id bigint, ts bigint, bid double"
    )
    trades_df = create_dataframe(
        spark, [(1, 20, 7.0)], "id bigint, ts bigint, price double"
    )
    last_value_df = timeseries.union_and_fill(prices_df, trades_df, ["id"], "ts")
    assert_rows(
        last_value_df, [(1, 10, 5.0, None), (1, 20, 5.0, 7.0), (1, 20, 5.0, 7.0)]
    )
    last_row_df = timeseries.union_and_fill(
        prices_df, trades_df, ["id"], "ts", mode="last_row"
    )
    assert_rows(
        last_row_df, [(1, 10, 5.0, None), (1, 20, None, 7.0), (1, 20, None, 7.0)]
    )
    with pytest.raises(ValueError, match="mode"):
        timeseries.union_and_fill(prices_df, trades_df, ["id"], "ts", mode="nearest")


def test_validity_intervals_end_at_next_distinct_row(spark):
    rows = random_events(4)
    sorted_rows = sorted(
        {row for row in rows if None not in row[1:3]},
        key=lambda row: (row[1], row[2], row[0]),
    )
    next_rows = [*sorted_rows[1:], [None] * 3]
    expected = [
        (*row, next_row[2] if next_row[1] == row[1] else None)
        for row, next_row in zip(sorted_rows, next_rows)
    ]
    assert_rows(
        timeseries.build_validity_intervals(
            create_dataframe(spark, rows, SCHEMA), ["id"], "ts", "until", ["seq"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("how", "unmatched"),
    [
        ("inner", []),
        ("left", [(1, 9, None), (1, 20, None), (None, 10, None), (1, None, None)]),
        ("right", [(1, None, "empty"), (2, None, "unused"), (None, None, "no key")]),
    ],
)
def test_interval_join_handles_gaps_and_open_ended_intervals(spark, how, unmatched):
    intervals = [
        (1, 10, 20, "closed"),
        (1, 30, 30, "empty"),
        (1, 30, None, "open"),
        (2, 0, 5, "unused"),
        (None, 0, 99, "no key"),
    ]
    points = [
        (1, 9),
        (1, 10),
        (1, 19),
        (1, 20),
        (1, 30),
        (1, 999),
        (None, 10),
        (1, None),
    ]
    joined_df = timeseries.interval_join(
        create_dataframe(spark, points, "id bigint, ts bigint"),
        create_dataframe(
            spark, intervals, "id bigint, since bigint, until bigint, name string"
        ),
        ["id"],
        "ts",
        "since",
        "until",
        how,
    )
    matched = [(1, 10, "closed"), (1, 19, "closed"), (1, 30, "open"), (1, 999, "open")]
    assert_rows(joined_df.select("id", "ts", "name"), matched + unmatched)


def test_resample_handles_long_gaps_and_negative_timestamps(spark):
    rows = random_events(5, 60) + [
        (100, 99, 3, 1.0, None),
        (101, 99, 30_000, None, 2.0),
        (102, 98, 4, 1.0, 1.0),
    ]
    expected = []
    for key in {row[1] for row in rows} - {None}:
        timestamps = [row[2] for row in rows if row[1] == key and row[2] is not None]
        for grid_ts in range(-(-min(timestamps) // 10) * 10, max(timestamps) + 1, 10):
            expected.append(
                (
                    key,
                    grid_ts,
                    get_value_as_of(rows, key, grid_ts, 3),
                    get_value_as_of(rows, key, grid_ts, 4),
                )
            )
    df = create_dataframe(spark, rows, SCHEMA)
    assert_rows(
        timeseries.resample_latest(df, ["id"], "ts", ["a", "b"], 10, ["seq"]), expected
    )


def test_sort_by_time_puts_nulls_first(spark):
    timestamps = [
        row[2]
        for row in collect_rows(
            timeseries.sort_by_time(
                create_dataframe(spark, random_events(6), SCHEMA), "ts"
            )
        )
    ]
    assert timestamps == sorted(timestamps, key=lambda ts: (ts is not None, ts))
