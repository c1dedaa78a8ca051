"""Operators on keyed event tables: forward fill, as-of and interval joins, validity intervals and resampling.

They share three rules. Matching has an unbounded lookback and includes equal timestamps. Among rows with the same
timestamp, the greatest `tiebreak` wins; without one, the choice is nondeterministic. Rows with a null key or timestamp
never match.

None of them joins on a time condition, which would compare every pair of rows within a key. Both sides are unioned and
processed in one time-ordered pass, with hot keys split into ranges (see `tidewater.operators.ranges`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.numbers import ceil_to_multiple
from tidewater.functions.text import quote_column_list, quoted
from tidewater.operators.cuts import RANGE_ID
from tidewater.operators.ranges import GroupRanges, RunningAggregate
from tidewater.storage.scratch import materialize

_STEPS_PER_BLOCK = 1_024


def has_key_and_timestamp(by: Sequence[str], ts: str) -> str:
    """Return a SQL predicate checking that all key columns and the timestamp are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in [*by, ts])


def latest_non_null_struct(
    column: str, ts: str, tiebreak: Sequence[str] = ()
) -> Column:
    """Aggregate a column to its latest non-null value, as a struct of timestamp, tiebreak columns and `value`.

    The structs can be aggregated again with `max` to get the latest value overall.
    """
    sort_keys = quote_column_list([ts, *tiebreak])
    value = quoted(column)
    return F.expr(
        f"max(IF({value} IS NULL, NULL, struct({sort_keys}, {value} AS value)))"
    ).alias(column)


def forward_fill(
    events: DataFrame,
    by: Sequence[str],
    ts: str,
    columns: Sequence[str],
    tiebreak: Sequence[str] = (),
    ranges: GroupRanges | None = None,
) -> DataFrame:
    """Replace each null in `columns` with the key's most recent non-null value of that column.

    If `events` is expensive to compute, pass `ranges` built from a cheaper table with similar keys and timestamps.
    """
    ranges = ranges or GroupRanges(events, by, [ts])
    return ranges.fill(
        ranges.assign(events),
        columns,
        tiebreak,
        has_key_and_timestamp(by, ts),
        gaps_last=False,
    ).drop(RANGE_ID)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    ts: str,
    column_map: Mapping[str, str],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to its key's latest right row at or before its timestamp, even if that row holds nulls.

    `column_map` maps each new column to its source column in `right`; new columns are null without a match. Left rows
    are never dropped or duplicated. For the opposite direction, swap the sides.
    """
    struct_fields = ", ".join(
        f"{quoted(column)} AS {quoted(name)}" for name, column in column_map.items()
    )
    tie_cols = {f"_tie_{i}": quoted(column) for i, column in enumerate(tiebreak)}
    candidates = right.selectExpr(
        *map(quoted, [*by, ts]),
        *(f"{column} AS {name}" for name, column in tie_cols.items()),
        f"struct({struct_fields}) AS _match",
    )
    unioned = left.selectExpr("*", "true AS _is_left").unionByName(
        candidates, allowMissingColumns=True
    )
    ranges = GroupRanges(unioned, by, [ts])
    matched = ranges.fill(
        ranges.assign(unioned),
        ["_match"],
        ["_is_left", *tie_cols],
        has_key_and_timestamp(by, ts),
        gaps_last=True,
    )
    return matched.filter("_is_left").selectExpr(*map(quoted, left.columns), "_match.*")


def union_and_fill(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    ts: str,
    tiebreak: Sequence[str] = (),
    mode: str = "last_non_null",
) -> DataFrame:
    """Union two event tables and forward-fill the columns that exist on only one side.

    In 'last_non_null' mode, each such column is filled independently with its latest non-null value. In 'last_row'
    mode, a row keeps its own side's values, including nulls, and takes all values from the other side's latest row.
    """
    left_only_cols = [name for name in left.columns if name not in right.columns]
    right_only_cols = [name for name in right.columns if name not in left.columns]
    if mode == "last_non_null":
        unioned = left.unionByName(right, allowMissingColumns=True)
        return forward_fill(unioned, by, ts, left_only_cols + right_only_cols, tiebreak)
    if mode != "last_row":
        raise ValueError(f"mode must be 'last_non_null' or 'last_row', not {mode!r}")
    shared_cols = [name for name in left.columns if name in right.columns]
    unioned = left.select(
        *shared_cols, F.struct(*left_only_cols).alias("_left")
    ).unionByName(
        right.select(*shared_cols, F.struct(*right_only_cols).alias("_right")),
        allowMissingColumns=True,
    )
    return forward_fill(unioned, by, ts, ["_left", "_right"], tiebreak).select(
        *shared_cols, "_left.*", "_right.*"
    )


def sort_by_time(events: DataFrame, ts: str) -> DataFrame:
    """Sort by ascending timestamp, nulls first. Ties are split by input partition to preserve parallelism."""
    return (
        events.withColumn("_origin", F.spark_partition_id())
        .orderBy(ts, "_origin")
        .drop("_origin")
    )


def build_validity_intervals(
    events: DataFrame,
    by: Sequence[str],
    ts: str,
    end: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add `end`, the timestamp of the key's next event, or null for its last event.

    Rows are deduplicated on key, timestamp and tiebreak. Rows with a null key or timestamp are dropped.
    """
    valid_events = events.filter(has_key_and_timestamp(by, ts))
    ranges = GroupRanges(valid_events, by, [ts, *tiebreak])
    deduplicated = ranges.assign(valid_events.dropDuplicates([*by, ts, *tiebreak]))
    return ranges.after(deduplicated, {end: RunningAggregate("min", quoted(ts))}).drop(
        RANGE_ID
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    ts: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join points to intervals with the same key where `start <= ts < end`. A null end is unbounded.

    A key's intervals must not overlap, which `build_validity_intervals` guarantees; gaps and empty intervals are
    allowed. `how` is 'inner', 'left' to keep unmatched points, or 'right' to keep unmatched intervals.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"how must be 'inner', 'left' or 'right', not {how!r}")
    interval = F.struct(*(name for name in intervals.columns if name not in by))
    is_valid = F.expr(
        f"{has_key_and_timestamp(by, start)} AND ({quoted(start)} < {quoted(end)}) IS NOT FALSE"
    )
    candidates = intervals.filter(is_valid).select(
        *by, F.col(start).alias(ts), interval.alias("_span")
    )
    interval_end = F.col("_span")[end]
    containing_interval = F.when(
        interval_end.isNull() | (F.col(ts) < interval_end), F.col("_span")
    )
    joined = asof_join(points, candidates, by, ts, {"_span": "_span"}).withColumn(
        "_span", containing_interval
    )
    if how == "left":
        return joined.select(*points.columns, "_span.*")
    matched = joined.filter("_span IS NOT NULL").select(*points.columns, "_span.*")
    if how == "inner":
        return matched
    matched = materialize(matched)
    matched_keys = matched.select(*by, start).distinct()
    unmatched = (
        intervals.filter(is_valid)
        .join(matched_keys, [*by, start], "left_anti")
        .unionByName(intervals.filter(~is_valid))
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def resample_latest(
    events: DataFrame,
    by: Sequence[str],
    ts: str,
    columns: Sequence[str],
    step: int,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest non-null values at every multiple of `step` from its first event to its last.

    Events are pre-aggregated to one row per key and step before the shuffle, so the size of a window partition is
    bounded by the length of the series rather than by its event count.
    """
    buckets = (
        events.filter(has_key_and_timestamp(by, ts))
        .groupBy(*by, ceil_to_multiple(F.col(ts), step).alias("_tick"))
        .agg(
            F.max(ts).alias("_last"),
            *(latest_non_null_struct(column, ts, tiebreak) for column in columns),
        )
    )
    window = Window.partitionBy(*by).orderBy("_tick")
    filled = buckets.select(
        *by,
        "_tick",
        F.coalesce(F.lead("_tick").over(window) - step, "_last").alias("_until"),
        *(F.max(column).over(window)["value"].alias(column) for column in columns),
    ).filter("_tick <= _until")
    # Explode long gaps between events in blocks to avoid building one huge array.
    block_width = step * _STEPS_PER_BLOCK
    blocks = filled.selectExpr(
        "*", f"explode(sequence(_tick, _until, {block_width}L)) AS _from"
    )
    grid = F.expr(
        f"explode(sequence(_from, least(_until, _from + {block_width - step}L), {step}L))"
    )
    return blocks.select(*by, grid.alias(ts), *columns)


def tumbling_sum(
    events: DataFrame, ts: str, value: str, duration: str = "1 hour"
) -> DataFrame:
    """Return `window` (start, end), `row_count` and `sum_<value>` per tumbling window. Supports batch and streaming."""
    return events.groupBy(F.window(ts, duration)).agg(
        F.count("*").alias("row_count"), F.sum(value).alias(f"sum_{value}")
    )
