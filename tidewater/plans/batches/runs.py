"""Reconstruct batch runs from scheduler calls.

A call without a task name is a control call. PRE starts a run, or retries it if one is open; POST completes the open
run; anything else is rejected. This state machine does not need sequential evaluation: a run is open if and only if
the latest PRE or POST before a call is a PRE. All calls can therefore be classified in parallel, even within
one batch.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import epoch_millis, format_timestamp, shift_time
from tidewater.operators.columns import union_by_name
from tidewater.operators.cuts import MAX_RANGES, RANGE_ID, RangeBoundaries
from tidewater.operators.numbering import add_exclusive_cumsum
from tidewater.operators.ranges import GroupRanges, RunningAggregate
from tidewater.storage.scratch import materialize

# The high-water mark of a batch that has never completed a run.
FIRST_MARK = datetime(1990, 1, 1, tzinfo=UTC)

# Extracts look back this far before the high-water mark to capture late-committed rows.
OVERLAP_SECONDS = 600

_SWITCH = "IF(task_name IS NULL AND call_flag IN ('PRE', 'POST'), struct(called_at, call_id, call_flag), NULL)"
_EFFECT = """
    CASE WHEN task_name IS NOT NULL THEN 'task'
         WHEN call_flag = 'PRE' THEN IF(was_open, 'retry', 'start')
         WHEN call_flag = 'POST' AND was_open THEN 'complete'
         ELSE 'rejected' END AS effect"""


def classify_calls(calls: DataFrame) -> DataFrame:
    """Classify each call by its effect, ordering calls within a batch by `called_at`, then `call_id`.

    `effect` is 'start', 'retry', 'complete', 'rejected' or 'task'. `was_open` indicates whether a run was open,
    `earlier_starts` counts the batch's run starts before the call, and `previous_start` is the time of the latest one.
    """
    ranges = GroupRanges(calls, ["batch_name"], ["called_at", "call_id"])
    with_last_control = ranges.before(
        ranges.assign(calls), {"_switch": RunningAggregate("max", _SWITCH)}
    )
    classified = with_last_control.selectExpr(
        "* EXCEPT (_switch)", "_switch.call_flag <=> 'PRE' AS was_open", _EFFECT
    )
    start_aggregates = {
        "earlier_starts": RunningAggregate("sum", "int(effect = 'start')"),
        "previous_start": RunningAggregate(
            "max", "IF(effect = 'start', called_at, NULL)"
        ),
    }
    return ranges.before(classified, start_aggregates).drop(RANGE_ID)


def build_run_history(calls: DataFrame) -> DataFrame:
    """Return one row per run, numbered from 1 per batch, with retries, task outcomes and the previous run's start."""
    return (
        classify_calls(calls)
        .filter("was_open OR effect = 'start'")
        .groupBy(
            "batch_name",
            F.expr("int(earlier_starts + int(effect = 'start')) AS batch_run_id"),
        )
        .agg(
            F.expr("min(called_at) AS started_at"),
            F.expr("max(called_at) FILTER (WHERE effect = 'complete') AS ended_at"),
            F.expr("count_if(effect = 'retry') AS retries"),
            F.expr(
                "count_if(effect = 'task' AND call_flag = 'COMPLETED') AS tasks_completed"
            ),
            F.expr(
                "count_if(effect = 'task' AND call_flag = 'FAILED') AS tasks_failed"
            ),
            F.expr(
                "max(previous_start) FILTER (WHERE effect = 'start') AS previous_start"
            ),
        )
    )


def get_high_water_marks(calls: DataFrame) -> DataFrame:
    """Return each batch's high-water mark (the start of its last completed run) in the formats used for export."""
    completed = build_run_history(calls.filter("task_name IS NULL")).filter(
        "ended_at IS NOT NULL"
    )
    starts = union_by_name(
        [completed.select("batch_name", "started_at"), calls.select("batch_name")]
    )
    watermarks = starts.groupBy("batch_name").agg(
        F.coalesce(F.max("started_at"), F.lit(FIRST_MARK)).alias("mark")
    )
    watermark = F.col("mark")
    return watermarks.withColumns(
        {
            "mark_epoch_ms": epoch_millis(watermark),
            "export_name": format_timestamp(watermark),
            "extract_from": shift_time(watermark, -OVERLAP_SECONDS),
        }
    )


def _count_loads_by_interval(boundaries: DataFrame, loads: DataFrame) -> DataFrame:
    """Count rows per `instant` or, with few enough boundaries, per interval between them for a much smaller result."""
    if boundaries.count() > MAX_RANGES:
        return loads.groupBy("instant").agg(F.count("*").alias("loaded"))
    ranges = RangeBoundaries(
        loads.sparkSession, boundaries.select("instant").toArrow(), loads.schema
    )
    loads_by_range = ranges.add_range(loads).groupBy(RANGE_ID)
    return loads_by_range.agg(
        F.min("instant").alias("instant"), F.count("*").alias("loaded")
    ).drop(RANGE_ID)


def compute_extract_volumes(
    calls: DataFrame, batch_name: str, rows: DataFrame, loaded_at: str
) -> DataFrame:
    """For each run of a batch, count the `rows` in its extract window and how many of those fall in the overlap.

    Windows overlap, so a range join could fan out the rows. Instead, a single cumulative sum gives the number of rows
    loaded before each run's three boundary timestamps, and the volumes are the differences between those counts.
    """
    control_calls = calls.filter(
        (F.col("batch_name") == batch_name) & F.col("task_name").isNull()
    )
    watermark = F.coalesce("previous_start", F.lit(FIRST_MARK))
    bounds = F.array(shift_time(watermark, -OVERLAP_SECONDS), watermark, "started_at")
    runs = build_run_history(control_calls)
    boundaries = materialize(
        runs.select("batch_run_id", F.posexplode(bounds).alias("bound", "instant"))
    )
    load_counts = _count_loads_by_interval(
        boundaries, rows.select(F.col(loaded_at).alias("instant")).dropna()
    )
    # Boundary rows have a null `loaded` and nulls sort first, so their counts exclude rows with the same timestamp.
    timeline = materialize(union_by_name([boundaries, load_counts]))
    cumulative = add_exclusive_cumsum(
        timeline, ["instant", "loaded", "batch_run_id", "bound"], "loaded", "earlier"
    )
    return (
        cumulative.filter("batch_run_id IS NOT NULL")
        .groupBy("batch_run_id")
        .agg(F.expr("sort_array(collect_list(struct(bound, instant, earlier))) AS at"))
        .selectExpr(
            "batch_run_id",
            "at[0].instant AS extract_from",
            "at[2].instant AS extract_to",
            "greatest(at[2].earlier - at[0].earlier, 0) AS row_count",
            "greatest(least(at[1].earlier, at[2].earlier) - at[0].earlier, 0) AS overlap_count",
        )
    )
