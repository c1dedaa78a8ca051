"""The control table: one row per batch, with its run number, status and high-water mark."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.columns import union_by_name
from tidewater.plans.batches.runs import FIRST_MARK, classify_calls
from tidewater.sources.literal import create_dataframe
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import KeyedTable

IN_PROGRESS = "IN PROGRESS"
COMPLETED = "COMPLETED"

_SCHEMA = """
    batch_name string, batch_run_id int, last_extract_date timestamp, batch_status string,
    batch_start_date timestamp, batch_end_date timestamp, rejected_calls bigint"""
# Per-batch checkpoint for `apply`: the last applied call and the number of calls applied.
_APPLIED_SCHEMA = (
    "last_call struct<called_at: timestamp, call_id: bigint>, applied_calls bigint"
)
_CALL_ORDER = "struct(called_at, call_id)"
_REJECTED_SCHEMA = "call_id bigint, batch_name string, call_flag string, called_at timestamp, reason string"


class ControlRow(NamedTuple):
    """A batch's control table row. The defaults represent a batch that has never run."""

    batch_name: str
    batch_run_id: int = 0
    last_extract_date: datetime = FIRST_MARK
    batch_status: str | None = None
    batch_start_date: datetime | None = None
    batch_end_date: datetime | None = None
    rejected_calls: int = 0


def compute_control_updates(
    control_rows: DataFrame, classified_calls: DataFrame
) -> DataFrame:
    """Return the updated row for each batch in `classified_calls`, starting from its existing row or the defaults."""
    effects = classified_calls.groupBy("batch_name").agg(
        F.expr("count_if(effect = 'start') AS starts"),
        F.expr("count_if(effect = 'rejected') AS rejections"),
        F.expr("max(called_at) FILTER (WHERE effect = 'start') AS last_start"),
        F.expr(
            "max(previous_start) FILTER (WHERE effect = 'start') AS start_before_last"
        ),
        F.expr(
            "max(struct(called_at, call_id, effect)) FILTER (WHERE effect IN ('start', 'complete')) AS final"
        ),
        F.expr(f"max({_CALL_ORDER}) AS newest"),
        F.expr("count(*) AS calls"),
    )
    effects_with_state = effects.join(control_rows, "batch_name", "left").withColumn(
        "mark", F.coalesce("last_extract_date", F.lit(FIRST_MARK))
    )
    return effects_with_state.selectExpr(
        "batch_name",
        "int(coalesce(batch_run_id, 0) + starts) AS batch_run_id",
        "IF(starts = 0, mark, coalesce(start_before_last, batch_start_date, mark)) AS last_extract_date",
        f"""CASE final.effect WHEN 'start' THEN '{IN_PROGRESS}' WHEN 'complete' THEN '{COMPLETED}'
            ELSE batch_status END AS batch_status""",
        "coalesce(last_start, batch_start_date) AS batch_start_date",
        """CASE final.effect WHEN 'start' THEN NULL WHEN 'complete' THEN final.called_at
           ELSE batch_end_date END AS batch_end_date""",
        "coalesce(rejected_calls, 0) + rejections AS rejected_calls",
        "newest AS last_call",
        "coalesce(applied_calls, 0) + calls AS applied_calls",
    )


class ControlTable:
    """The persisted control table. Jobs record their runs with `open` and `close`; `apply` processes calls in bulk."""

    def __init__(self, spark: SparkSession, root: str):
        self._rows = KeyedTable(
            spark, f"{root}/batches", ["batch_name"], f"{_SCHEMA}, {_APPLIED_SCHEMA}"
        )
        self._rejected = KeyedTable(
            spark, f"{root}/rejected_calls", ["call_id"], _REJECTED_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the current row for every batch."""
        return self._rows.read().select(*ControlRow._fields)

    def rejected_calls(self) -> DataFrame:
        """Return every call rejected by `apply`, with its rejection reason."""
        return self._rejected.read()

    def apply(self, calls: DataFrame) -> None:
        """Incrementally update the table with the calls that follow each batch's last applied call.

        `calls` may be the next increment or the full history. If the history has a late-arriving call that sorts among
        those already applied, its batch is replayed from the start, so the table always matches a full rebuild.
        """
        calls = calls.filter("task_name IS NULL")
        control_rows = self._rows.read()
        replayed_calls = None
        if not self._rows.is_new():
            calls_up_to_checkpoint = calls.join(control_rows, "batch_name").filter(
                f"{_CALL_ORDER} <= last_call"
            )
            stale_batches = (
                calls_up_to_checkpoint.groupBy("batch_name", "applied_calls")
                .count()
                .filter("count > applied_calls")
            )
            stale_batches = materialize(stale_batches.select("batch_name"))
            replayed_calls = calls.join(stale_batches, "batch_name")
            control_rows = control_rows.join(stale_batches, "batch_name", "left_anti")
            calls_with_checkpoint = calls.join(
                control_rows.select("batch_name", "last_call"), "batch_name", "left"
            )
            calls = materialize(
                calls_with_checkpoint.filter(
                    f"last_call IS NULL OR {_CALL_ORDER} > last_call"
                ).drop("last_call")
            )

        # Represent each open run as a synthetic PRE call with a null timestamp, which sorts before all real calls.
        open_run_calls = control_rows.filter(
            f"batch_status = '{IN_PROGRESS}'"
        ).selectExpr("batch_name", "'PRE' AS call_flag")
        classified_calls = materialize(
            classify_calls(union_by_name([calls, open_run_calls])).filter(
                "call_id IS NOT NULL"
            )
        )
        reason_expr = "IF(call_flag = 'POST', 'no open run', 'unknown flag') AS reason"
        rejected = classified_calls.filter("effect = 'rejected'")
        rejected = rejected.selectExpr(
            "call_id", "batch_name", "call_flag", "called_at", reason_expr
        )
        self._rejected.upsert(rejected, clear=replayed_calls)
        self._rows.upsert(compute_control_updates(control_rows, classified_calls))

    def row(self, batch_name: str) -> ControlRow:
        """Return the batch's current row, or a default row if it has none."""
        matches = (
            self.read().filter(F.col("batch_name") == batch_name).toArrow().to_pylist()
        )
        return ControlRow(**matches[0]) if matches else ControlRow(batch_name)

    def open(self, batch_name: str, now: datetime) -> ControlRow:
        """Start the next run with the previous run's start as its high-water mark, or resume an open run unchanged."""
        row = self.row(batch_name)
        if row.batch_status == IN_PROGRESS:
            return row
        run_id = row.batch_run_id + 1
        high_water_mark = row.batch_start_date or row.last_extract_date
        return self._store(
            ControlRow(
                batch_name,
                run_id,
                high_water_mark,
                IN_PROGRESS,
                now,
                None,
                row.rejected_calls,
            )
        )

    def close(self, batch_name: str, now: datetime) -> ControlRow:
        """Mark the batch's open run as completed."""
        row = self.row(batch_name)
        if row.batch_status != IN_PROGRESS:
            raise ValueError(f"batch {batch_name!r} has no open run to complete")
        return self._store(row._replace(batch_status=COMPLETED, batch_end_date=now))

    def _store(self, row: ControlRow) -> ControlRow:
        existing_row = self._rows.read().filter(F.col("batch_name") == row.batch_name)
        checkpoint = existing_row.select("batch_name", "last_call", "applied_calls")
        self._rows.upsert(
            create_dataframe(self._rows.spark, [row], _SCHEMA).join(
                checkpoint, "batch_name", "left"
            )
        )
        return row
