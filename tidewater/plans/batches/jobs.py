"""Jobs that process `batch_calls`, the batch lifecycle calls reported by a scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.periods import split_by_month
from tidewater.plans.batches import runs
from tidewater.plans.batches.control import ControlTable
from tidewater.plans.batches.log import RunLog
from tidewater.sources.tables import read_table
from tidewater.storage.scratch import new_scratch_path


def _replay_calls(spark: SparkSession, data_dir: str, root: str | None) -> ControlTable:
    control_table = ControlTable(
        spark, f"{root or new_scratch_path(spark, 'batches')}/control"
    )
    control_table.apply(read_table(spark, data_dir, "batch_calls"))
    return control_table


def batch_control_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the calls to the control table: seed new batches, advance high-water marks and count rejected calls.

    An existing table under `root` is updated incrementally with unprocessed calls.
    """
    return _replay_calls(spark, data_dir, root).read()


def batch_rejected_calls(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the calls rejected by the control table, with reasons, to help identify faulty schedules."""
    return _replay_calls(spark, data_dir, root).rejected_calls()


def batch_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark for each batch's next extract."""
    return runs.get_high_water_marks(read_table(spark, data_dir, "batch_calls"))


def batch_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the run history of every batch, including retries and task outcomes."""
    return runs.build_run_history(read_table(spark, data_dir, "batch_calls")).drop(
        "previous_start"
    )


def task_log_append(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the calls to the run log month by month.

    The latest month is still incomplete, so it is appended again at the end; the log deduplicates calls.
    """
    log = RunLog(spark, f"{root or new_scratch_path(spark, 'batches')}/run_log")
    monthly_calls = list(
        split_by_month(read_table(spark, data_dir, "batch_calls"), "called_at").values()
    )
    for calls in monthly_calls + monthly_calls[-1:]:
        log.append(calls)
    return log.read()


def extract_window_volumes(
    spark: SparkSession, data_dir: str, batch_name: str = "forum_export"
) -> DataFrame:
    """Count the posts extracted by each run of a batch, and those reread because extract windows overlap."""
    calls = read_table(spark, data_dir, "batch_calls")
    posts = read_table(spark, data_dir, "forum_posts")
    return runs.compute_extract_volumes(calls, batch_name, posts, "loaded_at")
