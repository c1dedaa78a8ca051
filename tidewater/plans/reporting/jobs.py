"""Jobs over `dataset_refreshes`, the refresh history of a reporting service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.reporting import refreshes
from tidewater.sources.tables import read_table
from tidewater.storage.scratch import new_scratch_path

_REFRESHES_TABLE = "dataset_refreshes"


def dataset_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each dataset's latest refresh: running, failed or completed."""
    return refreshes.get_latest_status(read_table(spark, data_dir, _REFRESHES_TABLE))


def refresh_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and normalize refresh end times, which arrive as strings in several formats."""
    return refreshes.parse_end_times(read_table(spark, data_dir, _REFRESHES_TABLE))


def refresh_report_export(
    spark: SparkSession,
    data_dir: str,
    days: int = refreshes.REPORT_DAYS,
    reports: Sequence[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Export refreshes and failures from the last `days` days as CSV, for the given reports (all by default)."""
    path = f"{root or new_scratch_path(spark, 'reporting')}/refresh_report"
    return refreshes.export_report(
        read_table(spark, data_dir, _REFRESHES_TABLE), days, reports, path
    )


def report_request_bodies(
    spark: SparkSession, data_dir: str, days: int = refreshes.REPORT_DAYS
) -> DataFrame:
    """Build each workspace's JSON request body for exporting its reports as CSV."""
    return refreshes.build_request_bodies(
        read_table(spark, data_dir, _REFRESHES_TABLE), days
    )
