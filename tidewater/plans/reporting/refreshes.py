"""Reports over a polled refresh history, which may contain duplicate rows for the same refresh."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import strip_quotes
from tidewater.functions.times import (
    epoch_millis,
    format_timestamp,
    parse_timestamp,
    utc_date,
)
from tidewater.operators.documents import collect_sorted_distinct
from tidewater.operators.keyed import latest_per_key
from tidewater.operators.periods import filter_date_range
from tidewater.sinks.files import write_csv
from tidewater.sources.files import scan_csv

REPORT_DAYS = 10

# The service reports Unknown while a refresh is running. Any status other than Unknown or Failed counts as completed.
_REFRESH_STATE_EXPR = "CASE refresh_status WHEN 'Unknown' THEN 'running' WHEN 'Failed' THEN 'failed' ELSE 'completed' END"


def get_latest_status(refreshes: DataFrame) -> DataFrame:
    """Return each dataset's latest refresh state ('running', 'failed' or 'completed') and its end time if completed."""
    status_df = refreshes.select(
        "dataset_id", "refresh_id", "start_time", "refresh_status", "end_time"
    )
    return latest_per_key(
        status_df, ["dataset_id"], ["start_time", "refresh_id"]
    ).selectExpr(
        "dataset_id",
        "refresh_id",
        "start_time",
        f"{_REFRESH_STATE_EXPR} AS refresh_state",
        "IF(refresh_state = 'completed', end_time, NULL) AS completed_on",
    )


def parse_end_times(refreshes: DataFrame) -> DataFrame:
    """Return each refresh's end time as a timestamp, ISO string and epoch milliseconds, or nulls if unparseable."""
    parsed_df = refreshes.select(
        "refresh_id", parse_timestamp(F.col("end_time")).alias("ended_at")
    ).distinct()
    ended_at = F.col("ended_at")
    return parsed_df.withColumns(
        {"iso_text": format_timestamp(ended_at), "epoch_ms": epoch_millis(ended_at)}
    )


def build_daily_report(
    refreshes: DataFrame, days: int = REPORT_DAYS, reports: Sequence[str] | None = None
) -> DataFrame:
    """Count refreshes and failures per workspace, report and UTC date over the last `days` days of the history.

    Double quotes are stripped from report names in both the data and `reports`. If `reports` is None, all reports
    are included.
    """
    if days < 1:
        raise ValueError(f"a report covers at least one day, not {days}")
    max_date = refreshes.agg(utc_date(F.max("start_time"))).first()[0] or date.today()
    recent_df = filter_date_range(
        refreshes, "start_time", max_date - timedelta(days - 1), max_date + timedelta(1)
    )
    report = strip_quotes(F.col("report_name"))
    report_filter = (
        report.isNotNull()
        if reports is None
        else report.isin([name.replace('"', "") for name in reports])
    )
    filtered_df = recent_df.filter(report_filter).select(
        "refresh_id",
        "group_id",
        report.alias("report"),
        utc_date(F.col("start_time")).alias("refresh_date"),
        F.expr("refresh_status = 'Failed' AS failed"),
    )
    return (
        filtered_df.distinct()
        .groupBy("group_id", "report", "refresh_date")
        .agg(F.count("*").alias("refreshes"), F.count_if("failed").alias("failures"))
    )


def export_report(
    refreshes: DataFrame, days: int, reports: Sequence[str] | None, path: str
) -> DataFrame:
    """Write the daily report as CSV with a header, then read it back and return it."""
    report_df = build_daily_report(refreshes, days, reports)
    write_csv(report_df, path)
    return scan_csv(refreshes.sparkSession, path, report_df.schema).fillna(
        {"report": ""}
    )


def build_request_bodies(refreshes: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Build one JSON request body per workspace to export all of its reports as CSV.

    Report names are deduplicated across the cluster first, so each group collects only the names its request needs.
    """
    report_names_df = refreshes.select(
        "group_id", strip_quotes(F.col("report_name")).alias("report")
    )
    parameters_expr = f"""concat(
        array(named_struct('name', 'day', 'value', '{days:d}')),
        transform(reports, report -> named_struct('name', 'report', 'value', report)))"""
    config_expr = f"named_struct('parameterValues', {parameters_expr})"
    return collect_sorted_distinct(
        report_names_df, ["group_id"], "report", "reports"
    ).selectExpr(
        "group_id",
        "bigint(size(reports)) AS report_count",
        f"to_json(named_struct('format', 'CSV', 'paginatedReportConfiguration', {config_expr})) AS request_body",
    )
