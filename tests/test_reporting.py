"""Tests for the reporting service's refresh history."""

import json
from datetime import date

import pytest

from tests.support import assert_rows, read_csv_records, create_table_df, utc
from tidewater.plans.reporting import refreshes


@pytest.fixture
def history(spark):
    rows = [
        (1, 1, 'a,"b"\\é', "Failed", "2024-06-09 00:00:00"),
        (1, 1, 'a,"b"\\é', "Failed", "2024-06-09 00:00:00"),
        (2, 1, "a,b\\é", None, "2024-06-09 23:59:59"),
        (3, 1, "a,b\\é", "Failed", "2024-06-08 23:59:59.999999"),
        (4, 1, '""', "failed", "2024-06-10 01:00:00"),
        (5, 2, None, "Unknown", "2024-06-10 01:00:00"),
    ]
    columns = ("refresh_id", "group_id", "report_name", "refresh_status")
    records = [
        {
            **dict(zip(columns, row)),
            "dataset_id": 9,
            "start_time": utc(row[-1]),
            "end_time": "x",
        }
        for row in rows
    ]
    return create_table_df(spark, "dataset_refreshes", records)


def test_report_filters_by_days_and_report_names(history, root):
    named_report_row = (1, "a,b\\é", date(2024, 6, 9), 2, 1)
    assert_rows(
        refreshes.export_report(history, 2, None, root),
        [named_report_row, (1, "", date(2024, 6, 10), 1, 0)],
    )
    assert_rows(
        refreshes.export_report(history, 2, ['a,"b"\\é', "unknown"], root),
        [named_report_row],
    )
    assert read_csv_records(root)[0] == [
        "group_id",
        "report",
        "refresh_date",
        "refreshes",
        "failures",
    ]
    assert refreshes.build_daily_report(history, 2, []).isEmpty()
    with pytest.raises(ValueError, match="at least one day"):
        refreshes.build_daily_report(history, 0)


def test_latest_status_breaks_start_time_ties_by_refresh_id(history):
    assert_rows(
        refreshes.get_latest_status(history),
        [(9, 5, utc("2024-06-10 01:00:00"), "running", None)],
    )


def test_request_body_has_only_day_parameter_for_workspace_without_reports(history):
    bodies = {
        row.group_id: json.loads(row.request_body)
        for row in refreshes.build_request_bodies(history, days=3).collect()
    }
    params_by_group = {
        group_id: body["paginatedReportConfiguration"]["parameterValues"]
        for group_id, body in bodies.items()
    }
    assert params_by_group[2] == [{"name": "day", "value": "3"}]
    assert [parameter["value"] for parameter in params_by_group[1]] == [
        "3",
        "",
        "a,b\\é",
    ]
