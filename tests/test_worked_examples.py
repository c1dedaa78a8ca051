"""Test jobs on small synthetic datasets against hand-calculated expected results."""

from datetime import date

import pytest

from tests.support import assert_rows, utc, write_tables
from tidewater.cli import discover_jobs


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def may_timestamp(day, time_of_day="00:00:00"):
    return utc(f"2024-05-{day:02d} {time_of_day}")


JUNE = utc("2024-06-02")
FIRST_MARK = utc("1990-01-01")
TABLES = {
    "forums": records(
        "forumid channel_name channel_type",
        (1, "shop", "forum"),
        (2, "shop", "chat"),
        (3, None, None),
    ),
    "forum_topics": records(
        "topic_id forumid topic_title",
        (10, 1, "first"),
        (11, 9, "lost"),
        (12, 2, "nameless"),
    ),
    "forum_posts": records(
        "forumpostormessageid forumid topic_id threat_actor_id handle posted_at loaded_at",
        (1, 1, 10, 7, "old", may_timestamp(1, "10:00"), may_timestamp(1, "11:55")),
        (1, 1, 10, 7, "new", may_timestamp(1, "10:00"), JUNE),
        (2, 1, 10, 8, "tied", may_timestamp(1, "10:00"), may_timestamp(1, "12:00")),
        (2, 1, 10, 8, "tied", may_timestamp(1, "10:00"), may_timestamp(1, "12:00")),
        (3, 1, 10, 7, "alias", may_timestamp(2, "23:59:59"), may_timestamp(3)),
        (4, 1, 10, 9, "undated", None, may_timestamp(3)),
        (5, 2, 12, None, None, may_timestamp(3), may_timestamp(3)),
        (6, 2, None, 8, "tied", may_timestamp(1, "10:59"), JUNE),
        (7, 9, 99, 9, "stray", may_timestamp(4), may_timestamp(4)),
    ),
    "actor_contacts": [],
    "batch_calls": records(
        "call_id batch_name task_name call_flag called_at",
        (1, "forum_export", None, "POST", may_timestamp(1)),
        (2, "forum_export", None, "PRE", may_timestamp(1, "12:00:00.5")),
        (3, "forum_export", "load", "FAILED", may_timestamp(1, "12:10")),
        (4, "forum_export", None, "PRE", may_timestamp(1, "12:20")),
        (5, "forum_export", "load", "COMPLETED", may_timestamp(1, "12:30")),
        (6, "forum_export", None, "POST", may_timestamp(1, "12:30")),
        (7, "forum_export", "late", "COMPLETED", may_timestamp(1, "12:30")),
        (8, "forum_export", None, "PRE", may_timestamp(4)),
        (9, "other", "load", "COMPLETED", may_timestamp(1)),
    ),
    "broker_messages": records(
        "msg_partition msg_offset msg_time",
        *[
            (0, 9, may_timestamp(3)),
            (0, 5, may_timestamp(2)),
            (0, 4, may_timestamp(1)),
            (1, 7, may_timestamp(4)),
            (1, 9, may_timestamp(2)),
            (2, 100, may_timestamp(1)),
        ],
    ),
    "breach_counts": records(
        "row_id sector breach_month_end_date count_victims",
        *[
            (1, "bank", "2022-01-31", 10),
            (2, "bank", "2023-01-31", 15),
            (3, "Zoo", "2023-01-31", 0),
        ],
        *[
            (4, "bank", "2023-02-30", 99),
            (5, "bank", "2024-01-31", None),
            (6, "Zoo", "2024-01-31", None),
        ],
        *[
            (7, "bank", "2024-02-29", None),
            (8, "Art", "2024-01-31", None),
            (9, None, "junk", None),
        ],
    ),
    "farm_survey": records(
        "id region cons_general cons_farm",
        *[(1, "east", 4, 6), (2, "east", 3, 4), (3, "east", 1, 3)],
        *[(4, "East", 5, 1), (5, None, 6, 4), (6, "west", 2, None)],
    ),
}
SHOP, FIRST = (1, "shop", "forum"), (10, "first")
EXPECTED = {
    "topic_documents": [
        (
            10,
            "first",
            1,
            "shop",
            4,
            3,
            may_timestamp(1, "10:00"),
            may_timestamp(2, "23:59:59"),
        ),
        (11, "lost", 9, None, 0, 0, None, None),
        (12, "nameless", 2, "shop", 1, 0, may_timestamp(3), may_timestamp(3)),
    ],
    "channel_documents": [
        (*SHOP, 1, 4, 3, may_timestamp(2, "23:59:59")),
        (2, "shop", "chat", 1, 2, 1, may_timestamp(3)),
        (3, None, None, 0, 0, 0, None),
    ],
    "actor_activity": [
        ("shop", date(2024, 5, 1), 10, "new", 7, 1),
        ("shop", date(2024, 5, 1), 10, "tied", 8, 2),
        ("shop", date(2024, 5, 2), 23, "alias", 7, 1),
        ("shop", date(2024, 5, 3), 0, None, None, 1),
        (None, date(2024, 5, 4), 0, "stray", 9, 1),
    ],
    "topic_activity": [
        (*SHOP, *FIRST, "new", 7, True, 1, may_timestamp(1, "10:00")),
        (*SHOP, *FIRST, "alias", 7, True, 1, may_timestamp(2, "23:59:59")),
        (*SHOP, *FIRST, "tied", 8, False, 1, may_timestamp(1, "10:00")),
        (2, "shop", "chat", 12, "nameless", None, None, False, 1, may_timestamp(3)),
        (9, None, None, 99, None, "stray", 9, True, 1, may_timestamp(4)),
    ],
    "activity_view_refresh": [
        ("shop", date(2024, 5, 1), 10, "old", 7, 1, 0, "removed"),
        ("shop", date(2024, 5, 1), 10, "new", 7, 0, 1, "added"),
        ("shop", date(2024, 5, 1), 10, "tied", 8, 1, 2, "changed"),
    ],
    "batch_high_water_marks": [
        (
            "forum_export",
            may_timestamp(1, "12:00:00.5"),
            1_714_564_800_000,
            "2024-05-01T12:00:00Z",
            may_timestamp(1, "11:50:00.5"),
        ),
        (
            "other",
            FIRST_MARK,
            631_152_000_000,
            "1990-01-01T00:00:00Z",
            utc("1989-12-31 23:50"),
        ),
    ],
    "batch_run_history": [
        (
            "forum_export",
            1,
            may_timestamp(1, "12:00:00.5"),
            may_timestamp(1, "12:30"),
            1,
            1,
            1,
        ),
        ("forum_export", 2, may_timestamp(4), None, 0, 0, 0),
    ],
    "extract_window_volumes": [
        (1, utc("1989-12-31 23:50"), may_timestamp(1, "12:00:00.5"), 3, 0),
        (2, may_timestamp(1, "11:50:00.5"), may_timestamp(4), 6, 3),
    ],
    "message_offset_gaps": [
        (0, 6, 8, 3, may_timestamp(2), may_timestamp(3)),
        (1, 8, 8, 1, may_timestamp(4), may_timestamp(2)),
    ],
    "forecast_totals": [("2024-01", 3, 1, 11), ("2024-02", 1, 1, 0), ("all", 4, 2, 11)],
    "accuracy_by_region": [
        ("east", 3, 2, 2 / 3),
        ("East", 1, 0, 0.0),
        (None, 1, 1, 1.0),
    ],
    "breach_feature_vectors": [
        (1, 1, 2022, 1, [1.0, 2022.0, 1.0], 10),
        (2, 1, 2023, 1, [1.0, 2023.0, 1.0], 15),
        (3, 1, 2023, 0, [1.0, 2023.0, 0.0], 0),
        (4, None, None, 1, None, 99),
        (5, 1, 2024, 1, [1.0, 2024.0, 1.0], None),
        (6, 1, 2024, 0, [1.0, 2024.0, 0.0], None),
        (7, 2, 2024, 1, [2.0, 2024.0, 1.0], None),
        (8, 1, 2024, 2, [1.0, 2024.0, 2.0], None),
        (9, None, None, 2, None, None),
    ],
    "stored_outputs_replace": [
        *((1, name, 0, 0, None) for name in ("view", "export", "staging")),
        *[
            (2, "view", 6, 6, may_timestamp(4)),
            (2, "export", 6, 6, may_timestamp(4)),
            (2, "staging", 7, 7, may_timestamp(4)),
        ],
        *[
            (3, "view", 7, 7, JUNE),
            (3, "export", 7, 7, JUNE),
            (3, "staging", 2, 2, JUNE),
        ],
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, name):
    assert_rows(discover_jobs()[name](spark, folder), EXPECTED[name])
