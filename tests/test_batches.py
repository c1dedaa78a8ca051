"""Tests for the batch control table, run history and run log."""

import random
from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    stopping_at,
    create_table_df,
    utc,
    write_tables,
)
from tidewater.plans.batches import jobs, runs, sql
from tidewater.plans.batches.control import ControlRow, ControlTable
from tidewater.plans.batches.log import RunLog
from tidewater.storage.tables import KeyedTable

START = utc("2024-01-01 00:00:00.5")


def random_calls(count=600):
    """Generate calls in processing order, skewed toward one batch and with many tied timestamps."""
    rng = random.Random(7)
    calls = [
        {
            "call_id": call_id,
            "batch_name": rng.choice(
                ["forum_export"] * 6 + ["Forum_Export", "other", f"rare {call_id % 40}"]
            ),
            "task_name": rng.choice([None, None, None, "load"]),
            "call_flag": rng.choice(
                ["PRE", "PRE", "POST", "POST", "pre", None, "COMPLETED", "FAILED"]
            ),
            "called_at": START + timedelta(minutes=rng.randrange(300)),
        }
        for call_id in range(count)
    ]
    return sorted(calls, key=lambda call: (call["called_at"], call["call_id"]))


def step(row, flag, now):
    """Apply one call to a control row, as a plain Python reference implementation."""
    if flag == "PRE" and row.batch_status == "IN PROGRESS":
        return row
    if flag == "PRE":
        watermark = (
            row.batch_start_date
            if row.batch_status == "COMPLETED"
            else row.last_extract_date
        )
        return ControlRow(
            row.batch_name,
            row.batch_run_id + 1,
            watermark,
            "IN PROGRESS",
            now,
            None,
            row.rejected_calls,
        )
    if flag == "POST" and row.batch_status == "IN PROGRESS":
        return row._replace(batch_status="COMPLETED", batch_end_date=now)
    return row._replace(rejected_calls=row.rejected_calls + 1)


def apply_calls_sequentially(calls):
    rows = {}
    for call in calls:
        if call["task_name"] is None:
            name = call["batch_name"]
            rows[name] = step(
                rows.get(name, ControlRow(name)), call["call_flag"], call["called_at"]
            )
    return rows.values()


def test_applying_calls_in_chunks_matches_sequential_processing(spark, root):
    calls = random_calls()
    chunks = {"first": calls[:300], "second": calls[300:590], "third": calls[590:]}
    with stopping_at(
        KeyedTable, "upsert", lambda table, *_, **__: table.keys == ["batch_name"]
    ):
        ControlTable(spark, root).apply(
            create_table_df(spark, "batch_calls", chunks["first"])
        )
    for name in [*chunks, "second"]:
        ControlTable(spark, root).apply(
            create_table_df(spark, "batch_calls", chunks[name])
        )
    control = ControlTable(spark, root)
    assert_rows(control.read(), apply_calls_sequentially(calls))
    assert control.rejected_calls().count() == sum(
        row.rejected_calls for row in apply_calls_sequentially(calls)
    )


def test_incremental_replay_matches_full_replay(spark, root):
    calls = random_calls()
    on_time_calls = [
        call
        for call in calls[:400]
        if call["batch_name"] != "other" or call["call_id"] % 3
    ]
    jobs.batch_control_replay(
        spark, write_tables(spark, f"{root}/early", batch_calls=on_time_calls), root
    )
    full_input_dir = write_tables(spark, f"{root}/grown", batch_calls=calls)
    assert_rows(
        jobs.batch_control_replay(spark, full_input_dir, root),
        apply_calls_sequentially(calls),
    )
    expected_rejected = collect_rows(jobs.batch_rejected_calls(spark, full_input_dir))
    assert_rows(
        jobs.batch_rejected_calls(spark, full_input_dir, root), expected_rejected
    )


def test_open_retry_and_close_update_control_row(spark, root):
    control = ControlTable(spark, root)
    expected = ControlRow("nightly")
    with pytest.raises(ValueError, match="no open run"):
        control.close("nightly", START)
    for hour, flag in enumerate(["PRE", "PRE", "POST", "PRE"]):
        now = START + timedelta(hours=hour)
        expected = step(expected, flag, now)
        assert (control.open if flag == "PRE" else control.close)(
            "nightly", now
        ) == expected
    assert_rows(control.read(), [expected])


@pytest.mark.parametrize(
    ("name", "few_questions"),
    [
        ("batch_run_history", 0),
        ("extract_window_volumes", 0),
        ("extract_window_volumes", 1_000),
    ],
)
def test_runs_with_overlapping_extract_windows_match_sql(
    spark, root, monkeypatch, name, few_questions
):
    monkeypatch.setattr(runs, "MAX_RANGES", few_questions)
    old_load_times = [utc("1989-12-31 23:55:00"), utc("1980-01-01")]
    load_times = [
        START + timedelta(minutes=minute) for minute in range(-20, 320)
    ] * 2 + old_load_times
    posts = [
        {"forumpostormessageid": 1, "loaded_at": loaded_at} for loaded_at in load_times
    ]
    input_dir = write_tables(spark, root, batch_calls=random_calls(), forum_posts=posts)
    assert_matches_sql(
        getattr(jobs, name)(spark, input_dir), getattr(sql, name.upper()), input_dir
    )


def test_run_log_deduplicates_calls_and_quarantines_unknown_flags(spark, root):
    calls, log = random_calls(60), RunLog(spark, root)
    for chunk in (calls[:40], [], calls[20:], calls):
        log.append(create_table_df(spark, "batch_calls", chunk))
    valid_task_flags = {
        (None, "PRE"),
        (None, "POST"),
        ("load", "COMPLETED"),
        ("load", "FAILED"),
    }
    accepted_ids = {
        call["call_id"]
        for call in calls
        if (call["task_name"], call["call_flag"]) in valid_task_flags
    }
    assert_rows(log.read().select("call_id"), zip(accepted_ids))
    assert_rows(log.set_aside().select("call_id"), zip(set(range(60)) - accepted_ids))


def test_failed_task_is_logged_and_leaves_batch_open(spark, root):
    log = RunLog(spark, root, clock=lambda: START)
    with pytest.raises(ZeroDivisionError), log.batch("nightly"):
        for divisor in (1, 0):
            with log.task("nightly", f"divide by {divisor}"):
                assert 1 / divisor
    expected = [
        (None, "STARTED", START),
        ("divide by 1", "COMPLETED", START),
        ("divide by 0", "FAILED", START),
    ]
    assert_rows(log.read().select("task_name", "log_status", "ended_at"), expected)
