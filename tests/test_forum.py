"""Tests for the forum crawl pipeline. All posts, handles and contact details are synthetic."""

import json
import os
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    dirtiest_data,
    run_sql,
    stopping_at,
    create_table_df,
    utc,
)
from tidewater.operators import documents
from tidewater.plans.batches.control import ControlTable
from tidewater.plans.forum import jobs, loads, lookups, sql
from tidewater.plans.forum.accounts import AccountTable
from tidewater.plans.forum.export import (
    INDEX_KEYS,
    CrawlTables,
    get_document_index,
    export_indexes,
)
from tidewater.plans.forum.handle_activity import HandleActivity
from tidewater.sources.files import scan_json
from tidewater.sources.literal import create_dataframe
from tidewater.sources.tables import SCHEMAS
from tidewater.storage.tables import KeyedTable
from tidewater.streaming.sinks import finish
from tidewater.streaming.staged_files import StagingArea


@pytest.fixture
def posts(spark):
    def create_posts_df(*versions):
        """Build a posts DataFrame from (message ID, load time, handle, content) tuples."""
        defaults = {
            "forumid": 1,
            "topic_id": 5,
            "threat_actor_id": 7,
            "posted_at": utc("2024-01-01"),
        }
        columns = (
            "forumpostormessageid",
            "loaded_at",
            "handle",
            "forumpostormessagecontent",
        )
        records = [
            {**defaults, **dict(zip(columns, version)), "loaded_at": utc(version[1])}
            for version in versions
        ]
        return create_table_df(spark, "forum_posts", records)

    return create_posts_df


def test_interrupted_export_resumes_with_same_run_id_and_watermark(spark, root, posts):
    crawl = CrawlTables(
        create_table_df(spark, "forums", [{"forumid": 1, "channel_name": "den"}]),
        create_table_df(
            spark,
            "forum_topics",
            [{"topic_id": 5, "forumid": 1, "topic_title": 'a "title"\n'}],
        ),
        posts(
            (1, "2024-02-01", "ann", "first"),
            (1, "2024-02-02", "ann", ""),
            (2, "2024-02-01", None, None),
        ),
        create_table_df(
            spark,
            "actor_contacts",
            [{"sighting_id": 1, "threat_actor_id": 7, "handle": "ann"}],
        ),
    )
    with stopping_at(
        StagingArea, "archive", lambda area, batch: "/message/" in area.path
    ):
        export_indexes(crawl, "nightly", root, clock=lambda: utc("2024-03-01"))
    assert (
        ControlTable(spark, f"{root}/control").row("nightly").batch_status
        == "IN PROGRESS"
    )

    report_df = export_indexes(crawl, "nightly", root, clock=lambda: utc("2024-03-02"))
    counts = {
        "topic": 1,
        "channel": 1,
        "message": 2,
        "actor_activity": 2,
        "underground_activity": 2,
        "contact_info": 1,
    }
    assert_rows(
        report_df,
        [(1, name, utc("1990-01-01"), count, count) for name, count in counts.items()],
    )
    row = ControlTable(spark, f"{root}/control").row("nightly")
    assert (row.batch_status, row.batch_start_date) == ("COMPLETED", utc("2024-03-01"))
    assert_rows(
        get_document_index(spark, root, "message")
        .read()
        .select("id", "forumpostormessagecontent"),
        [(1, ""), (2, None)],
    )
    assert_rows(
        get_document_index(spark, root, "contact_info").read(),
        [(7, ["ann"], [], 1, None)],
    )
    for name in INDEX_KEYS:
        assert os.listdir(f"{root}/{name}/in_progress") == []
        assert list(
            Path(root, name, "completed", "processed19900101T000000Z").glob("*.json")
        )


@pytest.mark.parametrize(
    "request_text", ["1 or 1=1", "", " 1", "1\n", "1.0", "١", str(2**63), None, True]
)
def test_parse_id_rejects_invalid_integers(request_text):
    with pytest.raises(ValueError, match="not an id"):
        lookups.parse_id(request_text)


def test_lookup_serializes_to_json_and_enforces_row_limit(spark, posts):
    posts(
        (2, "2024-02-01", None, "b"), (1, "2024-02-01", 'a"', "a")
    ).createOrReplaceTempView("crawled")
    result_df = lookups.get_forum_posts(spark, "crawled", "1")
    response = json.loads(lookups.posts_to_json(result_df))
    assert list(response) == result_df.columns
    assert (response["forumpostormessageid"], response["handle"]) == (
        {"0": 1, "1": 2},
        {"0": 'a"', "1": None},
    )
    empty_df = lookups.get_forum_posts(spark, "crawled", "2")
    assert json.loads(lookups.posts_to_json(empty_df)) == dict.fromkeys(
        result_df.columns, {}
    )
    with pytest.raises(ValueError, match="at most 1 rows"):
        lookups.posts_to_json(result_df, max_rows=1)


def test_result_to_json_concatenates_chunks_in_order(spark, monkeypatch):
    monkeypatch.setattr(documents, "_ROWS_PER_PIECE", 7)
    df = spark.range(500).selectExpr("1 AS key", "-id AS `100%`")
    (row,) = documents.result_to_json(df, ["key"], ["100%"], ["100%"]).collect()
    assert row.answer == json.dumps(
        {"100%": dict(enumerate(range(-499, 1)))}, separators=(",", ":")
    )


def test_message_lookup_returns_latest_version(posts):
    posts_df = posts((1, "2024-02-01", "ann", "first"), (1, "2024-02-02", "ann", None))
    assert_rows(lookups.lookup_message_texts(posts_df, "1"), [(1, True, "")])
    assert_rows(lookups.lookup_message_texts(posts_df, 2), [(2, False, None)])


def test_reapplying_load_with_new_rows_increments_load_count_once(spark, root, posts):
    index = loads.message_index(spark, root)
    loads.upsert_messages(
        index,
        posts((1, "2024-01-05", "ann", "text"), (2, "2024-01-05", "bo", "kept")),
        "january",
    )
    february = [(1, "2024-02-04", "edited", "text"), (1, "2024-02-05", None, None)]
    for versions, is_complete in (
        (february[:1], False),
        (february, False),
        (february, True),
        (february, True),
    ):
        loads.upsert_messages(index, posts(*versions), "february", is_complete)
    assert_rows(
        index.read().select("id", "handle", "load_count"), [(1, None, 2), (2, "bo", 1)]
    )


@pytest.mark.parametrize(
    ("mark", "ids"),
    [
        ("2024-06-01 00:00:00", [2, 3]),
        ("2024-06-01 00:00:00.000001", [3]),
        (None, [0, 1, 2, 3]),
    ],
)
def test_unload_starts_ten_minutes_before_watermark(spark, root, posts, mark, ids):
    load_times = [
        "1980-01-01",
        "2024-05-31 23:49:59.999999",
        "2024-05-31 23:50:00",
        "2030-01-01",
    ]
    posts_df = posts(
        *(
            (message_id, loaded_at, "ann", "")
            for message_id, loaded_at in enumerate(load_times)
        )
    )
    exported_df = scan_json(
        spark, loads.unload_posts(posts_df, root, mark), posts_df.schema
    )
    assert_rows(exported_df.select("forumpostormessageid"), zip(ids))


def test_edits_reassign_messages_between_handles_exactly_once(spark, root, posts):
    def append_and_run_stream(*versions):
        posts(*versions).write.mode("append").parquet(f"{root}/in")
        finish(
            HandleActivity(spark, root).follow(
                spark.readStream.schema(SCHEMAS["forum_posts"]).parquet(f"{root}/in")
            )
        )

    append_and_run_stream(
        (1, "2024-02-02", "ann", ""),
        (2, "2024-02-02", None, ""),
        (3, "2024-02-02", "bo", ""),
    )
    with stopping_at(KeyedTable, "upsert", lambda table, *_: table.keys == ["id"]):
        append_and_run_stream(
            (1, "2024-02-03", None, ""), (3, "2024-02-01", "older", "")
        )
    append_and_run_stream((1, "2024-02-03", None, ""), (4, "2024-02-01", "Bo", ""))
    assert_rows(
        HandleActivity(spark, root).read(), [(1, None, 2), (1, "bo", 1), (1, "Bo", 1)]
    )


def test_account_registration_assigns_consecutive_ids_and_is_idempotent(spark, root):
    def register(*requests):
        outcomes_df = AccountTable(spark, root).register(
            create_dataframe(spark, requests, "request_id bigint, username string")
        )
        return outcomes_df.drop("username")

    first_load_df = register(
        (9, "ann"), (5, "🔑" * 50), (7, "ann"), (6, "x" * 51), (4, None)
    )
    assert_rows(
        first_load_df,
        [
            (5, "created", 1),
            (7, "created", 2),
            (9, "duplicate", None),
            (6, "invalid", None),
            (4, "invalid", None),
        ],
    )
    for _ in range(2):
        assert_rows(
            register((1, "ann"), (2, "Ann"), (3, "")),
            [(1, "duplicate", None), (2, "created", 3), (3, "created", 4)],
        )
    assert AccountTable(spark, root).read().count() == 4


def test_approx_distinct_actor_counts_are_within_five_percent(spark):
    exact_counts = run_sql(sql.EXACT_CHANNEL_ACTORS, dirtiest_data()).to_pylist()
    rows = jobs.channel_distinct_actors_approx(spark, dirtiest_data()).collect()
    estimates = {(row.forumid, row.period): row.actors for row in rows}
    assert len(rows) == len(exact_counts)
    for expected in exact_counts:
        assert estimates[expected["forumid"], expected["period"]] == pytest.approx(
            expected["actors"], rel=0.05, abs=2
        )
