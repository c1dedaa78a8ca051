"""Tests for the jobs' physical plans: column pruning, predicate pushdown and absence of expensive operators."""

import re

import pytest

from tests.support import data_dir, physical_plan, create_table_df, utc
from tidewater.cli import discover_jobs
from tidewater.operators.periods import filter_since_watermark, split_by_month
from tidewater.plans.forum import loads
from tidewater.plans.forum.handle_activity import HandleActivity
from tidewater.session import changed_settings
from tidewater.sources.tables import read_table
from tidewater.storage.tables import KeyedTable


@pytest.fixture
def plan_of(spark):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda job_name: physical_plan(
            discover_jobs()[job_name](spark, data_dir("sf0.001"))
        )


@pytest.mark.parametrize(
    "name", ["market_merge_fill", "trades_asof_price", "message_offset_gaps"]
)
def test_ordered_jobs_use_only_broadcast_hash_joins(plan_of, name):
    assert set(re.findall(r"\w+Join|CartesianProduct", plan_of(name))) <= {
        "BroadcastHashJoin"
    }


@pytest.mark.parametrize(
    "name", ["message_payload_parse", "audit_records_flat", "lookup_answers_json"]
)
def test_json_is_read_and_written_without_python_workers(plan_of, name):
    assert not re.search("Python|Arrow|Pandas", plan_of(name))


@pytest.mark.parametrize(
    "name", ["market_events_in_time_order", "breach_ordered_split", "batch_run_history"]
)
def test_row_numbering_avoids_single_partition_shuffle(plan_of, name):
    assert "SinglePartition" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["actor_activity", "topic_activity", "topic_documents", "channel_documents"]
)
def test_views_prune_message_content_and_avoid_window_functions(plan_of, name):
    assert not re.search("forumpostormessagecontent|Window", plan_of(name))


def test_time_filters_are_pushed_down_to_parquet_scan(spark, plan_of):
    posts_df = read_table(spark, data_dir("sf0.001"), "forum_posts")
    incremental_df = filter_since_watermark(
        posts_df, "loaded_at", "2024-06-01 00:00:00", 600
    )
    for df in (incremental_df, split_by_month(posts_df, "loaded_at")["2024-03"]):
        assert "GreaterThanOrEqual(loaded_at" in physical_plan(df)


def test_incremental_load_pushes_down_key_range_filters(
    spark, root, plan_of, monkeypatch
):
    def load_batch(tag, *ids):
        posts = [
            {"forumpostormessageid": n, "forumid": 1, "loaded_at": utc("2024-01-01")}
            for n in ids
        ]
        loads.upsert_messages(
            loads.message_index(spark, f"{root}/index"),
            create_table_df(spark, "forum_posts", posts),
            tag,
        )
        HandleActivity(spark, f"{root}/activity").apply(
            create_table_df(spark, "forum_posts", posts), tag
        )

    def read_and_capture_plan(table, matching=None):
        plans.append(physical_plan(df := original_read(table, matching)))
        return df

    load_batch("history", *range(1_000))
    plans, original_read = [], KeyedTable.read
    monkeypatch.setattr(KeyedTable, "read", read_and_capture_plan)
    load_batch("next", 7, 2_000)
    index_plan, versions_plan, counts_plan = plans
    existing_key_filter = "And(GreaterThanOrEqual(id,7),LessThanOrEqual(id,7))"
    assert (
        existing_key_filter in index_plan
        and existing_key_filter in versions_plan
        and "LessThanOrEqual(forumid,1)" in counts_plan
    )
