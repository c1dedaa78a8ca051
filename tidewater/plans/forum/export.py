"""Batch export that refreshes the six views and upserts them into the keyed document indexes.

Each index has a directory under the root containing its materialized `view`, the staging directories `in_progress`
and `completed`, and the `index` itself. Every step is idempotent, and the control row is closed only after all six
exports succeed. An interrupted run can therefore be restarted; it keeps its run id and watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.times import utc_now
from tidewater.plans.batches.control import ControlTable
from tidewater.plans.forum import views
from tidewater.session import map_concurrently
from tidewater.sinks.files import unload_json
from tidewater.sources.files import scan_json
from tidewater.sources.literal import create_dataframe
from tidewater.storage.tables import KeyedTable, StoredTable
from tidewater.streaming.staged_files import StagingArea

# The document key columns of each index.
INDEX_KEYS = {
    "topic": ["id"],
    "channel": ["id"],
    "message": ["id"],
    "actor_activity": views.ACTOR_ACTIVITY_KEY,
    "underground_activity": views.TOPIC_ACTIVITY_KEY,
    "contact_info": ["id"],
}

_REPORT_SCHEMA = (
    "run_id int, index_name string, mark timestamp, exported bigint, stored bigint"
)


class CrawlTables(NamedTuple):
    """The source tables for the views."""

    forums: DataFrame
    topics: DataFrame
    posts: DataFrame
    sightings: DataFrame


def get_document_index(spark: SparkSession, root: str, name: str) -> KeyedTable:
    """Return the named index under an export root. Every run upserts a full view, so the index is compacted often."""
    return KeyedTable(spark, f"{root}/{name}/index", INDEX_KEYS[name], max_changes=2)


def export_indexes(
    crawl: CrawlTables,
    batch_name: str,
    root: str,
    clock: Callable[[], datetime] = utc_now,
) -> DataFrame:
    """Run the export batch once and return the exported and total document counts per index."""
    spark = crawl.posts.sparkSession
    control = ControlTable(spark, f"{root}/control")
    run = control.open(batch_name, clock())

    def refresh_view(name: str, query: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{root}/{name}/view").replace(query).read()

    # Four other views depend on the message view, so materialize it first to deduplicate the posts only once.
    messages = refresh_view(
        "message", views.get_latest_messages(crawl.posts, with_text=True)
    )
    view_builders = {
        "topic": lambda: views.topic_documents(messages, crawl.topics, crawl.forums),
        "channel": lambda: views.channel_documents(
            messages, crawl.topics, crawl.forums
        ),
        "actor_activity": lambda: views.actor_activity(messages, crawl.forums),
        "underground_activity": lambda: views.topic_activity(
            messages, crawl.topics, crawl.forums
        ),
        "contact_info": lambda: views.build_contact_documents(crawl.sightings),
    }

    def export_index(name: str) -> tuple:
        view = (
            refresh_view(name, view_builders[name]())
            if name in view_builders
            else messages
        )
        index = _publish(view, root, name, run.last_extract_date)
        return (
            run.batch_run_id,
            name,
            run.last_extract_date,
            view.count(),
            index.read().count(),
        )

    report = map_concurrently(spark, export_index, INDEX_KEYS)
    control.close(batch_name, clock())
    return create_dataframe(spark, report, _REPORT_SCHEMA)


def _publish(view: DataFrame, root: str, name: str, watermark: datetime) -> KeyedTable:
    """Stage a view as JSON Lines and upsert it into its index, first loading any files left by an interrupted run."""
    spark = view.sparkSession
    staging = StagingArea(spark, root, name)
    index = get_document_index(spark, root, name)

    def upsert_staged_batches() -> None:
        for batch_dir in staging.drops():
            index.upsert(scan_json(spark, f"{staging.path}/{batch_dir}", view.schema))
            staging.archive(batch_dir)

    upsert_staged_batches()
    unload_json(view, staging.path, watermark)
    upsert_staged_batches()
    return index
