"""Incremental loads of warehouse posts into the message index, and exports to files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.periods import filter_since_watermark
from tidewater.plans.batches.runs import FIRST_MARK, OVERLAP_SECONDS
from tidewater.plans.forum import views
from tidewater.sinks.files import unload_json
from tidewater.storage.tables import KeyedTable

_INDEX_SCHEMA = f"""
    id bigint, forumid bigint, topic_id bigint, threat_actor_id bigint, handle string, posted_at timestamp,
    loaded_at timestamp, {views.MESSAGE_TEXT} string, load_count bigint, last_load string"""


def message_index(spark: SparkSession, path: str) -> KeyedTable:
    """Return the persisted message index, keyed by `id`."""
    return KeyedTable(spark, path, ["id"], _INDEX_SCHEMA)


def upsert_messages(
    index: KeyedTable, posts: DataFrame, load_id: str, complete: bool = True
) -> None:
    """Upsert the latest version of each message in a load, tracking how many loads contained the message.

    Only newer versions are written, so a load that is not yet `complete` can be reapplied as more data arrives.
    A complete load is recorded by its `load_id` and skipped on later calls.
    """
    if index.has(load_id):
        return
    documents = views.get_latest_messages(posts, with_text=True)
    existing = index.read(matching=posts.selectExpr(f"{views.MESSAGE_ID} AS id"))
    existing = existing.selectExpr(
        "id", "struct(loaded_at, load_count, last_load) AS old"
    )
    updates = documents.join(existing, "id", "left").filter(
        "old IS NULL OR loaded_at > old.loaded_at"
    )
    load_count_expr = "coalesce(old.load_count, 0) + int(old.last_load IS DISTINCT FROM last_load) AS load_count"
    upserts = updates.withColumn("last_load", F.lit(load_id)).selectExpr(
        *documents.columns, load_count_expr, "last_load"
    )
    index.upsert(upserts, tag=load_id if complete else None)


def unload_posts(
    posts: DataFrame,
    prefix: str,
    watermark: datetime | str | None,
    single_file: bool = False,
) -> str:
    """Export posts loaded since the watermark minus an overlap (all posts if unset) and return the output directory."""
    posts_to_export = (
        filter_since_watermark(posts, "loaded_at", watermark, OVERLAP_SECONDS)
        if watermark
        else posts
    )
    return unload_json(posts_to_export, prefix, watermark or FIRST_MARK, single_file)
