"""Warehouse views over the crawl tables.

`forum_posts` contains every crawled version of a message, including duplicates. The views count each message once,
using its most recently loaded version. Strings are matched exactly, and null is treated as a regular grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import utc_date, utc_hour, utc_month
from tidewater.operators.documents import collect_sorted_distinct
from tidewater.operators.keyed import latest_per_key

MESSAGE_ID = "forumpostormessageid"
MESSAGE_TEXT = "forumpostormessagecontent"
ACTOR_ACTIVITY_KEY = ["channel_name", "date", "hour", "handle", "threat_actor_id"]
TOPIC_ACTIVITY_KEY = [
    "channel_id",
    "channel_name",
    "channel_type",
    "topic_id",
    "topic_title",
    "handle",
    "threat_actor_id",
    "is_author",
]

# HyperLogLog sketches with 2**14 registers estimate a distinct count with a standard error of about 0.8%.
_HLL_PRECISION = 14


def get_latest_messages(posts: DataFrame, with_text: bool = False) -> DataFrame:
    """Return each message's latest version, keyed by `id`. The text is by far the widest column, so it is optional."""
    columns = [
        "forumid",
        "topic_id",
        "threat_actor_id",
        "handle",
        "posted_at",
        "loaded_at",
    ]
    versions = posts.selectExpr(
        f"{MESSAGE_ID} AS id", *columns, *([MESSAGE_TEXT] if with_text else [])
    )
    return latest_per_key(versions, ["id"], ["loaded_at"])


def _aggregate_activity(messages: DataFrame, group_key: str) -> DataFrame:
    return messages.groupBy(group_key).agg(
        F.count("*").alias("message_count"),
        F.expr("count(DISTINCT threat_actor_id) AS actor_count"),
        F.expr("min(posted_at) AS first_posted_at"),
        F.expr("max(posted_at) AS last_posted_at"),
    )


def topic_documents(
    messages: DataFrame, topics: DataFrame, forums: DataFrame
) -> DataFrame:
    """Build one document per topic, with its channel and activity."""
    return (
        topics.join(forums.select("forumid", "channel_name"), "forumid", "left")
        .join(_aggregate_activity(messages, "topic_id"), "topic_id", "left")
        .selectExpr(
            "topic_id AS id",
            "topic_title",
            "forumid AS channel_id",
            "channel_name",
            "coalesce(message_count, 0) AS message_count",
            "coalesce(actor_count, 0) AS actor_count",
            "first_posted_at",
            "last_posted_at",
        )
    )


def channel_documents(
    messages: DataFrame, topics: DataFrame, forums: DataFrame
) -> DataFrame:
    """Build one document per forum, with its topic, message and actor counts."""
    return (
        forums.join(
            topics.groupBy("forumid").agg(F.count("*").alias("topic_count")),
            "forumid",
            "left",
        )
        .join(_aggregate_activity(messages, "forumid"), "forumid", "left")
        .selectExpr(
            "forumid AS id",
            "channel_name",
            "channel_type",
            "coalesce(topic_count, 0) AS topic_count",
            "coalesce(message_count, 0) AS message_count",
            "coalesce(actor_count, 0) AS actor_count",
            "last_posted_at",
        )
    )


def actor_activity(messages: DataFrame, forums: DataFrame) -> DataFrame:
    """Count messages per channel name, UTC date and hour, handle and actor. Channels with the same name are combined."""
    posted_at = F.col("posted_at")
    return (
        messages.filter("posted_at IS NOT NULL")
        .join(forums.select("forumid", "channel_name"), "forumid", "left")
        .withColumns({"date": utc_date(posted_at), "hour": utc_hour(posted_at)})
        .groupBy(*ACTOR_ACTIVITY_KEY)
        .agg(F.count("*").alias("message_count"))
    )


def topic_activity(
    messages: DataFrame, topics: DataFrame, forums: DataFrame
) -> DataFrame:
    """Count messages per channel, topic, handle and actor. A topic's author is the actor who posted first."""
    valid_messages = messages.filter("topic_id IS NOT NULL AND posted_at IS NOT NULL")
    authors = valid_messages.groupBy("topic_id").agg(
        F.expr("min_by(threat_actor_id, struct(posted_at, id)) AS threat_actor_id"),
        F.lit(True).alias("is_author"),
    )
    return (
        valid_messages.groupBy("forumid", "topic_id", "handle", "threat_actor_id")
        .agg(
            F.count("*").alias("message_count"),
            F.max("posted_at").alias("last_posted_at"),
        )
        .join(authors, ["topic_id", "threat_actor_id"], "left")
        .join(topics.select("topic_id", "topic_title"), "topic_id", "left")
        .join(forums, "forumid", "left")
        .withColumnRenamed("forumid", "channel_id")
        .select(*TOPIC_ACTIVITY_KEY, "message_count", "last_posted_at")
        .fillna({"is_author": False})
    )


def build_contact_documents(sightings: DataFrame) -> DataFrame:
    """Build one document per actor, with sorted arrays of distinct handles and contact details.

    Sightings are deduplicated across the cluster first, so only the distinct values are collected for each actor.
    """
    unpivoted = sightings.filter("threat_actor_id IS NOT NULL").selectExpr(
        "threat_actor_id AS id",
        "seen_at",
        "stack(2, true, handle, false, contact_value) AS (is_handle, value)",
    )
    with_counts = unpivoted.withColumn("sightings", F.col("is_handle").cast("int"))
    value_lists = collect_sorted_distinct(
        with_counts,
        ["id", "is_handle"],
        "value",
        "values",
        {"sightings": "sum", "seen_at": "max"},
    )
    return value_lists.groupBy("id").agg(
        F.expr("flatten(collect_list(values) FILTER (WHERE is_handle)) AS handles"),
        F.expr(
            "flatten(collect_list(values) FILTER (WHERE NOT is_handle)) AS contacts"
        ),
        F.expr("sum(sightings) AS sighting_count"),
        F.expr("max(seen_at) AS last_seen_at"),
    )


def estimate_distinct_actors(posts: DataFrame) -> DataFrame:
    """Estimate the number of distinct actors per forum and `period` (each yyyy-MM month, plus 'all').

    Duplicates do not affect a HyperLogLog sketch, so this scans the raw posts once and shuffles only sketches.
    """
    monthly_sketches = (
        posts.dropna(subset=["forumid", "threat_actor_id", "posted_at"])
        .groupBy("forumid", utc_month(F.col("posted_at")).alias("month"))
        .agg(F.hll_sketch_agg("threat_actor_id", _HLL_PRECISION).alias("sketch"))
    )
    period_sketches = monthly_sketches.selectExpr(
        "forumid", "explode(array(month, 'all')) AS period", "sketch"
    )
    return period_sketches.groupBy("forumid", "period").agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS actors")
    )
