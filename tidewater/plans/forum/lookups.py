"""Key-based lookups for external requests."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.documents import result_to_json
from tidewater.operators.keyed import lookup_values
from tidewater.plans.forum.views import MESSAGE_ID, MESSAGE_TEXT
from tidewater.sources.literal import create_dataframe
from tidewater.sources.warehouse import lookup_rows

MAX_JSON_ROWS = 10_000


def parse_id(raw_id: str | int) -> int:
    """Parse a requested id, raising ValueError unless it is a plain signed 64-bit integer."""
    if (
        not re.fullmatch(r"-?[0-9]{1,19}", str(raw_id))
        or not -(2**63) <= int(raw_id) < 2**63
    ):
        raise ValueError(f"{raw_id!r} is not an id")
    return int(raw_id)


def get_forum_posts(
    spark: SparkSession, table_name: str, forum_id: str | int
) -> DataFrame:
    """Return all rows of the catalog table for the given forum id."""
    return lookup_rows(spark, table_name, "forumid", parse_id(forum_id))


def posts_to_json(posts: DataFrame, max_rows: int = MAX_JSON_ROWS) -> str:
    """Serialize posts as JSON {column: {row number: value}}. Raises ValueError above `max_rows` instead of truncating."""
    if posts.limit(max_rows + 1).count() > max_rows:
        raise ValueError(
            f"a JSON answer holds at most {max_rows:,} rows; read this result as a table"
        )
    return (
        result_to_json(posts, [], [MESSAGE_ID, "loaded_at"], posts.columns)
        .first()
        .answer
    )


def lookup_message_texts(
    posts: DataFrame, requested_ids: DataFrame | str | int
) -> DataFrame:
    """Return the latest text for a single message id, or for each id in a single-column DataFrame."""
    versions = posts.withColumnRenamed(MESSAGE_ID, "messageid")
    if not isinstance(requested_ids, DataFrame):
        message_id = parse_id(requested_ids)
        versions = versions.filter(F.col("messageid") == message_id)
        requested_ids = create_dataframe(
            posts.sparkSession, [[message_id]], "messageid bigint"
        )
    return lookup_values(
        versions,
        "messageid",
        requested_ids.toDF("messageid"),
        [MESSAGE_TEXT],
        ["loaded_at"],
    )
