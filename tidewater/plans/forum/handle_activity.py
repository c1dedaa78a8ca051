"""Message counts per forum and handle, updated incrementally from a stream of posts, duplicates and edits.

An edit can reassign a message to another handle at any time, so each message's latest version must be retained
indefinitely. Versions are kept in a persisted table rather than in streaming state, which would grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.keyed import null_safe_join, latest_per_key
from tidewater.plans.forum.views import MESSAGE_ID
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import KeyedTable
from tidewater.streaming.sinks import for_each_batch

_KEY = ["forumid", "handle"]


class HandleActivity:
    """Persisted message counts and the message versions they were computed from."""

    def __init__(self, spark: SparkSession, root: str):
        self._progress = f"{root}/progress"
        self._counts = KeyedTable(
            spark,
            f"{root}/counts",
            _KEY,
            "forumid bigint, handle string, message_count bigint",
        )
        self._versions = KeyedTable(
            spark,
            f"{root}/versions",
            ["id"],
            "id bigint, forumid bigint, handle string, loaded_at timestamp",
        )

    def read(self) -> DataFrame:
        """Return the count for each forum and handle with at least one message."""
        return self._counts.read().filter("message_count > 0")

    def follow(
        self, posts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that applies each micro-batch of posts, resuming from the checkpoint."""
        return for_each_batch(
            posts.select(MESSAGE_ID, *_KEY, "loaded_at"),
            self.apply,
            self._progress,
            trigger_interval,
        )

    def apply(self, posts: DataFrame, batch_tag: str) -> None:
        """Update the counts for new and edited messages, ignoring stale and duplicate versions.

        The versions are committed last. A retry after a failure between the two writes therefore computes the same
        deltas, skips the counts upsert, which is already tagged with `batch_tag`, and commits the versions.
        """
        if self._versions.has(batch_tag):
            return
        versions = posts.selectExpr(f"{MESSAGE_ID} AS id", *_KEY, "loaded_at")
        existing = self._versions.read(matching=versions).selectExpr(
            "id", "struct(forumid, handle, loaded_at) AS old"
        )
        incoming = latest_per_key(versions, ["id"], ["loaded_at"])
        updates = materialize(
            incoming.join(existing, "id", "left").filter(
                "old IS NULL OR loaded_at > old.loaded_at"
            )
        )
        deltas = updates.selectExpr(
            "stack(2, forumid, handle, 1, old.forumid, old.handle, -int(old IS NOT NULL)) AS (forumid, handle, change)"
        )
        net_deltas = (
            deltas.groupBy(*_KEY)
            .agg(F.sum("change").alias("change"))
            .filter("change <> 0")
        )
        counts = null_safe_join(
            net_deltas, self._counts.read(matching=deltas), _KEY, "left"
        )
        self._counts.upsert(
            counts.selectExpr(
                *_KEY, "coalesce(message_count, 0) + change AS message_count"
            ),
            batch_tag,
        )
        self._versions.upsert(updates.drop("old"), batch_tag)
