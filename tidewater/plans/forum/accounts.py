"""Bulk account registration into a table with unique user ids and usernames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_rows
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import StoredTable

MAX_NAME_LENGTH = 50

_IS_VALID_USERNAME = f"char_length(username) <= {MAX_NAME_LENGTH}"


class AccountTable:
    """The persisted account table. Each account records the id of the request that created it."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, "user_id bigint, username string, request_id bigint"
        )

    def read(self) -> DataFrame:
        """Return all accounts."""
        return self._table.read()

    def register(self, requests: DataFrame) -> DataFrame:
        """Assign the next sequential id to each new `username`, ordered by the unique `request_id`.

        Returns the requests with their `user_id` and `outcome`: 'created', 'duplicate' if the username already exists
        or appears in an earlier request, or 'invalid' if it is null or too long. Usernames are matched exactly.
        Loads are idempotent: rerunning one creates no accounts and reports the same outcomes.
        """
        existing = self.read()
        first_requests = (
            requests.filter(_IS_VALID_USERNAME)
            .groupBy("username")
            .agg(F.min("request_id").alias("request_id"))
        )
        new_accounts = materialize(
            first_requests.join(existing, "username", "left_anti")
        )
        max_user_id = existing.agg(F.max("user_id")).first()[0] or 0
        numbered = number_rows(new_accounts, ["request_id"])
        self._table.append(
            numbered.selectExpr(
                f"row_index + {max_user_id + 1} AS user_id", "username", "request_id"
            )
        )

        outcome_expr = f"CASE WHEN user_id IS NOT NULL THEN 'created' WHEN {_IS_VALID_USERNAME} THEN 'duplicate' ELSE 'invalid' END"
        with_user_ids = requests.join(self.read(), ["request_id", "username"], "left")
        return with_user_ids.selectExpr(
            *requests.columns, f"{outcome_expr} AS outcome", "user_id"
        )
