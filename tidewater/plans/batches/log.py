"""Append-only run log recording every batch start, batch end and task outcome."""

from __future__ import annotations

import secrets
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import utc_now
from tidewater.sources.literal import create_dataframe
from tidewater.sources.tables import SCHEMAS
from tidewater.storage.tables import StoredTable

_CALLS_SCHEMA = SCHEMAS["batch_calls"]
_STATUS_SQL = """
    CASE WHEN task_name IS NOT NULL THEN IF(call_flag IN ('COMPLETED', 'FAILED'), call_flag, NULL)
         WHEN call_flag = 'PRE' THEN 'STARTED'
         WHEN call_flag = 'POST' THEN 'ENDED' END AS log_status"""


class RunLog:
    """Persistent log that ingests scheduler calls in bulk or records events from a running job.

    Calls with an unknown flag are stored in the same table with a null status, so each append is a single
    atomic write. `read` returns the valid entries and `set_aside` returns the rejected calls.
    """

    def __init__(
        self, spark: SparkSession, path: str, clock: Callable[[], datetime] = utc_now
    ):
        self._table = StoredTable(spark, path, f"{_CALLS_SCHEMA}, log_status string")
        self._clock = clock
        self._unwritten: list[tuple] = []
        self._lock = threading.Lock()

    def read(self) -> DataFrame:
        """Return the valid log entries."""
        entries = self._table.read().filter("log_status IS NOT NULL")
        return entries.selectExpr(
            "call_id",
            "batch_name",
            "task_name",
            "log_status",
            "called_at AS started_at",
            "called_at AS ended_at",
        )

    def set_aside(self) -> DataFrame:
        """Return the calls rejected for having an unknown flag."""
        return self._table.read().filter("log_status IS NULL").drop("log_status")

    def append(self, calls: DataFrame) -> None:
        """Append the calls whose `call_id` is not already in the log.

        The anti-join reads only ids within the incoming min/max range, which lets Parquet skip older files.
        """
        min_id, max_id = calls.selectExpr("min(call_id)", "max(call_id)").first()
        if min_id is None:
            return
        existing = self._table.read().filter(F.col("call_id").between(min_id, max_id))
        self._table.append(
            calls.join(existing, "call_id", "left_anti").selectExpr("*", _STATUS_SQL)
        )

    @contextmanager
    def batch(self, batch_name: str) -> Iterator[None]:
        """Log the batch start immediately and its end only on success. Task outcomes are always flushed."""
        self._note(batch_name, None, "PRE")
        self.flush()
        try:
            yield
            self._note(batch_name, None, "POST")
        finally:
            self.flush()

    @contextmanager
    def task(self, batch_name: str, task_name: str) -> Iterator[None]:
        """Buffer a COMPLETED or FAILED task event for the block until the next `flush`. Thread-safe."""
        outcome = "FAILED"
        try:
            yield
            outcome = "COMPLETED"
        finally:
            self._note(batch_name, task_name, outcome)

    def flush(self) -> None:
        """Write the buffered events to the log table."""
        with self._lock:
            if self._unwritten:
                events = create_dataframe(
                    self._table.spark, self._unwritten, _CALLS_SCHEMA
                )
                self._table.append(events.selectExpr("*", _STATUS_SQL))
                self._unwritten = []

    def _note(self, batch_name: str, task_name: str | None, flag: str) -> None:
        with self._lock:
            self._unwritten.append(
                (secrets.randbits(63), batch_name, task_name, flag, self._clock())
            )
