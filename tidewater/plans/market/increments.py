"""Incrementally update the merged, forward-filled event table as deliveries arrive.

A delivery can contain events that are days late. A late event only affects its own instrument's filled values from
its event time onward, so each instrument is recomputed only from the day of its earliest new event, seeded with
stored daily closing values. Processing cost scales with a delivery's size and lateness, not with the full history.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import floor_to_multiple
from tidewater.functions.times import MILLIS_PER_HOUR
from tidewater.operators.columns import union_by_name
from tidewater.operators.keyed import MAX_BROADCAST_ROWS, null_safe_join
from tidewater.operators.ranges import GroupRanges
from tidewater.operators.timeseries import (
    forward_fill,
    has_key_and_timestamp,
    latest_non_null_struct,
)
from tidewater.plans.market.events import (
    INSTRUMENT,
    TIEBREAK,
    TIME,
    VALUE_COLUMNS,
    union_feeds,
)
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import PartitionedTable

# The scan filter lists the instruments with a delivery's oldest events by id, so they don't widen the scan for the rest.
NAMED_LATE_INSTRUMENTS = 200

_DAY_MILLIS = 24 * MILLIS_PER_HOUR
_END_OF_TIME = 2**63 - 1
_KEY = ["event_kind", "seq"]
_EVENT = [*_KEY, *INSTRUMENT, TIME]
_ROW_VALUES = f"struct({', '.join(VALUE_COLUMNS)})"


def _format_per_value_column(template: str) -> list[str]:
    return [template.format(value=name) for name in VALUE_COLUMNS]


_LOG_SCHEMA = f"""
    event_kind string, seq bigint, id bigint, ts_ms bigint,
    {", ".join(_format_per_value_column("{value} double, own_{value} boolean"))},
    closing struct<{", ".join(_format_per_value_column("{value}: struct<ts_ms: bigint, seq: bigint, value: double>"))}>,
    delivery_no int, part string, day bigint"""


class _DeliveryLookback(NamedTuple):
    """A delivery's lookback: its instrument count (`instruments`) and oldest `(first_day, id)` pairs (`earliest`)."""

    delivery: object
    instruments: int
    earliest: list[tuple[int, int]]

    def covers(self) -> Column:
        """Return a log scan predicate that matches a superset of the events the delivery can affect."""
        if not self.earliest:
            return F.lit(False)
        min_day = self.earliest[0][0]
        default_cutoff = (
            self.earliest[-1][0]
            if self.instruments > len(self.earliest)
            else _END_OF_TIME
        )
        late_ids = [
            instrument
            for first_day, instrument in self.earliest
            if first_day < default_cutoff
        ]
        return (F.col("day") >= min_day) & (
            (F.col(TIME) >= default_cutoff) | F.col("id").isin(late_ids)
        )


class ForwardFilledEventTable:
    """A persisted table of all ingested events, forward-filled per instrument.

    The underlying log is partitioned by `part` and event day. Each delivery appends to all three parts in one write:

    - 'event': the delivery's events, filled with the values known at ingestion;
    - 'correction': existing events in its lookback window whose values now differ from those first written;
    - 'closing': the delivery's latest values per instrument and day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._log = PartitionedTable(
            spark, f"{root}/event_log", _LOG_SCHEMA, ["part", "day"]
        )

    def deliveries(self) -> list[str]:
        """Return the names of the deliveries already applied."""
        return self._log.tags()

    def read(self) -> DataFrame:
        """Read the events with corrections applied; `revised` flags those changed by a later delivery."""
        log = self._log.read()
        # A correction is superseded by any later delivery whose lookback covers its event, even without a new correction.
        lookback_groups = log.filter("part = 'closing'").groupBy(
            F.expr("id AS reached"), F.expr("delivery_no AS reached_by")
        )
        is_superseded = F.expr(
            "id = reached AND day >= first_day AND delivery_no < reached_by"
        )
        corrections = log.filter("part = 'correction'")
        corrections = corrections.join(
            lookback_groups.agg(F.expr("min(day) AS first_day")),
            is_superseded,
            "left_anti",
        )
        corrections = corrections.selectExpr(*_KEY, f"{_ROW_VALUES} AS corrected")
        value_exprs = _format_per_value_column(
            "coalesce(corrected.{value}, {value}) AS {value}"
        )
        joined = log.filter("part = 'event'").join(corrections, _KEY, "left")
        return joined.selectExpr(
            *_EVENT, *value_exprs, "corrected IS NOT NULL AS revised"
        )

    def apply(
        self, trades: DataFrame, prices: DataFrame, delivery: Column | str
    ) -> None:
        """Append the rows as one named delivery or, if `delivery` is a Column, one per value in ascending order.

        Deliveries already applied are skipped by name. Each is atomic, so an interrupted one leaves no partial data.
        """
        feeds = (
            feed.withColumn("delivery", F.lit(delivery)) for feed in (trades, prices)
        )
        day = F.when(
            F.expr(has_key_and_timestamp(INSTRUMENT, TIME)),
            floor_to_multiple(F.col(TIME), _DAY_MILLIS),
        )
        incoming = union_feeds(*feeds, keep=["delivery"]).withColumn("day", day)
        applied_deliveries = self.deliveries()
        closing_values = materialize(_compute_daily_closing_values(incoming))
        lookbacks = [
            lookback
            for lookback in _compute_delivery_lookbacks(closing_values)
            if str(lookback.delivery) not in applied_deliveries
        ]
        if not lookbacks:
            return
        min_day = min(
            (lookback.earliest[0][0] for lookback in lookbacks if lookback.earliest),
            default=None,
        )
        existing = (
            self._log.read()
            .filter("part = 'event'")
            .filter(F.col("day") >= F.lit(min_day))
        )
        ranges = GroupRanges(
            incoming.select("id", TIME).union(existing.select("id", TIME)),
            INSTRUMENT,
            [TIME],
        )
        for delivery_no, lookback in enumerate(lookbacks, len(applied_deliveries)):
            in_delivery = F.col("delivery") == lookback.delivery
            entries = self._entries(
                incoming.filter(in_delivery),
                closing_values.filter(in_delivery).dropna(subset="day"),
                lookback,
                ranges,
            )
            entries = entries.withColumn(
                "delivery_no", F.lit(delivery_no)
            ).sortWithinPartitions("part", "day", "id")
            self._log.append(entries, str(lookback.delivery))

    def _entries(
        self,
        incoming: DataFrame,
        closing_values: DataFrame,
        lookback: _DeliveryLookback,
        ranges: GroupRanges,
    ) -> DataFrame:
        """Build a delivery's log entries: deduplicated and filled new events, lookback corrections and closing values."""
        log, first_days = self._log.read(), closing_values.filter(
            "day = first_day"
        ).select("id", "first_day")
        first_days = (
            F.broadcast(first_days)
            if lookback.instruments <= MAX_BROADCAST_ROWS
            else first_days
        )

        def with_first_day(df: DataFrame) -> DataFrame:
            """Add `first_day`. Spark infers no filters across a null-safe join, so all calls reuse one broadcast."""
            return null_safe_join(df, first_days, INSTRUMENT, "inner")

        new_events = incoming.distinct().selectExpr(
            "*",
            "'event' AS part",
            *_format_per_value_column("{value} IS NOT NULL AS own_{value}"),
        )
        existing = log.filter("part = 'event'").filter(lookback.covers())
        existing = with_first_day(existing).filter("day >= first_day")
        unfilled_exprs = _format_per_value_column(
            "IF(own_{value}, {value}, NULL) AS {value}"
        )
        existing = existing.selectExpr(
            *_EVENT,
            "day",
            "'correction' AS part",
            *unfilled_exprs,
            f"{_ROW_VALUES} AS first",
        )
        # Seed the fill with one synthetic row per instrument (no event key) holding its latest values before `first_day`.
        prior_closing_values = with_first_day(log.filter("part = 'closing'")).filter(
            "day < first_day"
        )
        seed_exprs = [
            f"max(day) AS {TIME}",
            *_format_per_value_column("max(closing.{value}).value AS {value}"),
        ]
        events = union_by_name(
            [
                new_events,
                existing,
                prior_closing_values.groupBy("id").agg(*map(F.expr, seed_exprs)),
            ]
        )
        filled = forward_fill(events, INSTRUMENT, TIME, VALUE_COLUMNS, TIEBREAK, ranges)
        new_or_changed = filled.filter(
            f"part = 'event' OR first <> {_ROW_VALUES}"
        ).drop("first", "delivery")
        return union_by_name(
            [
                new_or_changed,
                closing_values.selectExpr("id", "day", "closing", "'closing' AS part"),
            ]
        )


def _compute_daily_closing_values(incoming: DataFrame) -> DataFrame:
    """Compute the latest values (`closing`) per delivery, instrument and day, and `first_day` per delivery and instrument."""
    closing = F.struct(
        *(latest_non_null_struct(name, TIME, TIEBREAK) for name in VALUE_COLUMNS)
    )
    daily_values = incoming.groupBy("delivery", "id", "day").agg(
        closing.alias("closing")
    )
    return daily_values.selectExpr(
        "*", "min(day) OVER (PARTITION BY delivery, id) AS first_day"
    )


def _compute_delivery_lookbacks(closing_values: DataFrame) -> list[_DeliveryLookback]:
    """Return the lookback of each delivery, in ascending delivery order."""
    first_days = closing_values.filter("day <=> first_day")
    rank_expr = "row_number() OVER (PARTITION BY delivery ORDER BY first_day NULLS LAST, id) AS place"
    earliest_filter = f"place <= {NAMED_LATE_INSTRUMENTS} AND first_day IS NOT NULL"
    earliest = F.expr(
        f"sort_array(collect_list(struct(first_day, id)) FILTER (WHERE {earliest_filter}))"
    )
    lookbacks = (
        first_days.selectExpr("*", rank_expr)
        .groupBy("delivery")
        .agg(F.count("first_day"), earliest)
    )
    return sorted(_DeliveryLookback(*row) for row in lookbacks.collect())
