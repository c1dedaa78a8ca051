"""Transformations over the trade and price event tables.

Both have the instrument `id`, the event time `ts_ms` in epoch milliseconds and the feed's sequence number `seq`,
which breaks ties and identifies duplicate rows. The feed encodes missing values as NaN.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import finite_or_null, floor_to_multiple, nan_to_null
from tidewater.functions.times import MILLIS_PER_HOUR
from tidewater.operators import timeseries
from tidewater.operators.columns import union_by_name
from tidewater.operators.numbering import number_rows
from tidewater.session import run_steps_concurrently
from tidewater.storage.scratch import materialize

INSTRUMENT = ["id"]
TIME = "ts_ms"
TIEBREAK = ["seq"]
PRICE_COLUMNS = ["bid", "ask"]
TRADE_COLUMNS = ["price", "quantity"]
VALUE_COLUMNS = PRICE_COLUMNS + TRADE_COLUMNS


def clean_feed(
    feed: DataFrame,
    keep: Sequence[str] = (),
    missing: Callable[[Column], Column] = nan_to_null,
) -> DataFrame:
    """Select a feed's seq, id, time, value and `keep` columns, converting missing values to null."""
    values = (
        missing(F.col(name)).alias(name)
        for name in VALUE_COLUMNS
        if name in feed.columns
    )
    return feed.select(*TIEBREAK, *INSTRUMENT, TIME, *values, *keep)


def union_feeds(
    trades: DataFrame, prices: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union both feeds, tagged by `event_kind`, without filling nulls. Supports batch and streaming input."""
    feeds = {"price": prices, "trade": trades}
    unioned = union_by_name(
        clean_feed(feed, keep).withColumn("event_kind", F.lit(kind))
        for kind, feed in feeds.items()
    )
    return unioned.select(
        "event_kind", *TIEBREAK, *INSTRUMENT, TIME, *VALUE_COLUMNS, *keep
    )


def merge(
    trades: DataFrame, prices: DataFrame, mode: str = "last_non_null"
) -> DataFrame:
    """Return all events, forward-filled per instrument and sorted by time. See `timeseries.union_and_fill` for modes."""
    merged = timeseries.union_and_fill(
        clean_feed(prices), clean_feed(trades), INSTRUMENT, TIME, TIEBREAK, mode
    )
    return timeseries.sort_by_time(
        merged.select("id", F.col(TIME).alias("timestamp"), *VALUE_COLUMNS), "timestamp"
    )


def trades_with_price(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each trade to its instrument's latest price row."""
    right_columns = {
        "price_seq": "seq",
        "price_ts_ms": TIME,
        "bid": "bid",
        "ask": "ask",
    }
    cleaned_trades = clean_feed(trades).withColumnRenamed("seq", "trade_seq")
    return timeseries.asof_join(
        cleaned_trades, clean_feed(prices), INSTRUMENT, TIME, right_columns, TIEBREAK
    )


def prices_with_trade(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each price row to its instrument's latest trade."""
    right_columns = {
        "trade_seq": "seq",
        "trade_ts_ms": TIME,
        "price": "price",
        "quantity": "quantity",
    }
    cleaned_prices = clean_feed(prices).withColumnRenamed("seq", "price_seq")
    return timeseries.asof_join(
        cleaned_prices, clean_feed(trades), INSTRUMENT, TIME, right_columns, TIEBREAK
    )


def build_price_intervals(prices: DataFrame) -> DataFrame:
    """Build a validity interval for each distinct price row, ending at the instrument's next price."""
    intervals = timeseries.build_validity_intervals(
        clean_feed(prices), INSTRUMENT, TIME, "valid_to_ms", TIEBREAK
    )
    return intervals.select(
        "seq", "id", F.col(TIME).alias("valid_from_ms"), "valid_to_ms", *PRICE_COLUMNS
    )


def price_intervals_with_trades(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each price interval to the distinct trades within it, keeping intervals with no trades."""
    cleaned_trades = clean_feed(trades).selectExpr(
        "seq AS trade_seq", "id", f"{TIME} AS trade_ts_ms", "quantity"
    )
    intervals, distinct_trades = run_steps_concurrently(
        trades.sparkSession,
        lambda: materialize(
            build_price_intervals(prices).selectExpr(
                "seq AS price_seq", "id", "valid_from_ms", "valid_to_ms"
            )
        ),
        lambda: materialize(cleaned_trades.distinct()),
    )
    joined = timeseries.interval_join(
        distinct_trades,
        intervals,
        INSTRUMENT,
        "trade_ts_ms",
        "valid_from_ms",
        "valid_to_ms",
        "right",
    )
    return joined.select(*intervals.columns, "trade_seq", "trade_ts_ms", "quantity")


def order_market_events(
    trades: DataFrame, prices: DataFrame, copy_order: Sequence[str] = ()
) -> DataFrame:
    """Sort and number all events by time, then event kind (prices before trades), then seq.

    `copy_order` lists tiebreaker columns for duplicate rows. It does not affect the result, but mitigates skew by
    spreading the numbering of a heavily duplicated row across multiple tasks.
    """
    events = union_feeds(trades, prices, keep=copy_order)
    numbered = number_rows(
        events, [TIME, "event_kind", *TIEBREAK, *copy_order], sort=True
    )
    return numbered.select("row_index", *events.drop(*copy_order).columns)


def build_hourly_snapshots(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each instrument's latest known values at every hour boundary between its first and last event."""
    snapshots = timeseries.resample_latest(
        union_feeds(trades, prices),
        INSTRUMENT,
        TIME,
        VALUE_COLUMNS,
        MILLIS_PER_HOUR,
        TIEBREAK,
    )
    return snapshots.withColumnRenamed(TIME, "snapshot_ms")


def compute_hourly_trade_costs(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute volume, VWAP and volume-weighted distance from the mid price per instrument and hour."""
    valid_trades = clean_feed(trades, missing=finite_or_null).filter(
        "price IS NOT NULL AND quantity > 0"
    )
    events = union_by_name(
        [valid_trades, clean_feed(prices, missing=finite_or_null)]
    ).dropna(subset=[*INSTRUMENT, TIME])
    trades_with_quotes = timeseries.forward_fill(
        events, INSTRUMENT, TIME, PRICE_COLUMNS, TIEBREAK
    ).filter("price IS NOT NULL")
    return (
        trades_with_quotes.selectExpr(
            "seq",
            "id",
            TIME,
            "price",
            "quantity",
            "abs(price - (bid + ask) / 2) AS cost",
        )
        .distinct()
        .groupBy(
            "id",
            F.timestamp_millis(floor_to_multiple(F.col(TIME), MILLIS_PER_HOUR)).alias(
                "hour_start"
            ),
        )
        .agg(
            F.count("*").alias("trade_count"),
            F.count("cost").alias("quoted_count"),
            F.sum("quantity").alias("volume"),
            F.expr("sum(price * quantity) / sum(quantity)").alias("mean_price"),
            F.expr(
                "sum(cost * quantity) / sum(quantity) FILTER (WHERE cost IS NOT NULL)"
            ).alias("mean_cost"),
        )
    )
