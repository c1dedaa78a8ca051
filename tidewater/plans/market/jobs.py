"""Jobs over the tables `trades` and `prices`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.timeseries import forward_fill
from tidewater.plans.market import events
from tidewater.plans.market.increments import ForwardFilledEventTable
from tidewater.plans.market.state import start_market_state_stream, get_state_table
from tidewater.sources.tables import read_table, stream_table, with_file_position
from tidewater.storage.scratch import new_scratch_path
from tidewater.streaming.sinks import finish


def _read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "prices")


def market_merge_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trades and prices, forward-filling bid, ask, price and quantity per instrument."""
    return events.merge(*_read_feeds(spark, data_dir))


def market_merge_last_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trades and prices, filling each event from the other feed's latest row, including its nulls."""
    return events.merge(*_read_feeds(spark, data_dir), mode="last_row")


def trades_asof_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest price at or before it."""
    return events.trades_with_price(*_read_feeds(spark, data_dir))


def prices_asof_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each price to the latest trade at or before it."""
    return events.prices_with_trade(*_read_feeds(spark, data_dir))


def prices_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing bids and asks per instrument."""
    prices = events.clean_feed(read_table(spark, data_dir, "prices"))
    return forward_fill(
        prices, events.INSTRUMENT, events.TIME, events.PRICE_COLUMNS, events.TIEBREAK
    )


def price_validity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validity interval of each price."""
    return events.build_price_intervals(read_table(spark, data_dir, "prices"))


def price_spans_with_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades within each price's validity interval, keeping intervals with no trades."""
    return events.price_intervals_with_trades(*_read_feeds(spark, data_dir))


def market_events_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union trades and prices, sort them by time and assign consecutive row numbers."""
    trades, prices = (
        with_file_position(feed, "file_position")
        for feed in _read_feeds(spark, data_dir)
    )
    return events.order_market_events(trades, prices, copy_order=["file_position"])


def market_hourly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the events into hourly snapshots of each instrument's latest values."""
    return events.build_hourly_snapshots(*_read_feeds(spark, data_dir))


def trade_cost_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's hourly volume and trade cost, measured as distance from the mid price."""
    return events.compute_hourly_trade_costs(*_read_feeds(spark, data_dir))


def market_fill_daily_increments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply daily deliveries to the persisted forward-filled event table, correcting rows affected by late events.

    Deliveries already applied to the table under `root` are skipped, so the job is idempotent and can run daily.
    """
    trades, prices = _read_feeds(spark, data_dir)
    table = ForwardFilledEventTable(
        spark, f"{root or new_scratch_path(spark, 'market')}/filled_events"
    )
    is_new = ~F.col("feed_date").isin(
        [date.fromisoformat(day) for day in table.deliveries()]
    )
    table.apply(
        trades.filter(is_new), prices.filter(is_new), delivery=F.col("feed_date")
    )
    return table.read()


def stream_market_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream new files from both feeds to update each instrument's latest known values."""
    root = root or new_scratch_path(spark, "market-state")
    finish(
        start_market_state_stream(
            stream_table(spark, data_dir, "trades"),
            stream_table(spark, data_dir, "prices"),
            root,
        )
    )
    return get_state_table(spark, root).read()
