"""Stream the trade and price feeds to publish each instrument's latest known values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.timeseries import has_key_and_timestamp, latest_non_null_struct
from tidewater.plans.market.events import (
    INSTRUMENT,
    TIEBREAK,
    TIME,
    VALUE_COLUMNS,
    union_feeds,
)
from tidewater.storage.tables import KeyedTable
from tidewater.streaming.sinks import stream_to_keyed_table

_STATE_SCHEMA = "id bigint, last_ts_ms bigint, " + ", ".join(
    f"{name} double" for name in VALUE_COLUMNS
)


def compute_instrument_state(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each instrument's last event time and latest non-null values from batch or streaming input.

    Each value is tracked with its event time, so a late or duplicate event cannot overwrite a newer one. The
    state is one row per instrument and needs no watermark.
    """
    events = union_feeds(trades, prices).filter(has_key_and_timestamp(INSTRUMENT, TIME))
    latest_values = (
        latest_non_null_struct(name, TIME, TIEBREAK) for name in VALUE_COLUMNS
    )
    state = events.groupBy(*INSTRUMENT).agg(
        F.max(TIME).alias("last_ts_ms"), *latest_values
    )
    return state.selectExpr(
        *INSTRUMENT,
        "last_ts_ms",
        *(f"{name}.value AS {name}" for name in VALUE_COLUMNS),
    )


def get_state_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table that `start_market_state_stream` maintains under `root`."""
    return KeyedTable(spark, f"{root}/instruments", INSTRUMENT, _STATE_SCHEMA)


def start_market_state_stream(
    trades: DataFrame, prices: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the changed instruments after each micro-batch, resuming from its checkpoint."""
    table = get_state_table(trades.sparkSession, root)
    return stream_to_keyed_table(
        compute_instrument_state(trades, prices),
        table,
        f"{root}/progress",
        trigger_interval,
    )
