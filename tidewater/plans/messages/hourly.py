"""Hourly sums of the messages' count field (`col3`), as a stream and as a batch backfill."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.times import SECONDS_PER_HOUR, shift_time
from tidewater.operators.columns import flatten_structs
from tidewater.operators.timeseries import tumbling_sum
from tidewater.plans.messages.payloads import parse_messages_with_event_time
from tidewater.session import changed_settings
from tidewater.streaming.messages import stream_messages
from tidewater.streaming.sinks import stream_to_json

ALLOWED_LATENESS_SECONDS = SECONDS_PER_HOUR

# Messages are aggregated map-side, so the state is one row per open window regardless of message volume. Every
# state partition writes files on every trigger, so additional partitions only add overhead.
_STATE_PARTITIONS = 2

# Spark's watermark starts at the Unix epoch and drops older events, so the stream shifts times forward by 2,000 years.
_SHIFT_SECONDS = 2_000 * 365 * 24 * SECONDS_PER_HOUR

_OUTPUT_SCHEMA = "window struct<start: timestamp, end: timestamp>, sum_col3 bigint"


def start_hourly_sums(
    spark: SparkSession,
    source: str,
    options: Mapping[str, str],
    output_path: str,
    checkpoint_path: str,
    every: str | None = "1 hour",
    rate_limit: int | None = None,
) -> StreamingQuery:
    """Sum `col3` over hourly event-time windows and append each closed window to `output_path` as gzipped JSON.

    A window closes once a message one hour past its end has been seen; messages for it that arrive later are dropped.

    `source`, `options` and `rate_limit` are passed to `stream_messages`. `every` is the trigger interval; if None,
    the stream processes the available data and stops. In both cases it resumes from `checkpoint_path`.
    """
    messages = parse_messages_with_event_time(
        stream_messages(spark, source, options, rate_limit)
    )
    shifted = messages.select(
        shift_time(F.col("event_time"), _SHIFT_SECONDS).alias("shifted_time"), "col3"
    )
    watermarked = shifted.withWatermark(
        "shifted_time", f"{ALLOWED_LATENESS_SECONDS} seconds"
    )
    bounds = (
        shift_time(F.col("window")[bound], -_SHIFT_SECONDS).alias(bound)
        for bound in ("start", "end")
    )
    sums = tumbling_sum(watermarked, "shifted_time", "col3").select(
        F.struct(*bounds).alias("window"), "sum_col3"
    )
    with changed_settings(
        spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        return stream_to_json(sums, output_path, checkpoint_path, every)


def read_hourly_sums(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the closed hourly windows written by the stream."""
    return flatten_structs(spark.read.json(output_path, _OUTPUT_SCHEMA), separator="_")


def backfill_hourly_sums(messages: DataFrame) -> DataFrame:
    """Compute hourly sums over the full stored log in batch, dropping no late messages and emitting every window."""
    sums = tumbling_sum(parse_messages_with_event_time(messages), "event_time", "col3")
    return flatten_structs(
        sums.selectExpr("window", "row_count AS message_count", "sum_col3"),
        separator="_",
    )
