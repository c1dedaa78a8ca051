"""Jobs over the stored message log `broker_messages`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.text import parse_key_value_pairs
from tidewater.plans.messages import archive, delivery, hourly
from tidewater.plans.messages.payloads import parse_messages
from tidewater.sources.tables import ensure_min_parallelism, read_table, get_stream_path
from tidewater.storage.scratch import new_scratch_path
from tidewater.streaming.messages import stream_messages
from tidewater.streaming.sinks import finish

_MESSAGES_TABLE = "broker_messages"


def _read_repartitioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, _MESSAGES_TABLE))


def _build_source_options(
    data_dir: str, source: str, options: Sequence[str]
) -> dict[str, str]:
    default_options = (
        {}
        if source == "kafka"
        else {"path": get_stream_path(data_dir, _MESSAGES_TABLE)}
    )
    return default_options | parse_key_value_pairs(options)


def stream_hourly_sums(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source: str = "parquet",
    options: Sequence[str] = (),
) -> DataFrame:
    """Stream the log, sum the counts per hour with one hour of allowed lateness, and write each closed window.

    To read from a broker instead, set `source` to 'kafka' and pass each of its options as NAME=VALUE.
    """
    root = root or new_scratch_path(spark, "hourly-sums")
    source_options = _build_source_options(data_dir, source, options)
    finish(
        hourly.start_hourly_sums(
            spark,
            source,
            source_options,
            f"{root}/sums",
            f"{root}/progress",
            every=None,
        )
    )
    return hourly.read_hourly_sums(spark, f"{root}/sums")


def stream_archive_csv(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source: str = "parquet",
    options: Sequence[str] = (),
) -> DataFrame:
    """Stream the log into a CSV archive of offset, timestamp and text, and return the archived records.

    To read from a broker instead, set `source` to 'kafka' and pass each of its options as NAME=VALUE.
    """
    root = root or new_scratch_path(spark, "message-archive")
    finish(
        *archive.start_archive(
            stream_messages(
                spark, source, _build_source_options(data_dir, source, options)
            ),
            root,
        )
    )
    return archive.read_archive(spark, root)


def message_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message and report its status: parsed, null value, invalid encoding or malformed JSON."""
    parsed = parse_messages(_read_repartitioned_messages(spark, data_dir))
    return parsed.select(
        "msg_partition",
        "msg_offset",
        "parse_status",
        "col1",
        "col2",
        "col3",
        "event_time",
    )


def hourly_sums_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the hourly sums in one batch, including the late messages and open windows that the stream omits."""
    return hourly.backfill_hourly_sums(_read_repartitioned_messages(spark, data_dir))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that an hourly stream drops because their window had already closed."""
    return delivery.find_late_messages(_read_repartitioned_messages(spark, data_dir))


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offsets that a consumer silently skips when configured to tolerate data loss."""
    return delivery.find_offset_gaps(read_table(spark, data_dir, _MESSAGES_TABLE))


def message_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily message delay quantiles to assess whether one hour of allowed lateness is enough."""
    return delivery.compute_daily_delay_stats(
        _read_repartitioned_messages(spark, data_dir)
    )
