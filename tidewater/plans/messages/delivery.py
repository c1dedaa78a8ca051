"""Audit delivery issues that the hourly stream does not report: late messages, offset gaps and delays."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import (
    MILLIS_PER_HOUR,
    SECONDS_PER_HOUR,
    hour_start,
    shift_time,
    utc_date,
)
from tidewater.operators.ranges import GroupRanges, RunningAggregate
from tidewater.plans.messages.hourly import ALLOWED_LATENESS_SECONDS
from tidewater.plans.messages.payloads import parse_messages_with_event_time
from tidewater.sources.literal import collect_at_most, create_dataframe
from tidewater.storage.scratch import materialize

# More than a century of hourly triggers.
MAX_TRIGGERS = 1_000_000

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def find_late_messages(messages: DataFrame) -> DataFrame:
    """Find messages whose window had already closed when read by a stream that triggers on the hour.

    A trigger's watermark depends only on the maximum event time of each earlier trigger. That is one row per hour
    of the log, so the watermarks are computed once and broadcast, and the messages are never shuffled.
    """
    trigger = F.unix_seconds(hour_start(F.col("msg_time"))).alias("trigger")
    parsed = materialize(
        parse_messages_with_event_time(messages).select(
            "msg_partition", "msg_offset", "event_time", "col3", trigger
        )
    )
    max_event_times = parsed.groupBy("trigger").agg(
        F.expr("max(unix_micros(event_time)) AS micros")
    )
    triggers = sorted(
        collect_at_most(max_event_times, MAX_TRIGGERS, "hours with messages")
    )
    prior_max_times = zip(
        (row.trigger for row in triggers[1:]),
        accumulate((row.micros for row in triggers), max),
    )
    watermarks = create_dataframe(
        messages.sparkSession, prior_max_times, "trigger bigint, micros bigint"
    ).select(
        "trigger",
        shift_time(F.timestamp_micros("micros"), -ALLOWED_LATENESS_SECONDS).alias(
            "watermark"
        ),
    )
    return (
        parsed.join(F.broadcast(watermarks), "trigger")
        .withColumn("window_start", hour_start(F.col("event_time")))
        .filter(
            shift_time(F.col("window_start"), SECONDS_PER_HOUR) <= F.col("watermark")
        )
        .select(
            "msg_partition",
            "msg_offset",
            "event_time",
            "window_start",
            "watermark",
            "col3",
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets in each partition, with the message timestamps before and after each gap."""
    offsets = messages.select("msg_partition", "msg_offset", "msg_time")
    ranges = GroupRanges(offsets, ["msg_partition"], ["msg_offset"])
    offsets_with_next = ranges.after(
        ranges.assign(offsets),
        {"next": RunningAggregate("min", "struct(msg_offset, msg_time)")},
    )
    return offsets_with_next.filter("next.msg_offset - 1 > msg_offset").selectExpr(
        "msg_partition",
        "msg_offset + 1 AS first_missing",
        "next.msg_offset - 1 AS last_missing",
        "next.msg_offset - 1 - msg_offset AS missing_count",
        "msg_time AS time_before",
        "next.msg_time AS time_after",
    )


def compute_daily_delay_stats(messages: DataFrame) -> DataFrame:
    """Compute exact counts and approximate quantiles of event-to-broker delay in milliseconds per arrival date."""
    delay_micros = "unix_micros(msg_time) - unix_micros(event_time)"
    delays = parse_messages_with_event_time(messages).select(
        utc_date(F.col("msg_time")).alias("arrival_date"),
        F.expr(f"({delay_micros} - pmod({delay_micros}, 1000)) DIV 1000 AS delay"),
    )
    daily_stats = delays.groupBy("arrival_date").agg(
        F.count("*").alias("message_count"),
        F.expr(f"count_if(delay > {MILLIS_PER_HOUR}) AS over_one_hour"),
        F.expr(
            f"approx_percentile(delay, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY}) AS found"
        ),
    )
    return daily_stats.selectExpr(
        "* EXCEPT (found)",
        "found[0] AS p50_ms",
        "found[1] AS p95_ms",
        "found[2] AS p99_ms",
    )
