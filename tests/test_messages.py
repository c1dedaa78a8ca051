"""Tests for the message topic pipeline. The corrupt payloads are synthetic."""

import gzip
import json
from bisect import bisect_left, bisect_right
from itertools import count
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    assert_rows,
    dirtiest_data,
    read_csv_records,
    run_sql,
    create_table_df,
    utc,
)
from tidewater.plans.messages import archive, delivery, hourly, jobs, sql
from tidewater.plans.messages.payloads import parse_messages
from tidewater.streaming.messages import resolve_source_options, stream_messages
from tidewater.streaming.sinks import finish

LONG_NUMBER = "12345678901234567890.123"


def at(time_of_day):
    return utc(f"2024-01-01 {time_of_day}")


def payload(time_of_day, col3):
    return json.dumps(
        {"col3": col3, "timestamp": f"2024-01-01T{time_of_day}:00Z"}
    ).encode()


@pytest.fixture
def messages(spark):
    offsets = count()

    def create_messages_df(*values, msg_time=at("00:00:00.0019")):
        metadata = {"msg_partition": 3, "msg_time": msg_time}
        return create_table_df(
            spark,
            "broker_messages",
            [{"msg_offset": next(offsets), "msg_value": v, **metadata} for v in values],
        )

    return create_messages_df


def test_parse_messages_classifies_invalid_payloads(messages):
    null_fields = (None, None, None, None)
    cases = {
        None: ("no_value", *null_fields),
        b'{"col1":"\xf6"}': ("bad_encoding", *null_fields),
        b"": ("bad_json", *null_fields),
        b'{"col1":"a","col3":1': ("bad_json", *null_fields),
        b'[{"col1":"a"}]': ("bad_json", *null_fields),
        b'{"col1":"a"},{"_end":1}]} junk': ("bad_json", *null_fields),
        b'{"col1":"a","col3":{"a":1,"a":2}}': ("parsed", "a", None, None, None),
        b'{"col1":"1.0E5 \\" 7","col2":12345678901234567890.123}': (
            "parsed",
            '1.0E5 " 7',
            LONG_NUMBER,
            None,
            None,
        ),
        b'{"COL1":"a","col3":"17","timestamp":1704103200}': ("parsed", *null_fields),
        b'{"col3":2147483648,"col2":{"a": [true]},"col1":5}': (
            "parsed",
            "5",
            '{"a":[true]}',
            None,
            None,
        ),
        b'{"col3":-2147483648,"timestamp":"2024-01-01T12:00:00+02:00"}': (
            "parsed",
            None,
            None,
            -(2**31),
            at("10:00"),
        ),
    }
    assert_rows(
        parse_messages(messages(*cases)).select(
            "parse_status", "col1", "col2", "col3", "event_time"
        ),
        cases.values(),
    )


def test_hourly_windows_emit_once_and_drop_late_data_only_after_closing(
    spark, root, messages
):
    def append_and_run_stream(*values):
        if values:
            messages(*values).write.mode("append").parquet(f"{root}/in")
        finish(
            hourly.start_hourly_sums(
                spark,
                "parquet",
                {"path": f"{root}/in"},
                f"{root}/out",
                f"{root}/at",
                None,
            )
        )
        return hourly.read_hourly_sums(spark, f"{root}/out").select(
            "window_start", "sum_col3"
        )

    assert_rows(
        append_and_run_stream(payload("10:10", 1), payload("11:30", 2), b"junk", None),
        [],
    )
    assert_rows(
        append_and_run_stream(payload("10:20", 4), payload("12:05", None)),
        [(at("10:00"), 5)],
    )
    closed_windows = [(at("10:00"), 5), (at("11:00"), 2), (at("12:00"), None)]
    assert_rows(
        append_and_run_stream(payload("10:40", 16), payload("14:00", 32)),
        closed_windows,
    )

    files = set(Path(root, "out").glob("*.json.gz"))
    assert_rows(append_and_run_stream(), closed_windows)
    assert set(Path(root, "out").glob("*.json.gz")) == files
    records = [
        json.loads(line)
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    field_names = [(list(record), list(record["window"])) for record in records]
    assert field_names == [(["window", "sum_col3"], ["start", "end"])] * 3


def test_hourly_sums_support_pre_epoch_events_from_orc_source(spark, root, messages):
    times = [
        "1969-12-31T23:30:00Z",
        "1969-12-31T23:59:59Z",
        "1900-01-01T00:00:00Z",
        "2024-01-01T00:00:00Z",
    ]
    messages(
        *(json.dumps({"col3": 2, "timestamp": time}).encode() for time in times)
    ).write.orc(f"{root}/in")
    sums_df = jobs.stream_hourly_sums(
        spark, "unused", root, source="orc", options=[f"path={root}/in"]
    )
    last_window = utc("1969-12-31 23:00"), utc("1970-01-01")
    assert_rows(
        sums_df, [(*last_window, 4), (utc("1900-01-01"), utc("1900-01-01 01:00"), 2)]
    )


def test_archive_resumes_and_quarantines_non_text_payloads(spark, root, messages):
    def append_and_run_stream(*values):
        messages(*values).write.mode("append").parquet(f"{root}/in")
        finish(
            *archive.start_archive(
                stream_messages(
                    spark, "parquet", {"path": f"{root}/in"}, intake_limit=2
                ),
                root,
            )
        )

    append_and_run_stream(None, b"\xff")
    assert archive.read_archive(spark, root).isEmpty()
    texts = [' a,"b"\\\r\n ', "", "é"]
    append_and_run_stream(texts[0].encode())
    append_and_run_stream(*(text.encode() for text in texts[1:]))
    expected = [
        (offset, 1_704_067_200_001, text) for offset, text in enumerate(texts, start=2)
    ]
    assert_rows(
        archive.read_archive(spark, root), [(3, *record) for record in expected]
    )
    assert sorted(read_csv_records(f"{root}/records/msg_partition=3")) == [
        list(map(str, record)) for record in expected
    ]
    assert_rows(
        archive.read_quarantined_messages(spark, root).select(
            "msg_offset", "msg_value"
        ),
        [(0, None), (1, b"\xff")],
    )


def test_kafka_source_defaults_to_earliest_offsets_and_merges_options():
    options = resolve_source_options(
        "kafka",
        {"subscribe": "signals", "kafka.security.protocol": "SSL"},
        intake_limit=1_000,
    )
    assert options == {
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "2000000",
        "maxOffsetsPerTrigger": "1000",
        "subscribe": "signals",
        "kafka.security.protocol": "SSL",
    }


def test_kafka_columns_map_to_stored_message_schema(spark, messages):
    stored_df = messages(b"text")
    kafka_df = stored_df.selectExpr(
        "msg_key AS key",
        "msg_value AS value",
        "'signals' AS topic",
        "msg_partition AS partition",
        "msg_offset AS offset",
        "msg_time AS timestamp",
    )
    mock_spark = mock.Mock()
    mock_spark.readStream.format().options().load.return_value = kafka_df
    renamed_df = stream_messages(mock_spark, "kafka", {"subscribe": "signals"})
    assert (renamed_df.dtypes, renamed_df.collect()) == (
        stored_df.dtypes,
        stored_df.collect(),
    )


def test_late_message_detection_uses_watermark_from_earlier_triggers_only(messages):
    first_df = messages(payload("12:00", 1), payload("05:00", 2), msg_time=at("12:10"))
    later_df = messages(
        payload("10:59", 3),
        payload("11:00", 4),
        payload("20:00", 5),
        msg_time=at("15:00"),
    )
    assert_rows(
        delivery.find_late_messages(first_df.union(later_df)),
        [(3, 2, at("10:59"), at("10:00"), at("11:00"), 3)],
    )


def test_delay_quantiles_are_within_rank_error_bounds(spark):
    exact_delays = {
        day["arrival_date"]: day["delays"]
        for day in run_sql(sql.EXACT_DAILY_DELAYS, dirtiest_data()).to_pylist()
    }
    daily_stats = jobs.message_delay_quantiles(spark, dirtiest_data()).collect()
    assert {day.arrival_date for day in daily_stats} == set(exact_delays)
    for day in daily_stats:
        delays = exact_delays[day.arrival_date]
        assert (day.message_count, day.over_one_hour) == (
            len(delays),
            sum(delay > 3_600_000 for delay in delays),
        )
        rank_tolerance = 0.002 * len(delays) + 1
        for quantile, estimate in (
            (0.5, day.p50_ms),
            (0.95, day.p95_ms),
            (0.99, day.p99_ms),
        ):
            assert estimate in delays
            first_rank = bisect_left(delays, estimate) + 1
            last_rank = bisect_right(delays, estimate)
            assert (
                first_rank - rank_tolerance
                <= quantile * len(delays)
                <= last_rank + rank_tolerance
            )
