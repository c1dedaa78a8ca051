"""Parse raw message payloads. Supports batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_values import (
    json_integer,
    parse_object,
    quote_numbers,
    with_parsed_json,
)
from tidewater.functions.text import decode_utf8, is_full_match
from tidewater.functions.times import parse_iso_timestamp
from tidewater.operators.columns import with_column_computed_once

# JSON payload schema: signal type, sender, 32-bit count and ISO 8601 event time.
PAYLOAD_FIELDS = "col1: string, col2: string, col3: variant, timestamp: string"

_PARSE_STATUS_EXPR = """
    CASE WHEN _payload IS NOT NULL THEN 'parsed'
         WHEN msg_value IS NULL THEN 'no_value'
         WHEN is_valid_utf8(msg_value) THEN 'bad_json'
         ELSE 'bad_encoding' END"""


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add `parse_status`, `col1`, `col2`, `col3` and `event_time`, nulling only the missing or mistyped fields."""
    text = decode_utf8(F.col("msg_value"))
    parsed = with_parsed_json(messages, "_payload", parse_object(text, PAYLOAD_FIELDS))
    return with_column_computed_once(
        parsed, "event_time", parse_iso_timestamp(F.col("_payload.timestamp"))
    ).select(
        *messages.columns,
        F.expr(_PARSE_STATUS_EXPR).alias("parse_status"),
        *(
            _extract_full_precision_field(text, name).alias(name)
            for name in ("col1", "col2")
        ),
        json_integer(F.col("_payload.col3")).try_cast("int").alias("col3"),
        "event_time",
    )


def _extract_full_precision_field(text: Column, name: str) -> Column:
    """Extract a field as text. Spark parses decimals as doubles, so re-read any that may have lost precision verbatim."""
    parsed_value = F.col("_payload")[name]
    raw_value = F.from_json(quote_numbers(text), f"{name} string")[name]
    return F.when(
        is_full_match(parsed_value, r"-?(?:\d\.\d+E-?\d+|[\d.]{16,})"), raw_value
    ).otherwise(parsed_value)


def parse_messages_with_event_time(messages: DataFrame) -> DataFrame:
    """Parse messages and drop those without a valid event time, which cannot be assigned to a window."""
    return parse_messages(messages).filter("event_time IS NOT NULL")
