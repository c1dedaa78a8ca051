"""Timestamp parsing, formatting and bucketing. All functions use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.numbers import floor_to_multiple
from tidewater.functions.text import is_full_match

SECONDS_PER_HOUR = 3_600
MILLIS_PER_HOUR = SECONDS_PER_HOUR * 1_000
MICROS_PER_SECOND = 1_000_000

# Preserves full timestamp precision in CSV and JSON files; Spark's default format drops microseconds.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_LOCAL_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_ZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
# Captures year, month, day, hour, minute, second, fraction and zone. Separators must be all present or all absent.
_ISO_PARTS_PATTERN = (
    rf"\A(?=(?:{_DATE_PATTERN}T\d\d:\d\d(?!\d)|\d{{8}}T\d{{4}}(?!:)))"
    rf"(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?({_ISO_ZONE_PATTERN})?\z"
)


def as_instant(moment: datetime | str) -> datetime:
    """A parameter such as '2024-06-01 00:00:00', with or without a fraction, as a UTC datetime."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return (
        parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)
    )


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for jobs that record run timestamps."""
    return datetime.now(UTC)


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null for invalid input."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse the timestamp formats used by warehouses and reporting services as UTC.

    Accepts `yyyy-MM-dd HH:mm:ss` and `yyyy-MM-dd'T'HH:mm:ss'Z'`, each with up to six fractional digits, and
    `MM/dd/yyyy`. Any other input, such as a padded string or an invalid date, returns null.
    """
    iso = (
        F.when(is_full_match(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"), text)
        .when(
            is_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            is_full_match(text, r"\d\d/\d\d/\d{4}"),
            F.regexp_replace(text, "(..)/(..)/(.+)", "$3-$1-$2T00:00:00Z"),
        )
    )
    return iso.try_cast("timestamp")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time in basic or extended format.

    The UTC offset is applied if present; otherwise UTC is assumed. Seconds are optional, and the decimal separator
    may be a period or a comma.
    """

    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_PARTS_PATTERN, group), F.lit("")),
            F.lit(default),
        )

    minute_prefix = F.regexp_replace(text, _ISO_PARTS_PATTERN, "$1-$2-$3T$4:$5:")
    normalized = (
        F.when(
            is_full_match(text, f"{_ISO_LOCAL_PATTERN}(?:{_ISO_ZONE_PATTERN})"), text
        )
        .when(is_full_match(text, _ISO_LOCAL_PATTERN), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_ISO_PARTS_PATTERN),
            F.concat(
                minute_prefix,
                extract_group(6, "00"),
                F.lit("."),
                extract_group(7, "0"),
                extract_group(8, "Z"),
            ),
        )
    )
    return normalized.try_cast("timestamp")


def _to_utc_ntz(instant: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_date(instant: Column) -> Column:
    """Extract the UTC date from a timestamp."""
    return _to_utc_ntz(instant).cast("date")


def utc_hour(instant: Column) -> Column:
    """Extract the UTC hour (0-23) from a timestamp."""
    return F.hour(_to_utc_ntz(instant))


def utc_month(instant: Column) -> Column:
    """Format a timestamp as its UTC year and month, e.g. 2024-06."""
    return F.substring(utc_date(instant).cast("string"), 1, len("yyyy-MM"))


def format_timestamp(instant: Column) -> Column:
    """The instant to the second, written like 1990-01-01T00:00:00Z."""
    truncated = F.substring_index(_to_utc_ntz(instant).cast("string"), ".", 1)
    return F.concat(F.translate(truncated, " ", "T"), F.lit("Z"))


def epoch_millis(instant: Column) -> Column:
    """Return epoch milliseconds truncated to whole seconds, so the result is always a multiple of 1,000."""
    return F.unix_seconds(instant) * 1_000


def shift_time(instant: Column, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds(instant), SECONDS_PER_HOUR)
    )
