"""Filter tables by time using simple range predicates that are pushed down to the Parquet scan."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import as_instant, utc_date
from tidewater.operators.summaries import distinct_values


def filter_date_range(
    df: DataFrame, ts: str, start_date: date, end_date: date
) -> DataFrame:
    """Return the rows whose UTC date is between `start_date` (inclusive) and `end_date` (exclusive)."""
    start, end = (datetime.combine(day, time(), UTC) for day in (start_date, end_date))
    return df.filter((F.col(ts) >= start) & (F.col(ts) < end))


def split_by_month(df: DataFrame, ts: str) -> dict[str, DataFrame]:
    """Return one DataFrame per UTC month in `ts`, keyed by yyyy-MM in ascending order. `ts` must not be null."""
    months = distinct_values(df, F.trunc(utc_date(F.col(ts)), "month"))
    return {
        f"{day:%Y-%m}": filter_date_range(
            df, ts, day, (day + timedelta(days=31)).replace(day=1)
        )
        for day in months
    }


def filter_since_watermark(
    df: DataFrame, ts: str, watermark: datetime | str, overlap_seconds: int
) -> DataFrame:
    """Return the rows at or after `watermark` minus `overlap_seconds`."""
    return df.filter(
        F.col(ts) >= as_instant(watermark) - timedelta(seconds=overlap_seconds)
    )
