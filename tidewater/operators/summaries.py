"""Collect small table summaries to the driver as Python values. All results are bounded in size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tidewater.sources.literal import collect_at_most

MAX_DISTINCT_VALUES = 100_000


def distinct_values(
    df: DataFrame, column: Column | str, limit: int = MAX_DISTINCT_VALUES
) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, e.g. delivery dates or class labels."""
    values = df.select(column).toDF("value").distinct().dropna()
    return sorted(
        row.value for row in collect_at_most(values, limit, "distinct values")
    )


def head_rows(df: DataFrame, order: Sequence[str], limit: int = 10) -> list[dict]:
    """Return the first `limit` rows in `order` as dicts, for reporting."""
    return [row.asDict() for row in df.orderBy(*order).limit(limit).collect()]
