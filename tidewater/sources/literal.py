"""Helpers for creating small DataFrames from Python values and collecting results with a row limit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_schema(schema: StructType | str) -> StructType:
    """Accept a schema as a `StructType` or as DDL text such as 'id bigint, name string'."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows with an explicit schema.

    The rows are transferred via Arrow, so Spark knows their exact size and needs no Python worker to read them.
    """
    spark_schema = as_schema(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as a vocabulary. Raise instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit:,} {description}")
    return rows
