"""Readers for folders of CSV and JSON files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.text import is_full_match, quoted
from tidewater.functions.times import parse_date

# Candidate kinds for schema inference, narrowest first, mapped to their Spark types.
SPARK_TYPE_BY_KIND = {
    "integer": "bigint",
    "number": "double",
    "date": "date",
    "text": "string",
}

PROFILE_SCHEMA = "column_name string, column_no int, inferred_kind string, value_count bigint, missing_count bigint"

_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity"


class ColumnProfile(NamedTuple):
    """The inferred type and the non-null and null counts of a CSV column."""

    column_name: str
    column_no: int
    inferred_kind: str
    value_count: int
    missing_count: int


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    header: bool,
    line_breaks: bool,
):
    # Spark detects the line separator from a file's first line break, even a quoted one, and normalizes all matching
    # line breaks. Auto-detection is only safe when the file has a header row.
    reader = spark.read.options(escape='"', enforceSchema=False, mode="FAILFAST")
    return reader.csv(
        path,
        schema,
        header=header,
        multiLine=line_breaks,
        lineSep=None if header else "\n",
    )


def _build_type_checks(column: Column) -> dict[str, Column]:
    return {
        "integer": is_full_match(column, r"[+-]?\d+")
        & column.try_cast("bigint").isNotNull(),
        "number": is_full_match(column, _NUMBER_PATTERN),
        "date": parse_date(column).isNotNull(),
    }


def profile_columns(df: DataFrame) -> list[ColumnProfile]:
    """Infer the narrowest type that matches all non-empty values of each string column, in a single full scan."""
    values_df = df.select(
        F.posexplode(F.array(*map(quoted, df.columns))).alias("place", "field")
    )
    stats_df = values_df.groupBy("place").agg(
        F.count("*").alias("rows"),
        F.count("field").alias("text"),
        *(
            F.count_if(condition).alias(kind)
            for kind, condition in _build_type_checks(F.col("field")).items()
        ),
    )
    profiles = [
        ColumnProfile(name, index, "text", 0, 0)
        for index, name in enumerate(df.columns)
    ]
    for stats in stats_df.collect():
        kind = (
            next(kind for kind in SPARK_TYPE_BY_KIND if stats[kind] == stats.text)
            if stats.text
            else "text"
        )
        profiles[stats.place] = profiles[stats.place]._replace(
            inferred_kind=kind,
            value_count=stats.text,
            missing_count=stats.rows - stats.text,
        )
    return profiles


def infer_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> tuple[DataFrame, list[ColumnProfile]]:
    """Read CSV files with headers, infer the schema, and return the typed DataFrame and its column profiles."""
    raw_df = _read_csv(spark, path, None, True, line_breaks)
    profiles = profile_columns(raw_df)
    casts = (
        f"CAST({quoted(name)} AS {SPARK_TYPE_BY_KIND[kind]}) AS {quoted(name)}"
        for name, _, kind, _, _ in profiles
    )
    return raw_df.selectExpr(*casts), profiles


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Read UTF-8 CSV files with quotes escaped by doubling, regardless of file extension. Empty fields become null.

    Types are inferred unless `schema` is provided. A malformed record or mismatched header fails the read.
    `line_breaks` allows newlines in quoted fields; disable it when there are none so that large files are splittable.
    """
    if schema is None and not header:
        raise ValueError("CSV files without a header need a schema")
    if schema is None:
        return infer_csv(spark, path, line_breaks)[0]
    return _read_csv(spark, path, schema, header, line_breaks)


def scan_json(spark: SparkSession, prefix: str, schema: StructType | str) -> DataFrame:
    """Recursively read all JSON Lines files under a prefix. A malformed record fails the read."""
    return spark.read.json(prefix, schema, recursiveFileLookup=True, mode="FAILFAST")
