"""Schema discovery and drift detection for the API collections, without relying on a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import last_segment
from tidewater.operators.envelopes import parse_envelopes, explode_records
from tidewater.operators.flatten import extract_leaf_fields, infer_record_schemas
from tidewater.sources.web_api import PAGE_QUERY, get_latest_attempts


def extract_collection_records(responses: DataFrame) -> DataFrame:
    """Return every `record` from each page's latest attempt, with its `collection`, extract, response and position."""
    pages = get_latest_attempts(
        responses.filter(F.col("request_path").contains(PAGE_QUERY))
    )
    collection_pages = pages.withColumn(
        "collection", last_segment(F.col("request_path"))
    )
    return explode_records(
        parse_envelopes(collection_pages), "collection", "extract_no", "response_id"
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count non-null values per extract, collection and flattened column, and flag each column's first appearance."""
    group_cols = ["extract_no", "collection"]
    schemas = infer_record_schemas(records, group_cols)
    totals = schemas.groupBy(*group_cols).agg(
        F.sum("record_count").alias("record_count")
    )
    # A field named "a.b" and a field "b" nested in "a" flatten to the same column, so deduplicate before counting.
    columns = extract_leaf_fields(schemas).selectExpr(
        *group_cols, "shape", "record_count", "array_join(path, '.') AS column_name"
    )
    return (
        columns.distinct()
        .groupBy(*group_cols, "column_name")
        .agg(F.sum("record_count").alias("filled_count"))
        .join(totals, group_cols)
        .selectExpr(
            "*",
            "extract_no = min(extract_no) OVER (PARTITION BY collection, column_name) AS is_new",
        )
    )
