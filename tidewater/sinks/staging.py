"""Warehouse-style bulk loads from CSV files into staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidewater.sources.files import PROFILE_SCHEMA, infer_csv, scan_csv
from tidewater.sources.literal import create_dataframe
from tidewater.storage.tables import StoredTable


def truncate_and_load(
    staging_table: StoredTable, csv_folder: str, schema: StructType | str
) -> DataFrame:
    """Create or overwrite the staging table from a folder of CSV files with headers and return its contents."""
    return staging_table.replace(
        scan_csv(staging_table.spark, csv_folder, schema)
    ).read()


def load_with_inferred_schema(staging_table: StoredTable, csv_folder: str) -> DataFrame:
    """Like `truncate_and_load`, but infer the schema and return the column profiles."""
    df, profiles = infer_csv(staging_table.spark, csv_folder)
    staging_table.replace(df)
    return create_dataframe(staging_table.spark, profiles, PROFILE_SCHEMA)
