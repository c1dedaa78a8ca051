"""Helpers for comparing Spark results with DuckDB and with plain Python."""

import csv
import json
import math
import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest

from tidewater.functions.times import as_instant
from tidewater.session import get_session
from tidewater.sources.literal import as_schema, create_dataframe
from tidewater.sources.tables import SCHEMAS

utc = as_instant


def create_local_session(folder):
    spark = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "5",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def dirtiest_data():
    """Return the path of the dataset with extra nulls and duplicates, falling back to sf0.01 if it is absent."""
    return data_dir("odd" if os.path.isdir(data_dir("odd")) else "sf0.01")


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = os.path.join(folder, f"{name}.parquet")
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    """Build a sort key that compares non-float values first, so that rounding errors do not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def collect_rows(df):
    """Collect a DataFrame as tuples, with timestamps in UTC."""
    return _to_tuples(df.toArrow())


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that `df` has exactly the expected rows in any order, comparing floats within `tolerance`."""
    actual = _to_tuples(df if isinstance(df, pa.Table) else df.toArrow())
    expected = [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(
                    a, b, rel_tol=tolerance, abs_tol=tolerance
                ), f"{actual_row} instead of {expected_row}"
            else:
                assert a == b, f"{actual_row} instead of {expected_row}"


def _type_name(data_type):
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def assert_matches_sql(df, sql, folder):
    """The result has the columns, types and rows that DuckDB gives for the SQL over the same tables."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_rows(actual, _to_tuples(expected))


def create_table_df(spark, name, records):
    """Create a DataFrame from dictionaries using the named table's schema. Missing columns are null."""
    schema = as_schema(SCHEMAS[name])
    return create_dataframe(
        spark,
        [[record.get(column) for column in schema.names] for record in records],
        schema,
    )


def write_tables(spark, folder, **tables):
    """Write test tables as Parquet in the layout that the jobs read, and return the folder."""
    for name, records in tables.items():
        create_table_df(spark, name, records).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def read_json(*path_parts):
    with open(os.path.join(*path_parts), encoding="utf-8") as file:
        return json.load(file)


def read_csv_records(folder):
    """Read all records, including headers, from the CSV files under `folder` using Python's csv module."""
    records = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            records += csv.reader(file)
    return records


@contextmanager
def stopping_at(owner, method, when=lambda *args, **kwargs: True):
    """Simulate a job interruption by patching a method to raise, and assert that the block fails with that error."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise InterruptedError("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
