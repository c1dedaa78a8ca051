"""Operators that select, align and reshape columns. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from tidewater.functions.numbers import nan_to_null
from tidewater.functions.text import quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter on it, but does not inline generator output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def drop_matching_columns(
    df: DataFrame, names: Sequence[str], substrings: Sequence[str] = ()
) -> DataFrame:
    """Drop the named columns, which must exist, and any whose name contains one of `substrings` (case-sensitive)."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise KeyError(f"columns to drop are missing: {', '.join(missing_cols)}")
    remaining_cols = (
        name
        for name in df.columns
        if name not in names and not any(s in name for s in substrings)
    )
    return df.select(*map(quoted, remaining_cols))


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns that have one of the given types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = columns_of_type(df, FloatType, DoubleType)
    return df.withColumns(
        {name: nan_to_null(F.col(quoted(name))) for name in float_cols}
    )


def count_non_missing(df: DataFrame, ignore: Sequence[str] = ()) -> Column:
    """Count the non-missing values in each row. Null and NaN are missing; empty strings and 0 are not."""
    float_cols = columns_of_type(df, FloatType, DoubleType)
    exprs = (
        f"nanvl({quoted(n)}, NULL)" if n in float_cols else quoted(n)
        for n in df.columns
        if n not in ignore
    )
    return F.expr(" + ".join(["0", *(f"int({expr} IS NOT NULL)" for expr in exprs)]))


def drop_empty_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows in which every column outside `ignore` is null or NaN."""
    return df.filter(count_non_missing(df, ignore) > 0)


def align_to_schema(df: DataFrame, schema: StructType, fill: object = 0) -> DataFrame:
    """Cast and reorder columns to match `schema`, dropping extra columns and filling missing ones with `fill`."""
    sources = (
        (F.col(quoted(field.name)) if field.name in df.columns else F.lit(fill), field)
        for field in schema
    )
    return df.select(
        *(source.cast(field.dataType).alias(field.name) for source, field in sources)
    )


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into columns named by their path. Arrays and maps are left intact."""

    def iter_leaf_paths(
        struct: StructType, path: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in struct:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*path, field.name))
            else:
                yield (*path, field.name)

    paths = iter_leaf_paths(df.schema, ())
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(separator.join(path))}"
            for path in paths
        )
    )
