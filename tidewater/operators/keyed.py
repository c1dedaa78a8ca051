"""Operators on keyed tables: deduplication, null-safe joins, change detection and lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidewater.functions.text import quoted
from tidewater.storage.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20
MAX_KEY_RANGES = 16
_KEY_BINS = 4_096


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order` values. Nulls sort lowest.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the shuffle.
    If `count_as` is set, a column of that name holds the key's input row count.
    """
    output_cols = [quoted(name) for name in df.columns]
    values = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    aggregates = [F.max_by(values, F.struct(*map(quoted, order))).alias("_latest")]
    if count_as:
        aggregates.append(F.count("*").alias(count_as))
        output_cols.append(count_as)
    return (
        df.groupBy(*map(quoted, keys))
        .agg(*aggregates)
        .select("*", "_latest.*")
        .select(*output_cols)
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality. Join keys appear once in the result."""
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    keys_match = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter for Parquet predicate pushdown that matches at least every value of `key` in `df`.

    Integer keys are covered by a few ranges, so a batch of new and very old keys does not scan everything in between.
    """
    key_col = F.col(quoted(key))
    min_key, max_key, has_null = df.agg(
        F.min(key_col), F.max(key_col), F.bool_or(key_col.isNull())
    ).first()
    bounds = [] if min_key is None else [min_key, max_key]
    if bounds and isinstance(df.schema[key].dataType, IntegralType):
        bins = df.filter(key_col.isNotNull()).groupBy(
            F.expr(f"{quoted(key)} DIV {(max_key - min_key) // _KEY_BINS + 1}")
        )
        bin_bounds = sorted(
            row[1:] for row in bins.agg(F.min(key_col), F.max(key_col)).collect()
        )
        gaps = sorted(
            ((prev[1], curr[0]) for prev, curr in pairwise(bin_bounds)),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = sorted(
            [*bounds, *(bound for gap in gaps[: MAX_KEY_RANGES - 1] for bound in gap)]
        )
    predicates = (
        key_col.between(low, high) for low, high in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, predicates, key_col.isNull() if has_null else F.lit(False))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if its measured size is within the limits.

    Spark overestimates the size of an aggregate and would shuffle the other side before learning the actual size.
    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    lookup = materialize(df)
    lengths = (
        F.sum(F.octet_length(quoted(name)))
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    )
    row_count, *text_bytes = lookup.agg(F.count("*"), *lengths).first()
    is_small = (
        row_count <= MAX_BROADCAST_ROWS
        and sum(filter(None, text_bytes)) <= MAX_BROADCAST_TEXT_BYTES
    )
    return F.broadcast(lookup) if is_small else lookup


def classify_changes(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    output_col: str = "action",
) -> DataFrame:
    """Label each staged row with the outcome of upserting it into the target: 'inserted', 'updated' or 'unchanged'.

    Both tables must be unique on `keys`. All other staged columns are compared with null-safe equality.
    """
    values = F.struct(
        *(quoted(column) for column in staged.columns if column not in keys)
    )
    existing = target.select(*map(quoted, keys), values.alias("_stored"))
    stored = F.col("_stored")
    action = (
        F.when(stored.isNull(), "inserted")
        .when(stored.eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    return (
        null_safe_join(staged, existing, keys, "left")
        .withColumn(output_col, action)
        .drop("_stored")
    )


def compare_counts(
    before: DataFrame, after: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the keys whose count differs between two table versions, labeled 'added', 'removed' or 'changed'."""
    key_cols = [quoted(key) for key in keys]
    unioned = before.selectExpr(
        *key_cols, f"{quoted(count_col)} AS count_before", "0L AS count_after"
    ).unionByName(
        after.selectExpr(
            *key_cols, "0L AS count_before", f"{quoted(count_col)} AS count_after"
        )
    )
    kind = F.expr(
        "CASE WHEN count_before = 0 THEN 'added' WHEN count_after = 0 THEN 'removed' ELSE 'changed' END"
    )
    return (
        unioned.groupBy(*key_cols)
        .agg(
            F.sum("count_before").alias("count_before"),
            F.sum("count_after").alias("count_after"),
        )
        .filter("count_before <> count_after")
        .withColumn("change_kind", kind)
    )


def lookup_values(
    df: DataFrame,
    key: str,
    requested: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Look up the latest row for each distinct non-null `key` in `requested` and return its `columns` as strings.

    `found` indicates whether the key matched. Nulls in matched rows become empty strings; unmatched keys get nulls.
    """
    lookup = latest_per_key(df.select(key, *order, *columns), [key], order).select(
        key,
        F.lit(True).alias("found"),
        *(
            F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
            for column in columns
        ),
    )
    return (
        requested.select(key)
        .dropna()
        .distinct()
        .join(lookup, key, "left")
        .fillna({"found": False})
    )
