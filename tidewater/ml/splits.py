"""Exact-size train/test splits and cross-validation folds. Assignment depends only on row keys, not on file layout."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import assign_blocks
from tidewater.sources.literal import collect_at_most

MAX_CLASSES = 1_000


def _to_fraction(value: float) -> Fraction:
    """Convert a proportion to the exact fraction of its decimal form, to avoid floating-point error in split sizes."""
    if not 0 <= value <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {value}")
    return Fraction(str(value))


def split_random(df: DataFrame, key: str, test_fraction: float, seed: int) -> DataFrame:
    """Add `subset`: 'test' for the fraction of rows (rounded up) with the lowest unique-key hashes, else 'train'."""
    fraction = _to_fraction(test_fraction)
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), key))
    blocks = assign_blocks(
        hashed,
        ["_draw", key],
        lambda row_count: [math.ceil(fraction * row_count)],
        "_block",
    )
    return blocks.selectExpr(
        "* EXCEPT (_draw, _block)", "IF(_block = 0, 'test', 'train') AS subset"
    )


def compute_train_size(row_count: int, train_fraction: float) -> int:
    """Return the number of training rows in an ordered split, rounded down."""
    return math.floor(_to_fraction(train_fraction) * row_count)


def split_ordered(
    df: DataFrame, order_by: Sequence[str], train_fraction: float
) -> DataFrame:
    """Add `subset`: 'train' for the first fraction of rows (rounded down) by a unique sort key, else 'test'."""
    blocks = assign_blocks(
        df,
        order_by,
        lambda row_count: [compute_train_size(row_count, train_fraction)],
        "_block",
    )
    return blocks.selectExpr(
        "* EXCEPT (_block)", "IF(_block = 0, 'train', 'test') AS subset"
    )


def _fold_sizes(row_count: int, num_folds: int) -> list[int]:
    return [
        row_count // num_folds + (fold < row_count % num_folds)
        for fold in range(num_folds)
    ]


def assign_folds(
    df: DataFrame,
    order_by: Sequence[str],
    num_folds: int = 5,
    stratify: str | None = None,
) -> DataFrame:
    """Add a zero-based `fold` column by splitting the rows into contiguous blocks along a unique sort key.

    Block sizes differ by at most one, with larger blocks first. With `stratify`, each class in that column is split
    separately, so every fold preserves the class proportions. Rows with a null class get a null fold.
    """
    if stratify is None:
        return assign_blocks(
            df, order_by, lambda row_count: _fold_sizes(row_count, num_folds), "fold"
        )
    class_counts = collect_at_most(
        df.groupBy(stratify).count().orderBy(stratify), MAX_CLASSES, "classes"
    )
    sizes = [
        size
        for _, row_count in class_counts
        for size in _fold_sizes(row_count, num_folds)
    ]
    blocks = assign_blocks(df, [stratify, *order_by], lambda _: sizes, "_block")
    return blocks.selectExpr(
        "* EXCEPT (_block)",
        f"IF({stratify} IS NULL, NULL, _block % {num_folds}) AS fold",
    )
