"""Helpers for building feature columns and scoring rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.functions.times import parse_date
from tidewater.operators.keyed import broadcast_if_small, null_safe_join


def add_date_features(df: DataFrame, column: str) -> DataFrame:
    """Add `month` and `year` from a yyyy-MM-dd string column. Both are null for invalid dates."""
    parsed_date = parse_date(F.col(column))
    return df.withColumns({"month": F.month(parsed_date), "year": F.year(parsed_date)})


def assemble_features(columns: Sequence[str]) -> Column:
    """Combine the columns, in order, into an array of doubles. The result is null if any input is null."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return F.expr(
        f"IF({all_not_null}, array({', '.join(f'double({name})' for name in columns)}), NULL)"
    )


def to_feature_matrix(
    batch: pa.RecordBatch | pa.Table, features: Sequence[str]
) -> np.ndarray:
    """Convert Arrow feature columns to a matrix of doubles with one row per input row. Runs on executors."""
    return np.column_stack(
        [np.asarray(batch.column(name), dtype=float) for name in features]
    )


def score_rows(
    df: DataFrame,
    features: Sequence[str],
    predict: Callable[[np.ndarray], np.ndarray],
    output_col: str = "estimate",
) -> DataFrame:
    """Add a NumPy model's prediction to every row. The prediction is null if any feature is missing.

    Each distinct feature vector is scored once and joined back, so the input rows never leave the JVM and identical
    features get identical predictions.
    """
    features = list(features)
    vectors = df.select(*features).distinct().dropna()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                output_col,
                pa.array(predict(to_feature_matrix(batch, features)), from_pandas=True),
            )

    scores = vectors.mapInArrow(
        score_batches,
        StructType([*vectors.schema, StructField(output_col, DoubleType())]),
    )
    return null_safe_join(df, broadcast_if_small(scores), features, "left")
