"""Range partitioning: sample boundaries in a sort order and assign each row to a range.

Unlike `repartitionByRange`, which resamples on every action, the boundaries are computed once. A row's range is then a
deterministic function of the row, stable across scans and task retries. The sample affects only load balancing, never
the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tidewater.functions.text import quote_column_list
from tidewater.operators.columns import with_column_computed_once

# MAX_RANGES limits the sample size and any per-range data that is later collected or broadcast.
MAX_RANGES = 65_536
MIN_RANGE_ROWS = 50
MAX_RANGE_ROWS = 2_000_000
RANGES_PER_TASK = 4
SAMPLED_ROWS_PER_RANGE = 32

RANGE_ID = "_range"
IS_BOUNDARY = f"{RANGE_ID} % 2 = 1"


def sample_range_boundaries(keys_df: DataFrame) -> pa.Table:
    """Sample boundary rows that split `keys_df`, sorted by all its columns, into ranges of similar size."""
    row_count = keys_df.count()
    num_tasks = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        max(num_tasks * RANGES_PER_TASK, row_count // MAX_RANGE_ROWS),
        row_count // MIN_RANGE_ROWS + 1,
        MAX_RANGES,
    )
    sample = keys_df.sample(
        min(1.0, num_ranges * SAMPLED_ROWS_PER_RANGE / max(row_count, 1)), seed=0
    ).toArrow()
    if not len(sample):
        return sample
    sorted_sample = sample.sort_by(
        [(name, "ascending") for name in sample.column_names], null_placement="at_start"
    )
    return sorted_sample.take(np.arange(1, num_ranges) * len(sample) // num_ranges)


def sorted_array_subquery(
    spark: SparkSession, values: pa.Array, element_type: DataType
) -> Column:
    """Return a sorted constant array as a scalar subquery. Unlike a literal, it is not inlined throughout the plan."""
    arrow_table = pa.table(
        {"constant": pa.ListArray.from_arrays([0, len(values)], values)}
    )
    df = spark.createDataFrame(
        arrow_table, StructType().add("constant", ArrayType(element_type))
    )
    return df.selectExpr("sort_array(constant)").scalar()


class RangeBoundaries:
    """Range boundaries over the sort columns of a DataFrame with the given schema."""

    def __init__(self, spark: SparkSession, boundaries: pa.Table, schema: StructType):
        names = boundaries.column_names
        values = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in boundaries.columns], names
        )
        self.count = len(boundaries)
        self._key = F.expr(f"struct({quote_column_list(names)})")
        self._points = sorted_array_subquery(
            spark, values, StructType([schema[name] for name in names]).toNullable()
        )

    def add_count_below(
        self, df: DataFrame, output_col: str, condition: str = "true"
    ) -> DataFrame:
        """Add the number of boundaries below each row's key, or null for rows that fail the SQL `condition`.

        Uses a binary search with one projection per step, which keeps it within whole-stage codegen.
        """
        position = F.expr(output_col)
        df = df.withColumn(output_col, F.expr(f"IF({condition}, 0, NULL)"))
        for bit in reversed(range(self.count.bit_length())):
            candidate = F.expr(f"{output_col} + {1 << bit}")
            is_below = F.try_element_at(self._points, candidate) < self._key
            df = df.withColumn(
                output_col, F.when(is_below, candidate).otherwise(position)
            )
        # Block predicate pushdown: a filter expression would triple in size at each search step.
        return with_column_computed_once(df, output_col, position)

    def add_range(self, df: DataFrame, condition: str = "true") -> DataFrame:
        """Add the RANGE_ID column: even for rows between boundaries and odd for rows equal to a boundary."""
        is_boundary = F.get(self._points, RANGE_ID).eqNullSafe(self._key).cast("int")
        return self.add_count_below(df, RANGE_ID, condition).withColumn(
            RANGE_ID, F.expr(f"{RANGE_ID} * 2") + is_boundary
        )
