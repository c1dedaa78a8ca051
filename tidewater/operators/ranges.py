"""Skew-resistant window functions that stay parallel regardless of group size.

A window over `partitionBy(key).orderBy(time)` sends all rows of a key to one task. This module splits oversized groups
by sort key into ranges of similar size. Each range is windowed independently, and the state carried between ranges is
one row per range, regardless of table size. All other groups use a regular window.
In both cases the rows are shuffled once.

The input is read several times and must be deterministic; materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import quote_column_list, quoted
from tidewater.operators.cuts import (
    IS_BOUNDARY,
    RANGE_ID,
    RangeBoundaries,
    sample_range_boundaries,
)

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Aggregates supported across ranges, each with the SQL template that merges two partial results.
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}


class RunningAggregate(NamedTuple):
    """The 'sum', 'max' or 'min' of a SQL expression. An empty sum is 0."""

    aggregate: str
    value: str


class GroupRanges:
    """Range partitioning for skewed groups, meaning those that contain more than one evenly spaced sample point."""

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[str]):
        self._by, self._order = list(by), list(order)
        hash_expr = f"xxhash64({quote_column_list(by)})"
        samples = sample_range_boundaries(
            df.selectExpr(*map(quoted, [*by, *order]), f"{hash_expr} AS _group")
        )
        group_hashes, counts = np.unique(samples["_group"], return_counts=True)
        skewed_hashes = group_hashes[counts > 1]
        self._is_large = (
            f"{hash_expr} IN ({', '.join(f'{value}L' for value in skewed_hashes)})"
        )
        boundaries = samples.filter(
            np.isin(samples["_group"], skewed_hashes)
        ).drop_columns("_group")
        self._cuts = (
            RangeBoundaries(df.sparkSession, boundaries, df.schema)
            if len(skewed_hashes)
            else None
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the RANGE_ID column required by the other methods. It is null for groups that are not skewed."""
        return (
            self._cuts.add_range(df, self._is_large)
            if self._cuts
            else df.withColumn(RANGE_ID, F.expr("int(NULL)"))
        )

    def before(
        self, df: DataFrame, columns: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Add aggregates over the preceding rows in each group. The sort key must be unique within a group."""
        return self._over_passed_rows(df, columns, "ASC")

    def after(
        self, df: DataFrame, columns: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Add aggregates over the following rows in each group. The sort key must be unique within a group."""
        return self._over_passed_rows(df, columns, "DESC")

    def fill(
        self,
        df: DataFrame,
        columns: Sequence[str],
        tiebreak: Sequence[str],
        condition: str,
        gaps_last: bool,
    ) -> DataFrame:
        """Forward-fill nulls with the group's last non-null value at or before the row's sort key, including ties.

        Set `gaps_last` only if `tiebreak` sorts nulls after non-null values among tied rows; this saves a window.

        Rows that fail the SQL `condition` are neither filled nor used to fill others. These rows, and rows on a range
        boundary (filled from carried state only), do not need to be in the same partition. Even a tie or a null
        key that covers most of the table therefore keeps the parallelism of the input.
        """
        by = quote_column_list(self._by)
        order = quote_column_list(self._order)
        full_order = quote_column_list([*self._order, *tiebreak])
        partition_keys = f"{by}, {RANGE_ID}, _spread"
        running_window = f"(PARTITION BY {partition_keys} ORDER BY {full_order} ROWS UNBOUNDED PRECEDING)"
        tie_window = f"(PARTITION BY {partition_keys}, {order} ORDER BY {quote_column_list(tiebreak) or order} {_ALL_ROWS_FRAME})"
        carry_window = f"PARTITION BY {by} ORDER BY {RANGE_ID}"

        running_exprs = []
        local_exprs = []
        carry_exprs = []
        output_exprs = {name: quoted(name) for name in df.columns}
        for n, name in enumerate(columns):
            value = quoted(name)
            running_exprs.append(
                f"last({value}, true) OVER {running_window} AS _seen_{n}"
            )
            local_exprs.append(
                (
                    f"_seen_{n}"
                    if gaps_last
                    else f"last(_seen_{n}, true) OVER {tie_window}"
                )
                + f" AS _local_{n}"
            )
            last = f"max(max(IF({value} IS NULL, NULL, struct({full_order}, {value} AS _value))))"
            inclusive = f"{last} OVER ({carry_window})"
            exclusive = f"{last} OVER ({carry_window} {_PRECEDING_ROWS_FRAME})"
            carry_exprs.append(
                f"IF({IS_BOUNDARY}, {inclusive}, {exclusive})._value AS _carried_{n}"
            )
            fill_value = (
                f"IF({IS_BOUNDARY}, _carried_{n}, coalesce(_local_{n}, _carried_{n}))"
            )
            output_exprs[name] = (
                f"coalesce({value}, IF({condition}, {fill_value}, NULL)) AS {value}"
            )

        salted = df.selectExpr(
            "*",
            f"IF({IS_BOUNDARY} OR NOT ({condition}), spark_partition_id(), NULL) AS _spread",
        )
        windowed = salted.selectExpr("*", *running_exprs).selectExpr("*", *local_exprs)
        return self._with_carried(
            windowed, df.filter(condition), carry_exprs
        ).selectExpr(*output_exprs.values())

    def _over_passed_rows(
        self, df: DataFrame, columns: Mapping[str, RunningAggregate], direction: str
    ) -> DataFrame:
        by = quote_column_list(self._by)
        order = ", ".join(f"{quoted(name)} {direction}" for name in self._order)
        local_window = (
            f"(PARTITION BY {by}, {RANGE_ID} ORDER BY {order} {_PRECEDING_ROWS_FRAME})"
        )
        carry_window = f"(PARTITION BY {by} ORDER BY {RANGE_ID} {direction} {_PRECEDING_ROWS_FRAME})"

        local_exprs, carry_exprs, merge_exprs = [], [], []
        for n, (name, (aggregate, value)) in enumerate(columns.items()):
            local_exprs.append(
                f"{aggregate}({value}) OVER {local_window} AS _local_{n}"
            )
            carry_exprs.append(
                f"{aggregate}({aggregate}({value})) OVER {carry_window} AS _carried_{n}"
            )
            merge_exprs.append(
                _MERGE_TEMPLATES[aggregate].format(f"_local_{n}", f"_carried_{n}")
                + f" AS {quoted(name)}"
            )
        windowed = self._with_carried(df.selectExpr("*", *local_exprs), df, carry_exprs)
        return windowed.selectExpr(*map(quoted, df.columns), *merge_exprs)

    def _with_carried(
        self, windowed: DataFrame, df: DataFrame, carry_exprs: Sequence[str]
    ) -> DataFrame:
        """Add `_carried_N` columns: window functions over per-range aggregates for skewed groups, otherwise null."""
        if not self._cuts:
            return windowed.selectExpr(
                "*", *(f"NULL AS _carried_{n}" for n in range(len(carry_exprs)))
            )
        by = quote_column_list(self._by)
        per_range = (
            df.filter(self._is_large)
            .groupBy(*map(quoted, self._by), RANGE_ID)
            .agg(*map(F.expr, carry_exprs))
        )
        lookup = per_range.selectExpr(
            f"struct({by}) AS _of",
            f"{RANGE_ID} AS _for",
            f"* EXCEPT ({by}, {RANGE_ID})",
        )
        # Safe to broadcast: there are at most three rows per boundary, and the number of boundaries is capped.
        return windowed.join(
            F.broadcast(lookup),
            F.expr(f"{RANGE_ID} = _for AND struct({by}) = _of"),
            "left",
        )
