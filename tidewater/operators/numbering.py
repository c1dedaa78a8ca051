"""Global row numbers, cumulative sums and exact-size blocks without an unpartitioned window.

The table is split by sort key into ranges of similar size. One aggregation counts each range, and a row's global index
is its index within its range plus the size of all preceding ranges. The input is read several times and must be
deterministic; materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewater.functions.text import quoted
from tidewater.operators.cuts import (
    MAX_RANGES,
    RANGE_ID,
    RangeBoundaries,
    sample_range_boundaries,
    sorted_array_subquery,
)
from tidewater.operators.ranges import GroupRanges, RunningAggregate


class _TableRanges:
    """A table tagged with RANGE_ID (`rows`) and its cumulative weight before each range and at the end (`starts`)."""

    def __init__(self, df: DataFrame, order: Sequence[str], weight: str = "1"):
        bounds = RangeBoundaries(
            df.sparkSession,
            sample_range_boundaries(df.select(*map(quoted, order))),
            df.schema,
        )
        self.rows = bounds.add_range(df)
        totals = dict(
            self.rows.groupBy(RANGE_ID).agg(F.expr(f"sum({weight})")).collect()
        )
        self.starts = list(
            accumulate(
                (totals.get(i) or 0 for i in range(2 * bounds.count + 1)), initial=0
            )
        )
        self._order = [quoted(name) for name in order]
        self._weight = weight

    def add_total_before(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the total weight of all preceding rows in the table. `df` must consist of complete ranges of `rows`."""
        offset = F.get(
            sorted_array_subquery(df.sparkSession, pa.array(self.starts), LongType()),
            RANGE_ID,
        )
        window = (
            Window.partitionBy(RANGE_ID)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_sums = df.withColumn(
            output_col, F.expr(f"sum({self._weight})").over(window)
        )
        return local_sums.withColumn(
            output_col, offset + F.expr(f"coalesce({quoted(output_col)}, 0)")
        )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output_col: str = "row_index",
    by: Sequence[str] = (),
    sort: bool = False,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each `by` group, in ascending `order`, which must be unique.

    If `sort` is true, the output is also sorted in that order. Without groups, this needs no extra shuffle.
    """
    if by:
        group_ranges = GroupRanges(df, by, order)
        numbered = group_ranges.before(
            group_ranges.assign(df), {output_col: RunningAggregate("sum", "1")}
        )
    else:
        table = _TableRanges(df, order)
        numbered = table.add_total_before(
            table.rows.repartitionByRange(RANGE_ID) if sort else table.rows, output_col
        )
    return (
        numbered.orderBy(*map(quoted, [*by, RANGE_ID, *order])) if sort else numbered
    ).drop(RANGE_ID)


def add_exclusive_cumsum(
    df: DataFrame, order: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the non-negative integer column `count_col` over all preceding rows. `order` must be unique."""
    table = _TableRanges(df, order, quoted(count_col))
    return table.add_total_before(table.rows, output_col).drop(RANGE_ID)


def _in_predicate(column: str, numbers: Iterable[int]) -> str:
    values = ", ".join(map(str, numbers))
    return f"{column} IN ({values})" if values else "false"


def assign_blocks(
    df: DataFrame,
    order: Sequence[str],
    get_sizes: Callable[[int], Sequence[int]],
    output_col: str,
) -> DataFrame:
    """Assign zero-based ids to consecutive blocks of rows in `order`, which must be unique.

    `get_sizes` maps the row count to the exact block sizes; any remaining rows form one extra block.
    The table is not shuffled. Only ranges containing a block boundary are sorted, to find each block's last key,
    and every row is then compared with those keys.
    """
    keys = _TableRanges(df.select(*map(quoted, order)), order)
    row_count = keys.starts[-1]
    end_offsets = [end for end in accumulate(get_sizes(row_count)) if end < row_count]
    if len(end_offsets) >= MAX_RANGES:
        raise ValueError(f"cannot cut a table into more than {MAX_RANGES:,} blocks")
    last_indices = [end - 1 for end in end_offsets if end]

    candidates = keys.rows.filter(
        _in_predicate(
            RANGE_ID, (bisect_right(keys.starts, i) - 1 for i in last_indices)
        )
    )
    last_rows = (
        keys.add_total_before(candidates, "_row")
        .filter(_in_predicate("_row", last_indices))
        .toArrow()
        .sort_by("_row")
    )
    last_keys = last_rows.select(list(order)).take(
        np.searchsorted(last_rows["_row"].to_numpy(), last_indices)
    )
    blocks = RangeBoundaries(df.sparkSession, last_keys, df.schema).add_count_below(
        df, output_col
    )
    leading_empty_blocks = end_offsets.count(0)
    return blocks.withColumn(
        output_col, F.expr(f"{output_col} + {leading_empty_blocks}")
    )
