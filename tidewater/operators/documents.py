"""Aggregate the rows of each group into a single array or JSON document."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_values import json_literal
from tidewater.functions.text import quoted
from tidewater.operators.cuts import RANGE_ID
from tidewater.operators.numbering import number_rows
from tidewater.operators.ranges import GroupRanges

_ROWS_PER_PIECE = 10_000


def _concat_ordered(order_col: str, text: str) -> Column:
    return F.expr(
        f"array_join(sort_array(collect_list(struct({order_col}, {text} AS text))).text, ',') AS {text}"
    )


def collect_sorted_distinct(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    name: str,
    aggregations: Mapping[str, str] | None = None,
) -> DataFrame:
    """Collect each group's distinct non-null values of `column` into the sorted array column `name`.

    `aggregations` maps additional columns to an aggregate function: 'sum', 'min' or 'max'. Large groups are split
    into ranges and sorted in parallel, so the final task for each group only concatenates the sorted ranges.
    """
    agg_exprs = [
        F.expr(f"{func}({quoted(col)})").alias(col)
        for col, func in (aggregations or {}).items()
    ]
    distinct_df = df.groupBy(*by, column).agg(F.count("*"), *agg_exprs)
    ranged_df = GroupRanges(df, by, [column]).assign(distinct_df)
    chunks_df = ranged_df.groupBy(*by, RANGE_ID).agg(
        F.sort_array(F.collect_list(column)).alias(name), *agg_exprs
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct(RANGE_ID, name)))[name]
    return chunks_df.groupBy(*by).agg(F.flatten(sorted_chunks).alias(name), *agg_exprs)


def result_to_json(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's `row_count` and a JSON `answer` of the form {column: {row number: value}}.

    Rows are numbered from 0 according to `order_by` and serialized in chunks of bounded size. Both steps run in
    parallel, even within a group. Only the final concatenation of chunks runs in a single task per group.
    """
    text_cols = [f"_text_{index}" for index in range(len(columns))]
    json_key = F.expr("""concat('"', _row, '":')""")
    entries_df = number_rows(df, order_by, "_row", by).select(
        *by,
        "_row",
        *(
            F.concat(json_key, json_literal(F.col(quoted(c)))).alias(t)
            for c, t in zip(columns, text_cols)
        ),
    )
    chunks_df = entries_df.groupBy(
        *by, F.expr(f"_row DIV {_ROWS_PER_PIECE} AS _piece")
    ).agg(
        F.count("*").alias("row_count"),
        *(_concat_ordered("_row", col) for col in text_cols),
    )
    merged_df = chunks_df.groupBy(*by).agg(
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        *(_concat_ordered("_piece", col) for col in text_cols),
    )
    escaped_names = (
        json.dumps(column, ensure_ascii=False).replace("%", "%%") for column in columns
    )
    json_template = "{" + ",".join(name + ":{%s}" for name in escaped_names) + "}"
    return merged_df.select(
        *by, "row_count", F.format_string(json_template, *text_cols).alias("answer")
    )
