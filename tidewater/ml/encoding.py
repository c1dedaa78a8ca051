"""Encoders for categorical string columns. Strings are matched exactly and sorted by code point."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import quoted
from tidewater.operators.numbering import number_rows
from tidewater.session import map_concurrently
from tidewater.sources.literal import create_dataframe
from tidewater.storage.files import Folder
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import StoredTable

# Dictionaries up to this size are indexed on the driver and broadcast; larger ones stay distributed.
SMALL_DICTIONARY = 10_000


@dataclass(frozen=True)
class LabelEncoder:
    """A lookup table that maps each distinct `value` of a column to a zero-based `code`, in sorted order."""

    table: DataFrame
    size: int

    @classmethod
    def fit(cls, train_df: DataFrame, column: str) -> LabelEncoder:
        """Assign a code to each distinct non-null value in the column."""
        values = (
            train_df.selectExpr(f"{quoted(column)} AS value")
            .distinct()
            .filter("value IS NOT NULL")
        )
        labels = sorted(
            row.value for row in values.limit(SMALL_DICTIONARY + 1).collect()
        )
        if len(labels) <= SMALL_DICTIONARY:
            return cls(
                create_dataframe(
                    train_df.sparkSession, enumerate(labels), "code int, value string"
                ),
                len(labels),
            )
        table = materialize(
            number_rows(materialize(values), ["value"]).selectExpr(
                "int(row_index) AS code", "value"
            )
        )
        return cls(table, table.count())

    def values(self) -> list[str]:
        """Return the values ordered by code, for models with one weight per value."""
        return self.table.toArrow().sort_by("code")["value"].to_pylist()

    def encode(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add each value's code as column `name`. Null and unseen values map to `size`, so no other code shifts."""
        codes = self.table.selectExpr(
            f"value AS {quoted(column)}", f"code AS {quoted(name)}"
        )
        if self.size <= SMALL_DICTIONARY:
            codes = F.broadcast(codes)
        return (
            df.join(codes, column, "left")
            .select(*map(quoted, df.columns), name)
            .fillna({name: self.size})
        )

    def save(self, path: str) -> None:
        """Save the dictionary for later scoring, overwriting any existing one."""
        StoredTable(self.table.sparkSession, path).replace(self.table)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelEncoder:
        """Load a saved encoder."""
        table = StoredTable(spark, path).read()
        return cls(table, table.count())


def _unpivot_columns(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot string columns into rows of `place` (the index in `columns`) and `value`, dropping nulls."""
    explode_expr = (
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (place, value)"
    )
    return df.selectExpr(*keep, explode_expr).filter("value IS NOT NULL")


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder for categorical columns of any cardinality. Null and unseen values encode as all zeros."""

    dictionaries: dict[str, LabelEncoder]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> OneHotEncoder:
        """Learn each column's sorted distinct values. No category is dropped."""
        encoders = map_concurrently(
            train_df.sparkSession, partial(LabelEncoder.fit, train_df), columns
        )
        return cls(dict(zip(columns, encoders)))

    @property
    def flag_names(self) -> list[str]:
        """The one-hot feature names in output order, formatted as COLUMN_VALUE."""
        return [
            f"{column}_{value}"
            for column, encoder in self.dictionaries.items()
            for value in encoder.values()
        ]

    def with_places(self, df: DataFrame) -> DataFrame:
        """Add `_flag_N` for the Nth column: its value's zero-based index in the full one-hot vector, or null."""
        offset = 0
        for i, (column, encoder) in enumerate(self.dictionaries.items()):
            name = f"_flag_{i}"
            df = encoder.encode(df, column, name).withColumn(
                name, F.expr(f"nullif({name}, {encoder.size}) + {offset}")
            )
            offset += encoder.size
        return df

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `flags`, the dense one-hot vector, and `set_columns`, the names of the features set to 1."""
        flags, names, offset = [], [], 0
        for i, (column, encoder) in enumerate(self.dictionaries.items()):
            index_col = f"_flag_{i}"
            end = offset + encoder.size
            one_hot = f"concat(array_repeat(0, {index_col} - {offset}), array(1), array_repeat(0, {end - 1} - {index_col}))"
            flags.append(
                F.expr(f"coalesce({one_hot}, array_repeat(0, {encoder.size}))")
            )
            names.append(
                F.when(
                    F.col(index_col).isNotNull(),
                    F.concat(F.lit(f"{column}_"), quoted(column)),
                )
            )
            offset = end
        output_columns = F.concat(*flags).alias("flags"), F.array_compact(
            F.array(*names)
        ).alias("set_columns")
        return self.with_places(df).select(*map(quoted, df.columns), *output_columns)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the dictionaries and column order for later scoring."""
        for i, encoder in enumerate(self.dictionaries.values()):
            encoder.save(f"{folder}/one_hot/{i}")
        Folder(spark, folder).write_json(
            "one_hot/columns.json", list(self.dictionaries)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> OneHotEncoder:
        """Load a saved encoder."""
        columns = Folder(spark, folder).read_json("one_hot/columns.json")
        return cls(
            {
                name: LabelEncoder.load(spark, f"{folder}/one_hot/{i}")
                for i, name in enumerate(columns)
            }
        )


def factorize(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Replace string columns with zero-based codes in order of first appearance. Nulls become -1.

    The `order_by` column defines the row order and must be unique. The dictionaries stay distributed and are joined
    back, so a free-text column may have as many distinct values as rows.
    """
    if not columns:
        return df
    occurrences = _unpivot_columns(df, columns, f"{quoted(order_by)} AS seen_at")
    first_seen = materialize(
        occurrences.groupBy("place", "value").agg(F.min("seen_at").alias("seen_at"))
    )
    dictionaries = materialize(
        number_rows(first_seen, ["seen_at"], "code", by=["place"])
    )
    encoded_df = df
    for i, name in enumerate(columns):
        codes = dictionaries.filter(f"place = {i}").selectExpr(
            f"value AS {quoted(name)}", f"code AS _code_{i}"
        )
        encoded_df = encoded_df.join(codes, name, "left")
    code_exprs = {
        name: f"coalesce(_code_{i}, -1) AS {quoted(name)}"
        for i, name in enumerate(columns)
    }
    return encoded_df.selectExpr(
        *(code_exprs.get(name, quoted(name)) for name in df.columns)
    )
