"""Feature scaling for numeric columns, using statistics from the training data.

MLlib's scalers differ in ways that matter here: they use the sample standard deviation, map a constant column to 0.5,
and require vectors without missing values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import quoted


def finite(name: str) -> str:
    """Return SQL that casts a column to double and replaces NaN and infinite values with null."""
    return (
        f"IF(abs(double({quoted(name)})) < double('inf'), double({quoted(name)}), NULL)"
    )


@dataclass(frozen=True)
class Scaler:
    """Scales each column as (x - offset) / divisor. Null and non-finite values are imputed with `fill`.

    `scales` maps each column to its offset and divisor, or to None to treat all of its values as missing.
    """

    scales: dict[str, tuple[float, float] | None]
    fill: float | None = None

    @classmethod
    def min_max(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler that maps the training range to [0, 1] without clipping. Constant columns use a divisor of 1."""
        bounds = train_df.selectExpr(
            *(f"array(min({x}), max({x}))" for x in map(finite, columns))
        ).first()
        return cls(
            {
                n: None if low is None else (low, high - low or 1.0)
                for n, (low, high) in zip(columns, bounds)
            }
        )

    @classmethod
    def standard(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a z-score scaler using the population stddev. Missing values and constant columns map to 0, the mean."""
        return cls.from_moments(columns, train_df.agg(cls.moments(columns)).first()[0])

    @staticmethod
    def moments(columns: Sequence[str]) -> Column:
        """Return an aggregate of each column's mean and stddev (null if constant), for fitting a scaler per group."""
        exprs = (
            f"IF(min({x}) < max({x}), array(avg({x}), stddev_pop({x})), NULL)"
            for x in map(finite, columns)
        )
        return F.expr(f"array({', '.join(exprs)})")

    @classmethod
    def from_moments(
        cls, columns: Sequence[str], moments: Sequence[Sequence[float] | None]
    ) -> Scaler:
        """Build a standard scaler from one result of the `moments` aggregate."""
        return cls(
            {
                name: tuple(stats) if stats and stats[1] else None
                for name, stats in zip(columns, moments)
            },
            fill=0.0,
        )

    def scaled(self, name: str) -> Column:
        """Return the expression that scales one column."""
        scale = self.scales[name]
        scaled_sql = (
            f"({finite(name)} - ({scale[0]!r}D)) / {scale[1]!r}D"
            if scale
            else "double(NULL)"
        )
        return F.expr(
            scaled_sql
            if self.fill is None
            else f"coalesce({scaled_sql}, {self.fill!r}D)"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values."""
        return df.withColumns({name: self.scaled(name) for name in self.scales})
