"""Ridge regression on numeric and categorical features, with cross-validation from a single aggregation.

A least-squares model and its errors depend on the data only through the Gram matrix of its terms. Spark computes
this matrix once per fold. The matrices are additive across folds, so every penalty can be fitted and scored on every
fold exactly, whereas MLlib's `CrossValidator` would scan the table twice for each combination.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import quoted
from tidewater.ml.encoding import OneHotEncoder
from tidewater.sources.literal import create_dataframe
from tidewater.storage.files import Folder

_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, one weight per numeric column and one per category seen in training."""

    intercept: float
    numeric_weights: dict[str, float]
    category_weights: dict[str, dict[str, float]]

    def terms(self) -> Iterator[tuple[str, float]]:
        """Yield (name, weight) for every term. Categorical terms are named COLUMN_VALUE."""
        yield "intercept", self.intercept
        yield from self.numeric_weights.items()
        for column, weights in self.category_weights.items():
            yield from (
                (f"{column}_{value}", weight) for value, weight in weights.items()
            )

    def transform(self, df: DataFrame, output_col: str = "estimate") -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame. Null and unseen categories contribute 0."""
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * {x}" for x, weight in self.numeric_weights.items()),
        ]
        scored = df
        for i, (column, weights) in enumerate(self.category_weights.items()):
            weights_df = create_dataframe(
                df.sparkSession,
                weights.items(),
                f"{quoted(column)} string, _weight_{i} double",
            )
            scored = scored.join(weights_df, column, "left")
            terms.append(f"coalesce(_weight_{i}, 0)")
        return scored.select(
            *map(quoted, df.columns), F.expr(" + ".join(terms)).alias(output_col)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its feature names, overwriting any existing model."""
        Folder(spark, folder).write_json("linear_model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        """Load a saved model. No other artifacts are needed for scoring."""
        return cls(**Folder(spark, folder).read_json("linear_model.json"))


class FoldScore(NamedTuple):
    """Validation metrics for one penalty on one held-out fold, after fitting on the other folds."""

    alpha: float
    fold: int
    test_rows: int
    mse: float | None
    r2: float | None


def _compute_gram_entries(
    df: DataFrame, numeric_exprs: Sequence[str], encoder: OneHotEncoder
) -> DataFrame:
    """Compute the Gram matrix per `part`: `total` is the sum of the products of terms `i` and `j`, for i <= j.

    The terms are the SQL `numeric_exprs`, starting with the constant 1, followed by the one-hot indicators. Rows are
    pre-aggregated per category combination, within which each active indicator equals the constant 1.
    """
    # Represent each possible term of a row as (SQL for its index, index of the expression that gives its value).
    index_cols = [f"_flag_{n}" for n in range(len(encoder.dictionaries))]
    terms = [(str(n), n) for n in range(len(numeric_exprs))] + [
        (f"{c} + {len(numeric_exprs)}", 0) for c in index_cols
    ]

    index_pairs = combinations_with_replacement(range(len(numeric_exprs)), 2)
    sum_exprs = (
        F.expr(f"sum({numeric_exprs[a]} * {numeric_exprs[b]}) AS sum_{a}_{b}")
        for a, b in index_pairs
    )
    entries = [
        f"{i}, {j}, sum_{min(a, b)}_{max(a, b)}"
        for (i, a), (j, b) in combinations_with_replacement(terms, 2)
    ]
    return (
        encoder.with_places(df)
        .groupBy("part", *index_cols)
        .agg(*sum_exprs)
        .selectExpr(
            "part", f"stack({len(entries)}, {', '.join(entries)}) AS (i, j, total)"
        )
        .filter("i IS NOT NULL AND j IS NOT NULL")
        .groupBy("part", "i", "j")
        .agg(F.expr("sum(total) AS total"))
    )


class _SparseSymmetricMatrix(NamedTuple):
    """A sparse symmetric matrix in coordinate (COO) format, storing both triangles. Duplicate entries are summed."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    totals: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.totals * vector[self.columns], self.size)

    def first_row(self) -> np.ndarray:
        return np.bincount(self.columns, self.totals * (self.rows == 0), self.size)

    def diagonal(self) -> np.ndarray:
        return np.bincount(
            self.rows, self.totals * (self.rows == self.columns), self.size
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by preconditioned conjugate gradients, using only matrix-vector products."""
    preconditioner = 1 / np.where(diagonal > 0, diagonal, 1)
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = preconditioner * rhs
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(10 * len(rhs) + 100):
        if norm_sq <= _TOLERANCE**2 * initial_norm_sq:
            return solution
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, prev_norm_sq = residual @ (preconditioner * residual), norm_sq
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
    raise ArithmeticError("the ridge weights did not converge; raise the penalty")


class RidgeProblem:
    """A DataFrame's Gram matrix for each of its `folds`, as identified by the integer column `fold_col`.

    The terms are the constant 1, the label, the numeric columns and the one-hot indicators. Only co-occurring terms
    have an entry, so the size scales with the number of categories rather than its square. The label and numeric
    columns must have no missing values, and are centred on their rounded means to avoid loss of precision.
    """

    _LABEL, _FIRST_FEATURE = 1, 2

    def __init__(
        self,
        df: DataFrame,
        label: str,
        numeric_cols: Sequence[str],
        encoder: OneHotEncoder,
        fold_col: str | None = None,
        folds: Sequence[int] = (0,),
    ):
        self._numeric = list(numeric_cols)
        self._flags = encoder
        value_cols = [label, *numeric_cols]
        self._anchors = np.rint(
            [
                mean or 0.0
                for mean in df.selectExpr(*(f"avg({c})" for c in value_cols)).first()
            ]
        )
        numeric_exprs = [
            "1D",
            *(
                f"({c} - ({offset!r}D))"
                for c, offset in zip(value_cols, self._anchors.tolist())
            ),
        ]

        folds_df = df.withColumn("part", F.expr(fold_col or "0")).filter(
            F.col("part").isin(list(folds))
        )
        self._entries = [
            column.to_numpy()
            for column in _compute_gram_entries(folds_df, numeric_exprs, encoder)
            .toArrow()
            .columns
        ]
        self._size = len(numeric_exprs) + sum(
            vocab.size for vocab in encoder.dictionaries.values()
        )

    def _sums(self, folds: Iterable[int]) -> _SparseSymmetricMatrix:
        fold_mask = np.isin(self._entries[0], list(folds))
        i, j, totals = (column[fold_mask] for column in self._entries[1:])
        return _SparseSymmetricMatrix(
            self._size,
            np.append(i, j[i != j]),
            np.append(j, i[i != j]),
            np.append(totals, totals[i != j]),
        )

    def _residual_weights(self, alpha: float, folds: Iterable[int]) -> np.ndarray:
        """Fit on `folds` and return the weights whose dot product with a row's terms is that row's residual."""
        gram = self._sums(folds)
        feature_slice = slice(self._FIRST_FEATURE, None)
        totals = gram.first_row()
        means = totals / max(totals[0], 1)

        def scatter_matvec(label_weight: float, weights: np.ndarray) -> np.ndarray:
            term_weights = np.append([0, label_weight], weights)
            return (gram.times(term_weights) - totals * (means @ term_weights))[
                feature_slice
            ]

        diagonal = (gram.diagonal() - totals * means)[feature_slice] + alpha
        rhs = scatter_matvec(1, np.zeros(len(diagonal)))
        weights = _solve_conjugate_gradient(
            lambda weights: scatter_matvec(0, weights) + alpha * weights, diagonal, rhs
        )
        return np.concatenate(
            [[means[feature_slice] @ weights - means[self._LABEL], 1], -weights]
        )

    def fit(self, alpha: float, folds: Iterable[int] = (0,)) -> LinearModel:
        """Minimise the sum of squared errors plus an L2 penalty of strength `alpha`. The intercept is not penalised."""
        residual_weights = self._residual_weights(alpha, folds)
        intercept = (
            residual_weights[1 : 1 + len(self._anchors)] @ self._anchors
            - residual_weights[0]
        )
        weights = iter((-residual_weights[self._FIRST_FEATURE :]).tolist())
        numeric_weights = dict(zip(self._numeric, weights))
        category_weights = {
            c: dict(zip(vocab.values(), weights))
            for c, vocab in self._flags.dictionaries.items()
        }
        return LinearModel(float(intercept), numeric_weights, category_weights)

    def score(
        self, alpha: float, train_folds: Iterable[int], test_fold: int
    ) -> FoldScore:
        """Fit on `train_folds` and evaluate on `test_fold`. `r2` is None if the label is constant in that fold."""
        gram = self._sums([test_fold])
        residual_weights = self._residual_weights(alpha, train_folds)
        row_count = int(gram.first_row()[0])
        if not row_count:
            return FoldScore(alpha, test_fold, 0, None, None)
        mse = max(
            float(residual_weights @ gram.times(residual_weights)) / row_count, 0.0
        )
        mean_square = gram.diagonal()[self._LABEL] / row_count
        variance = float(mean_square - (gram.first_row()[self._LABEL] / row_count) ** 2)
        return FoldScore(
            alpha,
            test_fold,
            row_count,
            mse,
            1 - mse / variance if variance > 1e-12 * mean_square else None,
        )

    def cross_validate(
        self, alphas: Sequence[float], folds: Sequence[int]
    ) -> list[FoldScore]:
        """Score every penalty on every fold."""
        return [
            self.score(alpha, set(folds) - {fold}, fold)
            for alpha in alphas
            for fold in folds
        ]


def best_alpha(scores: Iterable[FoldScore]) -> float:
    """Return the penalty with the highest mean R-squared, ignoring folds without one. Ties go to the smallest."""
    r2_by_alpha = defaultdict(list)
    for score in scores:
        r2_by_alpha[score.alpha] += [] if score.r2 is None else [score.r2]
    return max(
        sorted(r2_by_alpha), key=lambda alpha: fmean(r2_by_alpha[alpha] or [0.0])
    )
