"""L2-regularised logistic regression on standardised features, fitted with MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import quoted
from tidewater.ml.scaling import Scaler, finite
from tidewater.session import map_concurrently
from tidewater.sources.literal import create_dataframe

# Strict enough for the solver to converge to the optimum instead of stopping early.
_TOLERANCE, _MAX_ITERATIONS = 1e-10, 1_000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with weights on the standardised scale.

    If the training data has only one class, there are no weights and that class is always predicted.
    """

    scaler: Scaler
    positive_share: float | None
    intercept: float | None = None
    weights: dict[str, float] | None = None

    def on_raw_scale(
        self, features: Sequence[str]
    ) -> tuple[float, list[float], list[float]]:
        """Return the margin at the training means, those means, and the coefficients of the unscaled features."""
        if self.weights is None:
            zeros = [0.0] * len(features)
            return (
                {0: -math.inf, 1: math.inf}.get(self.positive_share, 0.0),
                zeros,
                zeros,
            )
        means, stddevs = zip(
            *(self.scaler.scales[name] or (0.0, math.inf) for name in features)
        )
        return (
            self.intercept,
            list(means),
            [self.weights[name] / stddev for name, stddev in zip(features, stddevs)],
        )


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], target: str
) -> LogisticModel:
    """Fit a logistic regression on a 0/1 target, minimising total log loss plus half the sum of squared weights.

    The intercept is not regularised. Features are standardised on the training data, and missing values become 0.
    """
    return _fit(
        train_df,
        features,
        target,
        *train_df.agg(*_summary_aggregates(features, target)).first(),
    )


def _summary_aggregates(features: Sequence[str], target: str) -> list[Column]:
    return [F.count("*"), F.avg(target), Scaler.moments(features)]


def _fit(
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    num_rows: int = 0,
    positive_share: float | None = None,
    moments: Sequence = (),
) -> LogisticModel:
    scaler = Scaler.from_moments(features, moments)
    if positive_share in (None, 0, 1):
        return LogisticModel(scaler, positive_share)
    vector = array_to_vector(F.array(*map(scaler.scaled, features)))
    # MLlib averages the loss over the rows, so divide the penalty by the row count to match.
    estimator = LogisticRegression(
        regParam=1 / num_rows,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(
        train_df.select(vector.alias("features"), F.expr(f"double({target}) AS label"))
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LogisticModel(scaler, positive_share, model.intercept, weights)


def cross_val_predict(
    df: DataFrame, features: Sequence[str], target: str, folds: int
) -> DataFrame:
    """Add each row's out-of-fold `probability` and `predicted` class, using the model fitted without its `fold`.

    The models are fitted concurrently and each scans `df` several times, so it should be stored or materialized.
    """
    train_sets = df.selectExpr(
        "*", f"explode(array_remove(sequence(0, {folds - 1}), fold)) AS _held_out"
    )
    summaries = {
        fold: stats
        for fold, *stats in train_sets.groupBy("_held_out")
        .agg(*_summary_aggregates(features, target))
        .collect()
    }

    def fit_excluding_fold(fold: int) -> tuple:
        model = _fit(
            df.filter(f"fold <> {fold}"), features, target, *summaries.get(fold, ())
        )
        return fold, *model.on_raw_scale(features)

    # Use one row per fold: inlining all the models in a single expression would be too large for the JVM to compile.
    schema = "fold int, _intercept double, _means array<double>, _slopes array<double>"
    models = create_dataframe(
        df.sparkSession,
        map_concurrently(df.sparkSession, fit_excluding_fold, range(folds)),
        schema,
    )
    terms = (
        f"coalesce(({finite(name)} - _means[{i}]) * _slopes[{i}], 0)"
        for i, name in enumerate(features)
    )
    probability = f"1 / (1 + exp(-(_intercept + {' + '.join(terms)}))) AS probability"
    scored = df.join(F.broadcast(models), "fold").selectExpr(
        *map(quoted, df.columns), probability
    )
    return scored.selectExpr("*", "int(probability > 0.5) AS predicted")
