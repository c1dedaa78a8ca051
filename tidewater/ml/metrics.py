"""Model evaluation metrics. Rows with a missing target or prediction are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.storage.scratch import materialize


def _select_prediction_pairs(
    df: DataFrame, target: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    pairs = df.selectExpr(*by, f"{target} AS target", f"{predicted} AS predicted")
    return pairs.dropna(subset=["target", "predicted"])


def regression_errors(
    df: DataFrame, target: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count`, `mae`, `mse` and `r2` per group. `r2` is null if the target is constant."""
    errors = _select_prediction_pairs(df, target, predicted, by).withColumn(
        "error", F.expr("double(target) - predicted")
    )
    return errors.groupBy(*by).agg(
        F.expr("count(*) AS row_count"),
        F.expr("avg(abs(error)) AS mae"),
        F.expr("avg(error * error) AS mse"),
        F.expr(
            "IF(min(target) < max(target), 1 - avg(error * error) / var_pop(target), NULL) AS r2"
        ),
    )


def binary_metrics(
    df: DataFrame, target: str, predicted: str
) -> dict[str, float | None]:
    """Compute accuracy, specificity and sensitivity of 0/1 predictions. A metric with no applicable rows is None."""
    metrics = _select_prediction_pairs(df, target, predicted).selectExpr(
        "avg(int(predicted = target)) AS accuracy",
        "avg(int(predicted = target)) FILTER (WHERE target = 0) AS specificity",
        "avg(int(predicted = target)) FILTER (WHERE target = 1) AS sensitivity",
    )
    return metrics.first().asDict()


def accuracy_by_slice(
    df: DataFrame, by: Sequence[str], target: str, predicted: str
) -> DataFrame:
    """Compute `row_count`, `correct_count` and `accuracy` per group, including groups with null keys."""
    count_exprs = (
        F.expr("count(*) AS row_count"),
        F.expr("count_if(predicted = target) AS correct_count"),
    )
    slice_counts = (
        _select_prediction_pairs(df, target, predicted, by)
        .groupBy(*by)
        .agg(*count_exprs)
    )
    return slice_counts.selectExpr("*", "correct_count / row_count AS accuracy")


def label_vocabulary(df: DataFrame, target: str) -> DataFrame:
    """Return the distinct ground-truth labels as a DataFrame with a single `label` column."""
    return materialize(df.select(F.col(target).alias("label")).dropna().distinct())


def confusion_matrix(
    df: DataFrame, target: str, predicted: str, vocabulary: DataFrame
) -> DataFrame:
    """Return sorted `target`, `predicted`, `count` rows for every pair of vocabulary labels, including zero counts."""
    all_labels = vocabulary.agg(F.collect_list("label")).scalar()
    label_pairs = vocabulary.select(
        F.col("label").alias("target"), all_labels.alias("labels")
    )
    label_pairs = label_pairs.select("target", F.explode("labels").alias("predicted"))
    counts = (
        _select_prediction_pairs(df, target, predicted)
        .groupBy("target", "predicted")
        .count()
    )
    return (
        label_pairs.join(counts, ["target", "predicted"], "left")
        .fillna({"count": 0})
        .orderBy("target", "predicted")
    )
