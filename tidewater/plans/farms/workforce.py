"""Linear regression of workforce on farm size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import finite_or_null, round_even
from tidewater.ml.line import fit_lad_regression
from tidewater.ml.metrics import regression_errors
from tidewater.ml.splits import split_ordered
from tidewater.sinks.metrics import write_regression_metrics
from tidewater.sources.literal import create_dataframe
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import StoredTable

TRAIN_FRACTION = 0.8

_SUMMARY_SCHEMA = """
    train_rows bigint, test_rows bigint, slope double, intercept double, train_mae double,
    test_mae double, test_mse double"""


def fit_workforce_line(forms: DataFrame, root: str) -> DataFrame:
    """Fit and test a least absolute deviations regression on an id-ordered split of the forms with both values finite.

    Writes the test rows with their predictions and the test metrics under `root`, and returns a one-row summary.
    """
    samples = forms.select(
        "id",
        *(
            finite_or_null(F.col(name)).alias(name)
            for name in ("farmsize", "workforce")
        ),
    )
    samples = materialize(split_ordered(samples.dropna(), ["id"], TRAIN_FRACTION))
    split_counts = samples.selectExpr(
        "count_if(subset = 'train')", "count_if(subset = 'test')"
    ).first()
    model = fit_lad_regression(
        samples.filter("subset = 'train'"), "farmsize", "workforce"
    )

    predicted = model.at(F.col("farmsize")) if model else F.expr("double(NULL)")
    test_predictions = (
        samples.filter("subset = 'test'")
        .drop("subset")
        .withColumn("predicted", predicted)
    )
    StoredTable(forms.sparkSession, f"{root}/test_predictions").replace(
        test_predictions
    )
    test_metrics = regression_errors(test_predictions, "workforce", "predicted")
    mae, mse = test_metrics.select(
        round_even(F.col("mae"), 2), round_even(F.col("mse"), 2)
    ).first()
    write_regression_metrics(forms.sparkSession, root, mae, mse)
    return create_dataframe(
        forms.sparkSession,
        [(*split_counts, *(model or [None] * 3), mae, mse)],
        _SUMMARY_SCHEMA,
    )
