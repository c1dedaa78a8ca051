"""Pipeline stages from survey downloads to an evaluated classifier. Each of the three persists its output under a root."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.functions.numbers import binarize
from tidewater.functions.text import quoted
from tidewater.ml import metrics
from tidewater.ml.encoding import factorize
from tidewater.ml.logistic import cross_val_predict
from tidewater.ml.splits import assign_folds
from tidewater.operators.columns import (
    columns_of_type,
    drop_matching_columns,
    nans_to_null,
)
from tidewater.operators.numbering import number_rows
from tidewater.session import run_steps_concurrently
from tidewater.sinks.files import write_csv
from tidewater.sinks.metrics import write_classifier_metrics, write_confusion_matrix
from tidewater.sources.archives import scan_zip_csv
from tidewater.sources.files import scan_csv
from tidewater.sources.literal import create_dataframe
from tidewater.sources.tables import SCHEMAS
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import StoredTable

KEY, RATING = "id", "cons_general"
FOLDS = 5

# Concern is rated from 1 to 6; ratings at or above this threshold count as high.
HIGH_CONCERN_THRESHOLD = 4

# Columns that are irrelevant to predicting a respondent's concern.
UNUSED_COLUMNS = ["info_gew", "info_resul", "interviewtime", "id", "survey_date"]

# Substrings of the columns to drop: names of acquaintances (personal data) and questions on farming practices.
PRIVATE_COLUMN_SUBSTRINGS = ["net_name"]
PRACTICE_COLUMN_SUBSTRINGS = [
    "legum",
    "conc",
    "add",
    "lact",
    "breed",
    "covman",
    "comp",
    "drag",
    "cov",
    "plow",
    "solar",
    "biog",
    "ecodr",
]


def is_concerned(rating_col: str) -> Column:
    """Return 1 for a high rating, 0 for a low rating and null for a missing rating."""
    return binarize(F.col(rating_col), HIGH_CONCERN_THRESHOLD)


def _materialize_as_csv(df: DataFrame, path: str, line_breaks: bool) -> DataFrame:
    write_csv(df, path)
    return scan_csv(df.sparkSession, path, df.schema, line_breaks=line_breaks)


def unpack_archives(spark: SparkSession, archive_dir: str, root: str) -> DataFrame:
    """Extract the survey forms from a directory of ZIP archives, write them as raw CSV and return them."""
    return _materialize_as_csv(
        scan_zip_csv(spark, archive_dir, SCHEMAS["farm_survey"]),
        f"{root}/raw",
        line_breaks=True,
    )


def prepare_forms(forms: DataFrame, root: str, keep_ids: bool = False) -> DataFrame:
    """Drop private and unused columns, label-encode string columns, and write the result as CSV.

    Rows are keyed by a zero-based `row_index` in id order, or by the original form id if `keep_ids` is set.
    """
    retained_cols = drop_matching_columns(
        forms, UNUSED_COLUMNS, PRIVATE_COLUMN_SUBSTRINGS + PRACTICE_COLUMN_SUBSTRINGS
    ).columns
    responses = nans_to_null(forms.select(KEY, *map(quoted, retained_cols)))
    encoded = factorize(responses, columns_of_type(responses, StringType), KEY)
    if not keep_ids:
        encoded = number_rows(materialize(encoded), [KEY]).select(
            "row_index", *map(quoted, retained_cols)
        )
    return _materialize_as_csv(encoded, f"{root}/processed", line_breaks=False)


def train(prepared_forms: DataFrame, root: str) -> DataFrame:
    """Write out-of-fold predictions of high concern for respondents with a rating, using stratified cross-validation."""
    feature_cols = [
        name for name in prepared_forms.columns if name not in (KEY, RATING)
    ]
    labeled = materialize(
        prepared_forms.withColumn("target", is_concerned(RATING)).filter(
            "target IS NOT NULL"
        )
    )
    with_folds = materialize(assign_folds(labeled, [KEY], FOLDS, stratify="target"))
    predictions = cross_val_predict(with_folds, feature_cols, "target", FOLDS)
    predictions_table = StoredTable(prepared_forms.sparkSession, f"{root}/predictions")
    return predictions_table.replace(
        predictions.select(KEY, "fold", "target", "probability", "predicted")
    ).read()


def evaluate(predictions: DataFrame, forms: DataFrame, root: str) -> None:
    """Write the classification metrics, confusion matrix and accuracy by region for the predictions."""
    spark = predictions.sparkSession
    label_cols = ("target", "predicted")
    class_labels = create_dataframe(spark, [[0], [1]], "label int")
    by_region = metrics.accuracy_by_slice(
        predictions.join(forms.select(KEY, "region"), KEY), ["region"], *label_cols
    )
    run_steps_concurrently(
        spark,
        lambda: write_classifier_metrics(
            spark, root, metrics.binary_metrics(predictions, *label_cols)
        ),
        lambda: write_confusion_matrix(
            metrics.confusion_matrix(predictions, *label_cols, class_labels),
            class_labels,
            root,
        ),
        lambda: StoredTable(spark, f"{root}/accuracy_by_region").replace(by_region),
    )


def run_classification_pipeline(
    spark: SparkSession, source: DataFrame | str, root: str
) -> DataFrame:
    """Run all stages in order on the raw forms or a directory of ZIP archives, and return the predictions."""
    forms = unpack_archives(spark, source, root) if isinstance(source, str) else source
    predictions = train(prepare_forms(forms, root, keep_ids=True), root)
    evaluate(predictions, forms, root)
    return predictions
