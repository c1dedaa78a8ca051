"""Jobs over `farm_survey`, which has one row per survey response.

The last three evaluate a naive baseline for comparison with the trained classifier. It uses the respondent's
concern for their own farm, `cons_farm`, as the prediction of their general concern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.ml import metrics
from tidewater.ml.logistic import fit_logistic
from tidewater.ml.scaling import Scaler
from tidewater.ml.splits import assign_folds
from tidewater.operators.columns import count_non_missing, drop_empty_rows
from tidewater.plans.farms import stages
from tidewater.plans.farms.stages import KEY, RATING, is_concerned
from tidewater.plans.farms.workforce import fit_workforce_line
from tidewater.sinks.metrics import (
    read_metric_records,
    write_classifier_metrics,
    write_confusion_matrix,
)
from tidewater.sources.literal import create_dataframe
from tidewater.sources.tables import read_table_with_file_schema, read_table
from tidewater.storage.scratch import materialize, new_scratch_path

_FEATURE_COLUMNS = [
    "age",
    "farmsize",
    "workforce",
    "cons_farm",
    "perc_drought",
    "perc_hail",
]


def _read_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "farm_survey")


def _read_forms_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forms using the file schema, since the questions vary between survey versions."""
    return read_table_with_file_schema(spark, data_dir, "farm_survey")


def survey_prepare(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Prepare the forms for training: drop private and unused columns, label-encode text and add a row index."""
    return stages.prepare_forms(
        _read_forms_all_columns(spark, data_dir),
        root or new_scratch_path(spark, "farms"),
    )


def survey_classify(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    archives: str | None = None,
) -> DataFrame:
    """Predict high concern using logistic regression with five-fold cross-validation, and save the evaluation.

    If `archives` is set, the forms are read from that folder of ZIP files instead of the table.
    """
    return stages.run_classification_pipeline(
        spark,
        archives or _read_forms_all_columns(spark, data_dir),
        root or new_scratch_path(spark, "farms"),
    )


def survey_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all labelled forms and return the standardised feature weights and intercept."""
    labelled = (
        _read_forms(spark, data_dir)
        .withColumn("target", is_concerned(RATING))
        .filter(f"{RATING} IS NOT NULL")
    )
    model = fit_logistic(labelled, _FEATURE_COLUMNS, "target")
    weights = {
        **(model.weights or dict.fromkeys(_FEATURE_COLUMNS)),
        "intercept": model.intercept,
    }
    return create_dataframe(spark, weights.items(), "term string, weight double")


def survey_drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty forms and count the non-missing answers in each remaining form."""
    forms = drop_empty_rows(_read_forms_all_columns(spark, data_dir), ignore=[KEY])
    return forms.select(KEY, count_non_missing(forms, ignore=[KEY]).alias("answered"))


def survey_standardize_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric answers and impute missing values with the mean."""
    answers = _read_forms(spark, data_dir).select(KEY, *_FEATURE_COLUMNS, "wave")
    return Scaler.standard(answers, answers.columns[1:]).transform(answers)


def survey_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the rating to a binary target and assign five stratified folds without shuffling."""
    targets = _read_forms(spark, data_dir).select(
        KEY, is_concerned(RATING).alias("target")
    )
    return assign_folds(targets, [KEY], stages.FOLDS, stratify="target")


def line_fit_absolute_error(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit an outlier-robust linear regression of workforce on farm size and evaluate it on the last forms."""
    return fit_workforce_line(
        _read_forms(spark, data_dir), root or new_scratch_path(spark, "workforce")
    )


def _baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_forms(spark, data_dir).withColumns(
        {"target": is_concerned(RATING), "predicted": is_concerned("cons_farm")}
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute and save the confusion matrix of actual and predicted ratings, including zero-count cells."""
    forms = _read_forms(spark, data_dir)
    vocabulary = metrics.label_vocabulary(forms, RATING)
    matrix = materialize(
        metrics.confusion_matrix(forms, RATING, "cons_farm", vocabulary)
    )
    write_confusion_matrix(matrix, vocabulary, root or new_scratch_path(spark, "farms"))
    return matrix


def classifier_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write accuracy, specificity and sensitivity to metric files, and return the stored records."""
    root = root or new_scratch_path(spark, "farms")
    write_classifier_metrics(
        spark,
        root,
        metrics.binary_metrics(
            _baseline_predictions(spark, data_dir), "target", "predicted"
        ),
    )
    return read_metric_records(spark, root)


def accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline classifier's accuracy for each region."""
    return metrics.accuracy_by_slice(
        _baseline_predictions(spark, data_dir), ["region"], "target", "predicted"
    )
