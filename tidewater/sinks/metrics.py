"""Metrics files in the formats expected by dashboards and build logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidewater.sinks.files import write_csv
from tidewater.storage.files import Folder

# Maps classifier metrics to the names the dashboard expects.
RECORD_NAMES = {
    "accuracy": "accuracy-score",
    "specificity": "specificity",
    "sensitivity": "sensitivity",
}

_RECORDS_FILE = "metric_records.json"
_RECORDS_SCHEMA = (
    "metrics array<struct<name: string, numberValue: double, format: string>>"
)


def write_classifier_metrics(
    spark: SparkSession, folder: str, metrics: Mapping[str, float | None]
) -> None:
    """Write the metrics both as a JSON object and as a list of records with name, numberValue and format."""
    records = [
        {"name": RECORD_NAMES[key], "numberValue": metrics[key], "format": "PERCENTAGE"}
        for key in metrics
    ]
    output_folder = Folder(spark, folder)
    output_folder.write_json("metrics.json", dict(metrics))
    output_folder.write_json(_RECORDS_FILE, {"metrics": records})


def read_metric_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored metric records into a DataFrame."""
    records_df = spark.read.json(
        f"{folder}/{_RECORDS_FILE}", _RECORDS_SCHEMA
    ).selectExpr("inline(metrics)")
    return records_df.withColumnRenamed("numberValue", "number_value")


def write_confusion_matrix(
    matrix: DataFrame, vocabulary: DataFrame, folder: str
) -> None:
    """Write the ordered matrix cells as headerless CSV and the sorted labels as `vocabulary.json`."""
    write_csv(matrix, f"{folder}/confusion_matrix", header=False)
    Folder(matrix.sparkSession, folder).write_json(
        "vocabulary.json", sorted(row.label for row in vocabulary.collect())
    )


def write_regression_metrics(
    spark: SparkSession, folder: str, mae: float | None, mse: float | None
) -> None:
    """Write the mean absolute error and mean squared error as a single line of text."""
    Folder(spark, folder).write_text(
        "metrics.txt", f"Mean Absolute Error = {mae}, Mean Squared Error = {mse}.\n"
    )
