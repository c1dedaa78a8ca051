"""Jobs over `breach_counts`, the monthly reports of breach victims by district and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.ml import metrics
from tidewater.ml.encoding import LabelEncoder, OneHotEncoder
from tidewater.ml.features import assemble_features, add_date_features
from tidewater.ml.ridge import best_alpha
from tidewater.ml.splits import split_random, compute_train_size
from tidewater.operators.numbering import number_rows
from tidewater.plans.breaches import baselines, features, forecasts
from tidewater.plans.breaches.features import (
    CATEGORICAL_FEATURES,
    ENCODED_FEATURES,
    DATE,
    KEY,
    LABEL,
)
from tidewater.sources.literal import create_dataframe
from tidewater.sources.tables import (
    read_table_with_file_schema,
    read_table,
    stream_table,
)
from tidewater.storage.files import Folder
from tidewater.storage.scratch import new_scratch_path
from tidewater.streaming.sinks import finish


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "breach_counts")


def victim_forecast_forest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Tune, train, evaluate and save a random forest, and forecast victim counts for unlabelled reports."""
    return forecasts.forest_forecast(
        _read_reports(spark, data_dir), root or new_scratch_path(spark, "forest")
    )


def saved_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table: str = "breach_counts",
) -> DataFrame:
    """Score a table with the forest that `victim_forecast_forest` saved under `root`, without retraining.

    If `root` is None, a forest is first tuned and saved to a new scratch path.
    """
    if root is None:
        root = new_scratch_path(spark, "forest")
        victim_forecast_forest(spark, data_dir, root)
    model = forecasts.SectorForest.load(spark, root)
    df = read_table_with_file_schema(spark, data_dir, table)
    scored = forecasts.score_with_forest(df, model, f"{root}/scoring/{table}")
    return scored.select(
        *(name for name in (KEY, "sector", DATE) if name in df.columns),
        "estimate",
        "predicted",
    )


def victim_forecast_ridge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Tune, train, evaluate and save a ridge regression, and forecast victim counts for unlabelled reports."""
    return forecasts.ridge_forecast(
        _read_reports(spark, data_dir), root or new_scratch_path(spark, "ridge")
    )


def victim_forecast_network(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train a small neural network on scaled month, year and sector, and evaluate it on held-out reports."""
    return forecasts.network_forecast(
        _read_reports(spark, data_dir), root or new_scratch_path(spark, "network")
    )


def ridge_alpha_search(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Evaluate five ridge alphas with five-fold cross-validation and report the best."""
    scores = forecasts.ridge_search(_read_reports(spark, data_dir))
    Folder(spark, root or new_scratch_path(spark, "ridge")).write_json(
        "best_alpha.json", {"best_alpha": best_alpha(scores)}
    )
    return create_dataframe(
        spark, scores, "alpha double, fold int, test_rows bigint, mse double, r2 double"
    )


def ridge_model_weights(
    spark: SparkSession, data_dir: str, root: str | None = None, alpha: float = 1.0
) -> DataFrame:
    """Fit the ridge model on all labelled reports, save it for the scoring stream, and return each term's weight."""
    model = forecasts.fit_ridge(_read_reports(spark, data_dir), alpha)
    model.save(spark, root or new_scratch_path(spark, "ridge"))
    return create_dataframe(spark, model.terms(), "term string, weight double")


def stream_forecast_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score new unlabelled reports as a stream, using the ridge model previously saved under `root`.

    If `root` is None, a model is first fitted and saved to a new scratch path.
    """
    if root is None:
        root = new_scratch_path(spark, "scoring")
        ridge_model_weights(spark, data_dir, root)
    finish(
        forecasts.start_scoring_stream(
            stream_table(spark, data_dir, "breach_counts"), model_folder=root, root=root
        )
    )
    return forecasts.read_scored(spark, root)


def breach_feature_vectors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assemble month, year and sector code into feature vectors, and save the sector encoder for later scoring."""
    reports = _read_reports(spark, data_dir)
    encoder = LabelEncoder.fit(features.filter_labelled(reports), "sector")
    encoder.save(
        f"{root or new_scratch_path(spark, 'breach-features')}/sector_dictionary"
    )
    encoded = features.encode_sector(add_date_features(reports, DATE), encoder)
    return encoded.select(
        KEY,
        *ENCODED_FEATURES,
        assemble_features(ENCODED_FEATURES).alias("features"),
        LABEL,
    )


def breach_one_hot_aligned(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """One-hot encode sector and region using the labelled reports' categories, so all reports share the same columns."""
    reports = _read_reports(spark, data_dir)
    encoder = OneHotEncoder.fit(features.filter_labelled(reports), CATEGORICAL_FEATURES)
    encoder.save(spark, root or new_scratch_path(spark, "breach-features"))
    return encoder.encode(reports).select(KEY, "flags", "set_columns")


def breach_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale month, year and sector code for all dated reports, fitting only on the labelled ones."""
    scaled = features.with_scaled_features(
        features.dated(_read_reports(spark, data_dir)), f"{LABEL} IS NOT NULL"
    )
    return scaled.selectExpr(
        KEY,
        "month AS month_scaled",
        "year AS year_scaled",
        "sector_code AS sector_scaled",
    )


def breach_random_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = forecasts.SEED,
) -> DataFrame:
    """Randomly split the labelled reports into train and test sets of exact sizes. Deterministic for a given seed."""
    return split_random(
        features.filter_labelled(_read_reports(spark, data_dir)).select(KEY),
        KEY,
        test_share,
        seed,
    )


def breach_ordered_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.8
) -> DataFrame:
    """Index the labelled reports in file order, assigning the first `train_share` to train and the rest to test."""
    keys = features.filter_labelled(_read_reports(spark, data_dir)).select(KEY)
    subset_expr = f"IF(row_index < {compute_train_size(keys.count(), train_share)}, 'train', 'test') AS subset"
    return number_rows(keys, [KEY]).selectExpr(KEY, "row_index", subset_expr)


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the forecast victim counts by month and overall, using each sector's seasonal mean as the estimate."""
    return baselines.monthly_totals(
        baselines.seasonal_mean_forecast(features.dated(_read_reports(spark, data_dir)))
    )


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly regression metrics for a baseline that predicts each sector's mean over all prior years."""
    backtest = baselines.expanding_mean_backtest(
        features.dated(_read_reports(spark, data_dir))
    )
    return metrics.regression_errors(backtest, LABEL, "estimate", by=["year"])
