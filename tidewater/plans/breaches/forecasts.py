"""Training, evaluation and scoring for the three forecasting models.

Each pipeline quarantines reports with an invalid date under its root, holds out a random fraction of the labelled
reports, fits encoders, scalers and weights on the training set only, and writes its results to `report.json`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.numbers import adjust_count, round_even
from tidewater.functions.text import quoted
from tidewater.ml.encoding import LabelEncoder, OneHotEncoder
from tidewater.ml.forest import (
    RandomForestModel,
    ForestGridSearch,
    TreeParams,
    select_best_params,
)
from tidewater.ml.metrics import regression_errors
from tidewater.ml.network import Dense, Network, train_network
from tidewater.ml.ridge import FoldScore, LinearModel, RidgeProblem, best_alpha
from tidewater.ml.splits import assign_folds, split_random
from tidewater.operators.columns import union_by_name
from tidewater.operators.summaries import head_rows
from tidewater.plans.breaches import features
from tidewater.plans.breaches.features import (
    CALENDAR_FEATURES,
    CATEGORICAL_FEATURES,
    ENCODED_FEATURES,
    DATE,
    KEY,
    LABEL,
)
from tidewater.session import run_steps_concurrently
from tidewater.sources.literal import create_dataframe
from tidewater.storage.files import Folder
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import StoredTable
from tidewater.streaming.sinks import stream_to_parquet

SEED = 42
FOLDS = range(5)

# Test set fraction and hyperparameters for each model.
FOREST_TEST_SHARE, FOREST_TREES = 0.2, 100
FOREST_GRID = [
    TreeParams(*values) for values in product((3, 5, 7, 10), (2, 4, 6), (1, 2, 4))
]
RIDGE_TEST_SHARE = 0.1
RIDGE_ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)
NETWORK_TEST_SHARE = 0.2
NETWORK_UNITS = (32, 16, 8, 4)

_TRAIN = "subset = 'train'"
_TEST = "subset = 'test'"


def _split_reports(reports: DataFrame, test_share: float, root: str) -> DataFrame:
    """Assign each dated report a `subset` ('train', 'test' or 'forecast') and quarantine the rest under `root`."""
    dated, _ = run_steps_concurrently(
        reports.sparkSession,
        lambda: materialize(
            features.dated(reports).select(
                KEY, LABEL, *CALENDAR_FEATURES, *CATEGORICAL_FEATURES
            )
        ),
        lambda: StoredTable(reports.sparkSession, f"{root}/set_aside").replace(
            features.undated(reports)
        ),
    )
    labelled = split_random(features.filter_labelled(dated), KEY, test_share, SEED)
    return materialize(
        labelled.unionByName(
            features.filter_unlabelled(dated).selectExpr("*", "'forecast' AS subset")
        )
    )


def _build_test_report(scored: DataFrame, prediction_col: str) -> dict:
    test_df = scored.filter(_TEST)
    return {
        "test_mse": regression_errors(test_df, LABEL, prediction_col).first().mse,
        "first_test_rows": head_rows(
            test_df.selectExpr(KEY, f"{LABEL} AS actual", "predicted"), [KEY]
        ),
    }


class SectorForest(NamedTuple):
    """A random forest bundled with its fitted sector encoder."""

    forest: RandomForestModel
    sectors: LabelEncoder

    def transform(self, reports: DataFrame) -> DataFrame:
        """Add the `estimate` column to dated reports."""
        return self.forest.transform(features.encode_sector(reports, self.sectors))

    def save(self, root: str) -> None:
        """Save the forest and encoder to a new folder, updating the current model pointer only once both are written."""
        spark = self.sectors.table.sparkSession
        folder = f"forests/{uuid.uuid4().hex}"
        self.forest.save(f"{root}/{folder}")
        self.sectors.save(f"{root}/{folder}/sectors")
        StoredTable(spark, f"{root}/current_forest").replace(
            create_dataframe(spark, [[folder]], "folder string")
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> SectorForest:
        """Load the most recently saved model."""
        folder = (
            f"{root}/"
            + StoredTable(spark, f"{root}/current_forest").read().first().folder
        )
        return cls(
            RandomForestModel.load(spark, folder),
            LabelEncoder.load(spark, f"{folder}/sectors"),
        )


def _tune_forest(
    train_df: DataFrame,
) -> tuple[SectorForest, dict[TreeParams, float | None]]:
    """Run a grid search and return the best forest and the cross-validation error of each parameter set."""
    encoder, with_folds = run_steps_concurrently(
        train_df.sparkSession,
        lambda: LabelEncoder.fit(train_df, "sector"),
        lambda: assign_folds(train_df, [KEY], len(FOLDS)),
    )
    encoded = features.encode_sector(with_folds, encoder)
    search = ForestGridSearch(
        encoded, KEY, ENCODED_FEATURES, LABEL, FOLDS, FOREST_GRID, FOREST_TREES, SEED
    )
    cv_errors = search.cross_validate()
    return (
        SectorForest(search.forest(select_best_params(cv_errors)), encoder),
        cv_errors,
    )


def score_with_forest(df: DataFrame, model: SectorForest, root: str) -> DataFrame:
    """Add `estimate` and `predicted` to the rows of any table with a sector and a valid date, without refitting.

    Writes the scored rows (with `predicted` as the victim count), the quarantined rows and a total report to `root`.
    """
    spark = df.sparkSession
    passthrough_cols = [quoted(name) for name in df.columns if name != LABEL]
    inputs = features.dated(
        df.select("sector", DATE, F.struct(*passthrough_cols).alias("row"))
    )
    scored = model.transform(inputs).select(
        "row", "estimate", adjust_count(F.col("estimate"), True).alias("predicted")
    )
    scored = materialize(scored)
    StoredTable(spark, f"{root}/scored").replace(
        scored.select("row.*", F.col("predicted").alias(LABEL))
    )
    StoredTable(spark, f"{root}/set_aside").replace(features.undated(df))
    Folder(spark, root).write_json(
        "report.json",
        {"predicted_total": scored.agg(F.sum("predicted")).first()[0] or 0},
    )
    return scored.select("row.*", "estimate", "predicted")


def forest_forecast(reports: DataFrame, root: str) -> DataFrame:
    """Tune, refit and save a random forest, and predict a conservative integer count for every dated report."""
    split_df = _split_reports(reports, FOREST_TEST_SHARE, root)
    model, cv_errors = _tune_forest(split_df.filter(_TRAIN))
    model.save(root)

    estimates = model.transform(split_df)
    best_params = model.forest.setting
    predicted = adjust_count(F.col("estimate"), clip=F.expr("subset = 'forecast'"))
    scored = materialize(
        estimates.select(KEY, LABEL, "subset", "estimate", predicted.alias("predicted"))
    )
    report = {
        "search": [
            {**params._asdict(), "mse": mse} for params, mse in cv_errors.items()
        ],
        "best": best_params._asdict(),
        "forecast_total": scored.filter("subset = 'forecast'")
        .agg(F.sum("predicted"))
        .first()[0]
        or 0,
        **_build_test_report(scored, "predicted"),
    }
    Folder(reports.sparkSession, root).write_json("report.json", report)
    return scored.drop(LABEL).selectExpr(
        "*", *(f"{value} AS {name}" for name, value in best_params._asdict().items())
    )


def network_forecast(reports: DataFrame, root: str) -> DataFrame:
    """Train the network on scaled features and return raw and rounded predictions for labelled, dated reports."""
    scaled = features.with_scaled_features(
        features.filter_labelled(_split_reports(reports, NETWORK_TEST_SHARE, root)),
        _TRAIN,
    )
    network = train_network(
        scaled.filter(_TRAIN), ENCODED_FEATURES, LABEL, NETWORK_UNITS, seed=SEED
    )
    predicted = round_even(F.col("estimate")).cast("bigint").alias("predicted")
    scored = materialize(
        network.transform(scaled).select(KEY, LABEL, "subset", "estimate", predicted)
    )
    Folder(reports.sparkSession, root).write_json(
        "report.json", _build_test_report(scored, "estimate")
    )
    return scored


def apply_network(reports: DataFrame, layers: Sequence[Dense]) -> DataFrame:
    """Score dated reports that have a sector using pretrained layers, fitting the encoder and scaler on those rows."""
    scaled = features.with_scaled_features(
        features.dated(reports).filter("sector IS NOT NULL"), is_training="true"
    )
    return Network(ENCODED_FEATURES, layers).transform(scaled).select(KEY, "estimate")


def ridge_search(reports: DataFrame) -> list[FoldScore]:
    """Cross-validate each alpha on five contiguous folds of all labelled, dated reports."""
    labelled = materialize(
        features.filter_labelled(features.dated(reports)).select(
            KEY, LABEL, *CALENDAR_FEATURES, *CATEGORICAL_FEATURES
        )
    )
    with_folds = assign_folds(labelled, [KEY], len(FOLDS))
    problem = RidgeProblem(
        with_folds,
        LABEL,
        CALENDAR_FEATURES,
        OneHotEncoder.fit(labelled, CATEGORICAL_FEATURES),
        "fold",
        FOLDS,
    )
    return problem.cross_validate(RIDGE_ALPHAS, FOLDS)


def ridge_forecast(reports: DataFrame, root: str) -> DataFrame:
    """Select alpha by cross-validation, refit, save the model under `root`, and score every dated report."""
    split_df = _split_reports(reports, RIDGE_TEST_SHARE, root)
    train_df = split_df.filter(_TRAIN)
    test_fold = len(FOLDS)
    # Treat the test set as an extra fold so it shares the same aggregation. It is never used for fitting.
    subsets = [
        assign_folds(train_df, [KEY], len(FOLDS)),
        split_df.filter(_TEST).selectExpr("*", f"{test_fold} AS fold"),
    ]
    encoder = OneHotEncoder.fit(train_df, CATEGORICAL_FEATURES)
    problem = RidgeProblem(
        union_by_name(subsets),
        LABEL,
        CALENDAR_FEATURES,
        encoder,
        "fold",
        [*FOLDS, test_fold],
    )
    scores = problem.cross_validate(RIDGE_ALPHAS, FOLDS)
    alpha = best_alpha(scores)

    model = problem.fit(alpha, FOLDS)
    model.save(reports.sparkSession, root)
    report = {
        "search": [score._asdict() for score in scores],
        "best_alpha": alpha,
        "test_mse": problem.score(alpha, FOLDS, test_fold).mse,
    }
    Folder(reports.sparkSession, root).write_json("report.json", report)
    return model.transform(split_df).selectExpr(
        KEY, "subset", f"{alpha!r}D AS alpha", "estimate"
    )


def fit_ridge(reports: DataFrame, alpha: float = 1.0) -> LinearModel:
    """Fit a ridge model with a fixed alpha on all labelled, dated reports."""
    labelled = features.filter_labelled(features.dated(reports))
    return RidgeProblem(
        labelled,
        LABEL,
        CALENDAR_FEATURES,
        OneHotEncoder.fit(labelled, CATEGORICAL_FEATURES),
    ).fit(alpha)


def start_scoring_stream(
    reports: DataFrame,
    model_folder: str,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score a stream's unlabelled reports with a saved model and append them to a table under `root`."""
    model = LinearModel.load(reports.sparkSession, model_folder)
    scored = model.transform(
        features.dated(features.filter_unlabelled(reports))
    ).select(KEY, *CATEGORICAL_FEATURES, DATE, "estimate")
    return stream_to_parquet(
        scored, f"{root}/scored", f"{root}/progress", trigger_interval
    )


def read_scored(spark: SparkSession, root: str) -> DataFrame:
    """Read the reports that the stream has scored so far."""
    schema = (
        f"{KEY} bigint, sector string, region string, {DATE} string, estimate double"
    )
    return spark.read.schema(schema).parquet(f"{root}/scored")
