"""Tests for ML models against exact NumPy solutions or simple baselines on held-out rows."""

import math
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows,
    dirtiest_data,
    read_csv_records,
    read_json,
    run_sql,
    create_table_df,
    write_tables,
)
from tidewater.ml import forest
from tidewater.ml.line import fit_lad_regression
from tidewater.ml.logistic import cross_val_predict, fit_logistic
from tidewater.ml.network import BatchNorm, Dense, Network, train_network
from tidewater.ml.ridge import FoldScore, LinearModel, best_alpha
from tidewater.plans.breaches import features, forecasts
from tidewater.plans.breaches import jobs as breaches
from tidewater.plans.breaches.sql import REPORTS_CTE
from tidewater.plans.farms import jobs as farms
from tidewater.plans.farms.workforce import fit_workforce_line
from tidewater.sources.literal import create_dataframe
from tidewater.sources.tables import read_table
from tidewater.storage.tables import StoredTable

PREDICTORS = ["age", "farmsize", "workforce", "cons_farm", "perc_drought", "perc_hail"]


@pytest.fixture(scope="module")
def reports():
    return run_sql(
        f"WITH {REPORTS_CTE} FROM dated ORDER BY row_id", dirtiest_data()
    ).to_pandas()


@pytest.fixture(scope="module")
def forms():
    return run_sql("FROM farm_survey ORDER BY id", dirtiest_data()).to_pandas()


def consecutive_folds(num_rows):
    return np.concatenate(
        [
            np.full(len(indices), fold)
            for fold, indices in enumerate(np.array_split(np.arange(num_rows), 5))
        ]
    )


def reference_ridge_predict(train, scoring_rows, alpha):
    def build_design_matrix(rows):
        one_hot = [
            rows[name] == value
            for name in ("sector", "region")
            for value in train[name].dropna().unique()
        ]
        return np.column_stack([rows.month, rows.year, *one_hot]).astype(float)

    x = build_design_matrix(train)
    y = train.count_victims.to_numpy()
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean())
    )
    return (build_design_matrix(scoring_rows) - x.mean(axis=0)) @ weights + y.mean()


def reference_ridge_scores(rows):
    folds = consecutive_folds(len(rows))
    for alpha in forecasts.RIDGE_ALPHAS:
        for fold in range(5):
            held_out = rows[folds == fold]
            mse = float(
                np.mean(
                    (
                        reference_ridge_predict(rows[folds != fold], held_out, alpha)
                        - held_out.count_victims
                    )
                    ** 2
                )
            )
            yield FoldScore(
                alpha,
                fold,
                len(held_out),
                mse,
                1 - mse / float(held_out.count_victims.var(ddof=0)),
            )


def collect_with_splits(result_df, reports, test_fraction):
    rows = reports.merge(
        result_df.drop("count_victims").toPandas(), on="row_id", validate="1:1"
    )
    assert ((rows.subset == "forecast") == rows.count_victims.isna()).all()
    assert (rows.subset == "test").sum() == math.ceil(
        round(test_fraction * reports.count_victims.count(), 6)
    )
    return rows, rows[rows.subset == "train"], rows[rows.subset == "test"]


def compute_mse(rows, predictions):
    return np.mean((rows.count_victims - predictions) ** 2)


def test_ridge_alpha_search_matches_per_fold_refit(spark, root, reports):
    expected = list(reference_ridge_scores(reports.dropna(subset="count_victims")))
    assert_rows(breaches.ridge_alpha_search(spark, dirtiest_data(), root), expected)
    assert (
        read_json(root, "best_alpha.json")["best_alpha"]
        == pd.DataFrame(expected).groupby("alpha").r2.mean().idxmax()
    )
    assert (
        best_alpha([FoldScore(10.0, 0, 1, 0.0, None), FoldScore(0.1, 0, 1, 0.0, None)])
        == 0.1
    )


def test_ridge_forecast_matches_reference_and_reloaded_model(spark, root, reports):
    result_df = breaches.victim_forecast_ridge(spark, dirtiest_data(), root)
    rows, train, test = collect_with_splits(result_df, reports, 0.1)
    assert len(rows) == len(reports) and set(rows.alpha) == {
        best_alpha(reference_ridge_scores(train))
    }
    np.testing.assert_allclose(
        rows.estimate, reference_ridge_predict(train, rows, rows.alpha[0]), atol=1e-7
    )
    assert read_json(root, "report.json")["test_mse"] == pytest.approx(
        compute_mse(test, test.estimate)
    )
    df = read_table(spark, dirtiest_data(), "breach_counts")
    rescored_df = LinearModel.load(spark, root).transform(features.dated(df))
    assert_rows(
        rescored_df.select("row_id", "estimate"),
        zip(rows.row_id.tolist(), rows.estimate.tolist()),
        tolerance=0,
    )
    assert StoredTable(spark, f"{root}/set_aside").read().count() == df.count() - len(
        reports
    )


def test_stream_scoring_uses_saved_model_across_restarts(spark, root, reports):
    df = read_table(spark, dirtiest_data(), "breach_counts")
    weights = dict(breaches.ridge_model_weights(spark, dirtiest_data(), root).collect())
    assert weights["year"] == LinearModel.load(spark, root).numeric_weights["year"]
    for batch_df in df.randomSplit([1.0, 1.0], seed=1):
        batch_df.write.mode("append").parquet(f"{root}/in/breach_counts.parquet")
        scored_df = breaches.stream_forecast_scoring(spark, f"{root}/in", root)
    unlabelled = reports[reports.count_victims.isna()]
    expected = zip(
        unlabelled.row_id.tolist(),
        reference_ridge_predict(
            reports.dropna(subset="count_victims"), unlabelled, 1
        ).tolist(),
    )
    assert_rows(scored_df.select("row_id", "estimate"), expected, tolerance=1e-7)


def test_ridge_and_one_hot_encoding_handle_high_cardinality_sectors(spark, root):
    rng, num_sectors = np.random.default_rng(0), 5_000
    sector = np.arange(3 * num_sectors) % num_sectors
    month = rng.integers(1, 13, 3 * num_sectors)
    counts = sector % 97 + 3 * month + rng.integers(0, 9, len(sector))
    columns = "row_id", "sector", "breach_month_end_date", "count_victims"
    rows = zip(
        range(len(sector)),
        map("{:04d}".format, sector),
        map("2023-{:02d}-28".format, month),
        counts.tolist(),
    )
    input_dir = write_tables(
        spark, root, breach_counts=[dict(zip(columns, row)) for row in rows]
    )

    # With alpha = 1 and three rows per sector, a sector's weight is the sum of its residuals from the other terms / 4.
    def subtract_sector_effect(values):
        return values - np.bincount(sector, values)[sector] / 4

    design_matrix = np.array([np.ones(len(month)), month])
    normal_matrix = design_matrix @ np.transpose(
        [subtract_sector_effect(term) for term in design_matrix]
    ) + np.diag([0, 1])
    weights = np.linalg.solve(
        normal_matrix, design_matrix @ subtract_sector_effect(counts)
    )
    df = read_table(spark, input_dir, "breach_counts")
    predictions_df = (
        forecasts.fit_ridge(df)
        .transform(features.dated(df))
        .select("row_id", "estimate")
    )
    assert_rows(
        predictions_df,
        enumerate(
            (counts - subtract_sector_effect(counts - weights @ design_matrix)).tolist()
        ),
        tolerance=1e-7,
    )
    assert breaches.victim_forecast_ridge(spark, input_dir).where(
        "estimate IS NOT NULL"
    ).count() == len(sector)
    one_hot_df = breaches.breach_one_hot_aligned(spark, input_dir)
    positions_df = one_hot_df.selectExpr(
        "row_id", "size(flags)", "array_position(flags, 1)"
    )
    assert_rows(
        positions_df,
        [
            (row_id, num_sectors, row_id % num_sectors + 1)
            for row_id in range(len(sector))
        ],
    )


def reference_tree_predict(x, y, point, depth, min_split, min_leaf):
    """Predict one point with a greedy regression tree fitted by brute force on individual rows."""
    splits = []
    if depth and len(y) >= min_split:
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for threshold in (values[:-1] + values[1:]) / 2:
                left_mask = x[:, feature] <= threshold
                if min(left_mask.sum(), (~left_mask).sum()) >= min_leaf:
                    sse = (
                        y[left_mask].var() * left_mask.sum()
                        + y[~left_mask].var() * (~left_mask).sum()
                    )
                    splits.append((round(sse, 9), feature, threshold))
    if not splits:
        return y.mean()
    _, feature, threshold = min(splits)
    child_mask = (x[:, feature] <= threshold) == (point[feature] <= threshold)
    return reference_tree_predict(
        x[child_mask], y[child_mask], point, depth - 1, min_split, min_leaf
    )


def test_forest_grid_search_matches_per_fold_refit(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 4, (90, 3)).astype(float)
    y = np.round(1_000 * (x[:, 0] * x[:, 1] + rng.normal(size=len(x))))
    folds = np.arange(len(x)) % 3
    columns = range(len(x)), folds.tolist(), *x.T.tolist(), y.tolist()
    df = create_dataframe(
        spark,
        zip(*columns),
        "id bigint, fold int, a double, b double, c double, label double",
    )
    param_grid = [
        forest.TreeParams(*limits)
        for limits in [(3, 2, 1), (10, 2, 1), (7, 6, 2), (10, 4, 4), (5, 12, 1)]
    ]
    search = forest.ForestGridSearch(
        df, "id", ["a", "b", "c"], "label", range(3), param_grid, trees=3, seed=1
    )
    bootstrap_counts = (
        forest.bootstrap(df, "id", 3, seed=1)
        .toPandas()
        .pivot(index="tree", columns="id", values="drawn")
    )
    assert (
        0.8 < bootstrap_counts.to_numpy().mean() < 1.2
        and 0.25 < (bootstrap_counts == 0).to_numpy().mean() < 0.5
    )

    def fit_predict(params, train_mask, points):
        samples = [
            np.repeat(np.arange(len(x)), counts * train_mask)
            for counts in bootstrap_counts.to_numpy()
        ]
        return np.array(
            [
                np.mean(
                    [
                        reference_tree_predict(x[s], y[s], point, *params)
                        for s in samples
                    ]
                )
                for point in points
            ]
        )

    for params, cv_mse in search.cross_validate().items():
        fold_mses = [
            np.mean(
                (
                    fit_predict(params, folds != fold, x[folds == fold])
                    - y[folds == fold]
                )
                ** 2
            )
            for fold in range(3)
        ]
        assert cv_mse == pytest.approx(np.mean(fold_mses))
        predictions_df = search.forest(params).transform(df).select("id", "estimate")
        assert_rows(predictions_df, enumerate(fit_predict(params, 1, x).tolist()))


def test_forest_outperforms_sector_mean_baseline(spark, root, reports):
    rows, train, test = collect_with_splits(
        breaches.victim_forecast_forest(spark, dirtiest_data(), root), reports, 0.2
    )
    sector_means = test.sector.map(train.groupby("sector").count_victims.mean()).fillna(
        train.count_victims.mean()
    )
    assert len(rows) == len(reports) and compute_mse(test, test.estimate) < compute_mse(
        test, sector_means
    )
    assert rows.estimate.between(
        train.count_victims.min(), train.count_victims.max()
    ).all()
    assert (
        rows.groupby(["month", "year", "sector"], dropna=False).estimate.nunique().max()
        == 1
    )
    lower_bound = np.where(rows.subset == "forecast", 0, -np.inf)
    assert (
        rows.predicted == np.maximum(np.floor(rows.estimate) - 1, lower_bound)
    ).all()

    report = read_json(root, "report.json")
    best_trial = min(report["search"], key=lambda trial: round(trial["mse"], 6))
    assert len(report["search"]) == 36 and all(
        (rows[name] == best_trial[name]).all() for name in forest.TreeParams._fields
    )
    assert report["test_mse"] == pytest.approx(compute_mse(test, test.predicted))
    assert report["forecast_total"] == rows[rows.subset == "forecast"].predicted.sum()
    assert [row["row_id"] for row in report["first_test_rows"]] == test.row_id[
        :10
    ].tolist()

    rescored_df = breaches.saved_forest_scoring(spark, dirtiest_data(), root)
    expected_predictions = (
        np.maximum(np.floor(rows.estimate) - 1, 0).astype(int).tolist()
    )
    expected = zip(rows.row_id.tolist(), rows.estimate.tolist(), expected_predictions)
    assert_rows(
        rescored_df.select("row_id", "estimate", "predicted"), expected, tolerance=0
    )
    assert read_json(root, "scoring", "breach_counts", "report.json") == {
        "predicted_total": sum(expected_predictions)
    }

    sector = train.sector.dropna().iloc[0]
    last_year = train.year.max()
    new_rows = [
        (sector, f"{last_year}-03-31", "last"),
        (sector, "2040-03-31", "later"),
        (sector, "junk", "undated"),
    ]
    new_df = create_dataframe(
        spark, new_rows, "sector string, breach_month_end_date string, month string"
    )
    last_year_row, future_row = forecasts.score_with_forest(
        new_df, forecasts.SectorForest.load(spark, root), f"{root}/new"
    ).collect()
    assert last_year_row.estimate == future_row.estimate
    assert_rows(
        StoredTable(spark, f"{root}/new/scored").read(),
        [(*row, last_year_row.predicted) for row in new_rows[:2]],
    )
    assert_rows(StoredTable(spark, f"{root}/new/set_aside").read(), [new_rows[2]])


def test_forest_separates_adjacent_sectors_at_high_cardinality(spark):
    columns = (
        "id",
        "0 AS fold",
        "id % 5000 AS sector",
        "id DIV 5000 AS month",
        "IF(id % 5000 = 3777, 90, 10) AS y",
    )
    df = spark.range(300_000).selectExpr(*columns)
    params = forest.TreeParams(2, 2, 1)
    model = forest.ForestGridSearch(
        df, "id", ["sector", "month"], "y", [], [params], trees=2
    ).forest(params)
    assert model.transform(df).where("estimate <> y").isEmpty()


def test_network_explains_most_of_the_variance(spark, root, reports):
    result_df = breaches.victim_forecast_network(spark, dirtiest_data(), root)
    rows, train, test = collect_with_splits(result_df, reports, 0.2)
    assert len(rows) == reports.count_victims.count()
    assert compute_mse(test, test.estimate) < 0.5 * compute_mse(
        test, train.count_victims.mean()
    )
    assert (rows.predicted == np.rint(rows.estimate)).all()
    assert (
        rows.groupby(["month", "year", "sector"], dropna=False).estimate.nunique().max()
        == 1
    )
    assert read_json(root, "report.json")["test_mse"] == pytest.approx(
        compute_mse(test, test.estimate)
    )


def test_network_fits_constant_label_exactly(spark):
    df = spark.range(20).selectExpr("id / 19 AS x", "7 AS y")
    assert_rows(
        train_network(df, ["x"], "y", [4]).transform(df).select("estimate").distinct(),
        [(7.0,)],
    )


def test_network_applies_layers_in_order_and_rejects_shape_mismatches(spark):
    hidden = Dense(
        np.array([[1.0, -1.0]]),
        np.zeros(2),
        norm=BatchNorm(gamma=[2, 1], beta=1, mean=1, variance=3.999),
    )
    output = Dense(np.ones((2, 1)), np.array([-10.0]), rectify=False)
    scored_df = Network(["x"], [hidden, output]).transform(
        create_dataframe(spark, [[3.0], [None]], "x double")
    )
    assert_rows(scored_df, [(3.0, -6.5), (None, None)])
    invalid_builders = [
        lambda: Network(["x", "z"], [hidden, output]),
        lambda: Network(["x"], [hidden]),
        lambda: Dense(np.ones((1, 2)), np.zeros(3)),
        lambda: Dense(np.ones((1, 2)), np.zeros(2), norm=BatchNorm([1, 1, 1], 0, 0, 1)),
    ]
    for build in invalid_builders:
        with pytest.raises(ValueError):
            build()


def reference_logistic_fit(train, feature_cols):
    """Fit logistic regression by Newton's method; return the weights (intercept last) and a design matrix builder."""
    finite_features = (
        train[feature_cols].astype(float).replace([np.inf, -np.inf], np.nan)
    )

    def build_design_matrix(rows):
        scaled = (
            rows[feature_cols].astype(float) - finite_features.mean()
        ) / finite_features.std(ddof=0)
        return np.column_stack(
            [np.nan_to_num(scaled, posinf=0, neginf=0), np.ones(len(rows))]
        )

    x = build_design_matrix(train)
    y = (train.cons_general >= 4).to_numpy()
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1.0] * len(feature_cols) + [0.0])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x + penalty,
            x.T @ (probs - y) + penalty @ weights,
        )
    return weights, build_design_matrix


def test_logistic_weights_match_reference(spark, forms):
    weights, _ = reference_logistic_fit(forms.dropna(subset="cons_general"), PREDICTORS)
    expected = zip([*PREDICTORS, "intercept"], weights.tolist())
    assert_rows(
        farms.survey_logistic_weights(spark, dirtiest_data()), expected, tolerance=1e-7
    )


def test_single_class_logistic_model_has_no_weights_and_predicts_that_class(spark):
    df = spark.range(4).selectExpr("id AS x", "int(id % 2) AS fold", "int(id % 2) AS y")
    assert fit_logistic(df.where("y = 1"), ["x"], "y").weights is None
    predictions_df = cross_val_predict(df, ["x"], "y", folds=2).select(
        "y", "probability", "predicted"
    )
    assert_rows(predictions_df, [(0, 1.0, 1), (1, 0.0, 0)] * 2)


def test_survey_classify_returns_out_of_fold_predictions(spark, root, forms):
    encoded = forms.assign(
        **{
            name: pd.factorize(forms[name])[0]
            for name in ("region", "farmtype", "educ", "remarks")
        }
    )
    labelled = encoded.dropna(subset="cons_general").assign(
        target=lambda rows: (rows.cons_general >= 4).astype(int)
    )
    labelled["fold"] = labelled.groupby("target").id.transform(
        lambda ids: consecutive_folds(len(ids))
    )
    expected = []
    for fold, held_out in labelled.groupby("fold"):
        weights, build_design_matrix = reference_logistic_fit(
            labelled[labelled.fold != fold],
            [*PREDICTORS, "wave", "region", "farmtype", "educ", "remarks"],
        )
        probs = (1 / (1 + np.exp(-build_design_matrix(held_out) @ weights))).tolist()
        expected += [
            (key, fold, y, p, int(p > 0.5))
            for key, y, p in zip(held_out.id, held_out.target, probs)
        ]
    assert_rows(
        farms.survey_classify(spark, dirtiest_data(), root), expected, tolerance=1e-7
    )

    assert read_json(root, "metrics.json")["accuracy"] == pytest.approx(
        np.mean([row[2] == row[4] for row in expected])
    )
    assert sum(
        int(cell[2]) for cell in read_csv_records(f"{root}/confusion_matrix")
    ) == len(labelled)
    assert (
        StoredTable(spark, f"{root}/accuracy_by_region").read().count()
        == labelled.region.nunique()
    )


def least_absolute_error(x, y):
    """Return the minimum MAE of any line. Some optimal line passes through two points, so try every pair."""
    slopes = {
        (y[i] - y[j]) / (x[i] - x[j])
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    }
    return min(
        np.abs(y - slope * x - np.median(y - slope * x)).mean() for slope in slopes
    )


@pytest.mark.parametrize(
    "shape", ["heavy tails", "one far point", "few values", "exact but for one"]
)
def test_lad_regression_minimizes_mae(spark, shape):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 100, 80)
    x, y = {
        "heavy tails": (x, 3 - 0.2 * x + rng.standard_cauchy(80)),
        "one far point": (np.append(x, 2e3), np.append(x + rng.normal(size=80), -50)),
        "few values": (x // 50, x // 30),
        "exact but for one": (x, np.append(1e6, x[1:] / 3)),
    }[shape]
    model = fit_lad_regression(
        create_dataframe(spark, zip(x.tolist(), y.tolist()), "x double, y double"),
        "x",
        "y",
    )
    assert model.mae == pytest.approx(
        np.abs(y - model.slope * x - model.intercept).mean()
    )
    assert model.mae <= 1.0003 * least_absolute_error(x, y)


def test_workforce_regression_fits_noise_free_data_exactly(spark, root):
    df = spark.range(-100, 100, 4).selectExpr(
        "id", "double(id) AS farmsize", "id + 10D AS workforce"
    )
    assert_rows(fit_workforce_line(df, root), [(40, 10, 1.0, 10.0, 0.0, 0.0, 0.0)])
    assert (
        Path(root, "metrics.txt").read_text()
        == "Mean Absolute Error = 0.0, Mean Squared Error = 0.0.\n"
    )
    assert (
        StoredTable(spark, f"{root}/test_predictions").read().where("id >= 60").count()
        == 10
    )


def test_workforce_regression_returns_nulls_for_constant_farm_size(spark, root):
    sizes = [5.0, 5.0, math.nan, None, math.inf, 6.0]
    df = create_table_df(
        spark,
        "farm_survey",
        [{"id": n, "farmsize": x, "workforce": 1.0} for n, x in enumerate(sizes)],
    )
    assert_rows(fit_workforce_line(df, root), [(2, 1, None, None, None, None, None)])
