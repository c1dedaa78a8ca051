"""Tests for encoders, scalers, dataset splits and evaluation metrics."""

import math
from collections import Counter

import pytest

from tests.support import (
    assert_rows,
    dirtiest_data,
    read_csv_records,
    read_json,
    collect_rows,
    create_table_df,
)
from tidewater.ml import encoding, metrics, splits
from tidewater.ml.scaling import Scaler
from tidewater.plans.breaches import jobs as breaches
from tidewater.plans.farms import jobs as farms
from tidewater.plans.farms import stages
from tidewater.sinks.metrics import (
    read_metric_records,
    write_classifier_metrics,
    write_confusion_matrix,
)
from tidewater.sources.literal import create_dataframe
from tidewater.sources.tables import read_table


@pytest.fixture
def names(spark):
    return lambda *values: create_dataframe(
        spark, enumerate(values), "id bigint, name string"
    )


@pytest.mark.parametrize("small_dictionary", [100, 2])
def test_label_encoder_uses_code_point_order_at_any_cardinality(
    spark, root, names, monkeypatch, small_dictionary
):
    monkeypatch.setattr(encoding, "SMALL_DICTIONARY", small_dictionary)
    encoding.LabelEncoder.fit(names("b", "🔑", "Ａ", "B", "", None, "b"), "name").save(
        root
    )
    encoded_df = encoding.LabelEncoder.load(spark, root).encode(
        names("", "b", "Ａ", "🔑", "new", None), "name", "code"
    )
    assert_rows(encoded_df.drop("name"), enumerate([0, 2, 3, 4, 5, 5]))


def test_one_hot_encoder_preserves_training_columns(spark, root):
    schema = "sector string, region string"
    train_df = create_dataframe(spark, [("b", None), ('a"\\', None)], schema)
    encoding.OneHotEncoder.fit(train_df, ["sector", "region"]).save(spark, root)
    encoder = encoding.OneHotEncoder.load(spark, root)
    assert encoder.flag_names == ['sector_a"\\', "sector_b"]
    encoded_df = encoder.encode(
        create_dataframe(
            spark, [("b", "new"), ('a"\\', None), (None, None), ("B", None)], schema
        )
    )
    expected = [
        ([0, 1], ["sector_b"]),
        ([1, 0], ['sector_a"\\']),
        ([0, 0], []),
        ([0, 0], []),
    ]
    assert_rows(encoded_df.select("flags", "set_columns"), expected)


def test_factorize_assigns_codes_in_order_of_first_appearance(names):
    encoded_df = encoding.factorize(names("z", None, "", "z", "a", "Z"), ["name"], "id")
    assert_rows(encoded_df, enumerate([0, -1, 1, 0, 2, 3]))


def test_scalers_handle_missing_values_constants_and_large_offsets(spark):
    schema = "x double, constant double, nothing double"
    df = create_dataframe(
        spark,
        [(1e9 - 1, 0.1, None), (1e9 + 1, 0.1, None), (math.inf, 0.1, math.nan)],
        schema,
    )
    assert_rows(
        Scaler.standard(df, df.columns).transform(df),
        [(x, 0.0, 0.0) for x in (-1.0, 1.0, 0.0)],
    )
    unseen_df = create_dataframe(spark, [(1e9 + 3, 2.1, 5.0)], schema)
    assert_rows(Scaler.min_max(df, df.columns).transform(unseen_df), [(2.0, 2.0, None)])


def test_random_split_has_exact_size_and_depends_only_on_seed_and_keys(spark):
    def get_test_keys(df, seed):
        return {
            key
            for key, subset in collect_rows(splits.split_random(df, "id", 0.1, seed))
            if subset == "test"
        }

    test_keys = get_test_keys(spark.range(30), 42)
    assert len(test_keys) == 3
    assert (
        get_test_keys(spark.range(30).repartition(7), 42)
        == test_keys
        != get_test_keys(spark.range(30), 43)
    )
    assert len(get_test_keys(spark.range(31), 42)) == 4


def test_random_split_is_unbiased(spark):
    reports_df = read_table(spark, dirtiest_data(), "breach_counts")
    rows = sorted(
        breaches.breach_random_split(spark, dirtiest_data())
        .join(reports_df, "row_id")
        .collect(),
        key=lambda r: r[0],
    )
    assert sum(row.subset == "test" for row in rows) == -(-len(rows) // 5)
    for groups in (
        [row.sector for row in rows],
        [index * 10 // len(rows) for index in range(len(rows))],
    ):
        test_counts = Counter(
            group for group, row in zip(groups, rows) if row.subset == "test"
        )
        assert all(
            abs(test_counts[group] - size / 5) <= 2 * math.sqrt(size) + 1
            for group, size in Counter(groups).items()
        )


def test_stratification_assigns_small_classes_to_first_folds(names):
    folds_df = splits.assign_folds(
        names(*"abbbbbbba", None, "c"), ["id"], stratify="name"
    )
    assert_rows(folds_df.drop("name"), enumerate([0, 0, 0, 1, 1, 2, 3, 4, 1, None, 0]))


def test_computes_and_writes_classifier_metrics(spark, root):
    cells = [(0, 0, 6), (0, 1, 10), (1, 0, 4), (1, 1, 85)]
    pairs = [cell[:2] for cell in cells for _ in range(cell[2])] + [
        (None, 1),
        (0, None),
    ]
    df = create_dataframe(spark, pairs, "truth int, guess int")
    scores = metrics.binary_metrics(df, "truth", "guess")
    assert scores == {
        "accuracy": 91 / 105,
        "specificity": 0.375,
        "sensitivity": 85 / 89,
    }
    write_classifier_metrics(spark, root, scores)
    assert read_json(root, "metrics.json") == scores
    assert read_metric_records(spark, root).first() == (
        "accuracy-score",
        91 / 105,
        "PERCENTAGE",
    )
    vocabulary = metrics.label_vocabulary(df, "truth")
    write_confusion_matrix(
        metrics.confusion_matrix(df, "truth", "guess", vocabulary), vocabulary, root
    )
    assert read_json(root, "vocabulary.json") == [0, 1]
    assert read_csv_records(f"{root}/confusion_matrix") == [
        list(map(str, cell)) for cell in cells
    ]
    assert (
        metrics.binary_metrics(df.filter("truth = 1"), "truth", "guess")["specificity"]
        is None
    )


def test_confusion_matrix_includes_zero_counts_and_excludes_unknown_labels(spark):
    df = create_dataframe(spark, [(1, 1), (1, 9), (2, None)], "truth int, guess int")
    matrix_df = metrics.confusion_matrix(
        df, "truth", "guess", metrics.label_vocabulary(df, "truth")
    )
    assert collect_rows(matrix_df) == [(1, 1, 1), (1, 2, 0), (2, 1, 0), (2, 2, 0)]


def test_confusion_matrix_supports_high_cardinality_labels(spark):
    df = spark.range(1_100).selectExpr("id AS truth", "id DIV 2 AS guess")
    matrix_df = metrics.confusion_matrix(
        df, "truth", "guess", metrics.label_vocabulary(df, "truth")
    )
    assert matrix_df.selectExpr("count(*)", "sum(count)").first() == (1_100**2, 1_100)


def test_r_squared_is_null_for_zero_variance_target(spark):
    df = create_dataframe(
        spark,
        [("a", 1, 4.0), ("a", 3, 2.0), ("b", 5, 4.5), ("b", 9, None)],
        "key string, y bigint, p double",
    )
    assert_rows(
        metrics.regression_errors(df, "y", "p", ["key"]),
        [("a", 2, 2.0, 5.0, -4.0), ("b", 1, 0.5, 0.25, None)],
    )


def test_survey_preparation_adapts_to_schema_and_checks_required_columns(spark, root):
    forms_df = create_table_df(
        spark, "farm_survey", [{"id": 9, "age": 50}, {"id": 3, "farmsize": math.nan}]
    )
    extended_df = forms_df.selectExpr(
        "* EXCEPT (educ, remarks, region)", "'x' AS address", "string(id) AS hobby"
    )
    prepared_df = stages.prepare_forms(extended_df, root)
    assert "address" not in prepared_df.columns
    assert_rows(
        prepared_df.select("row_index", "hobby", "farmtype", "farmsize"),
        [(0, 0, -1, None), (1, 1, -1, None)],
    )
    for column in ("id", "info_gew"):
        forms_df.drop(column).write.parquet(
            f"{root}/without {column}/farm_survey.parquet"
        )
        with pytest.raises(KeyError, match=column):
            farms.survey_prepare(spark, f"{root}/without {column}")
