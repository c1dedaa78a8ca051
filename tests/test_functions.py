"""Tests for column expressions and operators, using synthetic dirty data."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tests.support import assert_rows, collect_rows, utc
from tidewater.functions import json_values, numbers, text, times
from tidewater.operators import columns
from tidewater.session import changed_settings
from tidewater.sources.literal import as_schema, create_dataframe

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each `cases` key, typed as `input_type`, to its value."""

    def assert_outputs(column_fn, input_type, cases):
        df = create_dataframe(
            spark, [[value] for value in cases], f"value {input_type}"
        )
        with changed_settings(
            spark, {"spark.sql.session.timeZone": "America/New_York"}
        ):
            results = [
                row[0] for row in collect_rows(df.select(column_fn(F.col("value"))))
            ]
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_nan_and_non_finite_to_null_conversion(check):
    check(
        numbers.nan_to_null,
        "double",
        {NAN: None, INFINITY: INFINITY, 1.5: 1.5, None: None},
    )
    check(
        numbers.finite_or_null,
        "double",
        {NAN: None, INFINITY: None, -INFINITY: None, 0.0: 0.0},
    )


def test_thresholds_and_rounding(check):
    check(
        lambda value: numbers.binarize(value, 4),
        "double",
        {3.9: 0, 4.0: 1, NAN: None, None: None},
    )
    check(
        numbers.adjust_count, "double", {5.9: 4, 0.5: 0, -3.0: 0, None: None, NAN: None}
    )
    check(
        lambda value: numbers.adjust_count(value, clip=False),
        "double",
        {0.5: -1, -0.5: -2},
    )
    check(numbers.round_even, "double", {2.5: 2.0, 3.5: 4.0, -2.5: -2.0})


def test_text_and_path_functions(check):
    check(
        text.decode_utf8,
        "binary",
        {"é🔑".encode(): "é🔑", b"": "", b"pr\xf6be": None, b"\xed\xa0\x80": None},
    )
    check(text.strip_quotes, "string", {'a "b" \\"': "a b \\", None: None})
    check(text.last_segment, "string", {"/a/b?page=1/2": "b", "plain": "plain"})
    check(text.parent_folder, "string", {"a/b/c.json": "a/b", "c.json": ""})
    check(
        lambda path: text.rewrite_path(path, "in/", "done/x"),
        "string",
        {"a/in/in/b": "a/done/xin/b", "a/b": "a/b"},
    )


def test_parse_date_is_strict(check):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T00:00",
        "2024",
        "",
        None,
    ]
    check(
        times.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_timestamp_accepts_only_service_formats(check):
    invalid = [
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00Z",
        "2024-03-10 02:30:00.1234567",
        "02/30/2024",
        " 01/01/1990",
    ]
    valid = {
        "2024-03-10 02:30:00": utc("2024-03-10 02:30:00"),
        "2024-03-10T02:30:00.5Z": utc("2024-03-10 02:30:00.500"),
        "12/31/1990": utc("1990-12-31"),
    }
    check(
        times.parse_timestamp,
        "string",
        {**valid, **dict.fromkeys([*invalid, "2024-01-01 24:00:00"])},
    )


def test_parse_iso_timestamp(check):
    equivalent_times = [
        "02:30:00Z",
        "02:30:00",
        "02:30:00.000",
        "04:30:00+02:00",
        "01:00:00-0130",
        "02:30",
        "02:30Z",
        "03:30+01",
    ]
    invalid = [
        "2024-03-10",
        "pending",
        "1710037800",
        "2024-02-30T00:00:00Z",
        "2024-03-10T02:30:00 UTC",
    ]
    invalid += [
        "20240310T02:30:00Z",
        "2024-03-10T023000Z",
        "20240230T0000",
        "2024-03-10T02:3000",
    ]
    valid = {
        f"2024-03-10T{time_of_day}": utc("2024-03-10 02:30:00")
        for time_of_day in equivalent_times
    }
    valid |= dict.fromkeys(
        ["20240310T023000Z", "20240310T0330+0100", "20240310T023000"],
        utc("2024-03-10 02:30"),
    )
    valid |= dict.fromkeys(
        ["2024-03-10T02:30:00,5Z", "20240310T023000,50"], utc("2024-03-10 02:30:00.5")
    )
    check(times.parse_iso_timestamp, "string", {**valid, **dict.fromkeys(invalid)})


def test_timestamp_functions_use_utc_regardless_of_session_time_zone(check):
    timestamp = utc("2024-03-01 02:30:59.999999")
    pre_epoch = utc("1969-12-31 23:59:59.5")
    check(
        times.format_timestamp,
        "timestamp",
        {
            timestamp: "2024-03-01T02:30:59Z",
            pre_epoch: "1969-12-31T23:59:59Z",
            None: None,
        },
    )
    check(
        times.epoch_millis,
        "timestamp",
        {timestamp: 1_709_260_259_000, pre_epoch: -1_000},
    )
    check(
        times.utc_date,
        "timestamp",
        {timestamp: date(2024, 3, 1), pre_epoch: date(1969, 12, 31)},
    )
    check(times.utc_hour, "timestamp", {timestamp: 2, utc("2024-03-10 02:30:00"): 2})
    check(times.utc_month, "timestamp", {timestamp: "2024-03"})
    check(times.hour_start, "timestamp", {pre_epoch: utc("1969-12-31 23:00:00")})
    check(
        lambda value: times.shift_time(value, -600),
        "timestamp",
        {pre_epoch: utc("1969-12-31 23:49:59.5")},
    )


def test_parse_object_requires_single_complete_json_object(check):
    malformed = [
        '{"a":"x"',
        '{"a":"x"} junk',
        '{"a":"x"}{}',
        '{"a":"x"},{}',
        '{"a":"x"}]}',
        "{'a':'x'}",
        '{"a":"\\u12","b":1}',
    ]
    other_invalid = [
        '[{"a":"x"}]',
        "null",
        "5",
        '"text"',
        "",
        '{"a":NaN}',
        None,
        '{"a":"x"},{"_end":1}]} junk',
    ]
    cases = {
        ' {\n"b": [1], "a" : "x"} ': True,
        "{}": True,
        **dict.fromkeys(malformed + other_invalid, False),
    }
    check(
        lambda body: json_values.parse_object(body, "a: string").isNotNull(),
        "string",
        cases,
    )


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            json_values.json_integer,
            {
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                '"17"': None,
            },
        ),
        (
            json_values.json_integer,
            {"-3": -3, "12.0": None, "1e2": None, "true": None, "null": None},
        ),
        (
            json_values.json_number,
            {"3": 3.0, "0.1": 0.1, '"2"': None, "true": None, "[1]": None},
        ),
        (json_values.json_boolean, {"false": False, "1": None, '"true"': None}),
        (
            json_values.json_text,
            {
                '"007"': "007",
                '""': "",
                "null": None,
                '"null"': "null",
                "[1, 2]": "[1,2]",
            },
        ),
        (
            json_values.json_date,
            {'"2024-06-30"': date(2024, 6, 30), '"2024-06-31"': None, "5": None},
        ),
        (
            json_values.json_text_array,
            {'["a",null]': ["a", None], "[]": [], '"[1]"': None},
        ),
    ],
)
def test_json_extractors_respect_value_types(check, read, cases):
    check(lambda value: read(F.parse_json(value)), "string", cases)


@pytest.mark.parametrize("name", ["a.b", "[0]", "", "both '\" quotes"])
def test_json_field_supports_arbitrary_names(check, name):
    cases = {
        json.dumps({"outer": {name: "found"}}): "found",
        '{"outer": 5}': None,
        "{}": None,
    }
    check(
        lambda body: json_values.json_text(
            json_values.json_field(F.parse_json(body), "outer", name)
        ),
        "string",
        cases,
    )


def test_json_literal_uses_minimal_escaping(check):
    check(
        json_values.json_literal,
        "string",
        {'é"\\/\t🔑': '"é\\"\\\\/\\t🔑"', None: "null"},
    )


def test_selects_columns_by_name_and_type(spark):
    df = create_dataframe(spark, [], "id int, `a.cov` string, Cover string, age int")
    assert columns.drop_matching_columns(df, ["id"], ["cov"]).columns == [
        "Cover",
        "age",
    ]
    assert columns.columns_of_type(df, StringType) == ["a.cov", "Cover"]
    with pytest.raises(KeyError, match="ID"):
        columns.drop_matching_columns(df, ["ID"])


def test_drop_empty_rows_removes_only_all_null_or_nan_rows(spark):
    df = create_dataframe(
        spark,
        [(1, None, NAN), (2, "", None), (3, None, 0.0)],
        "id int, note string, size double",
    )
    assert_rows(columns.drop_empty_rows(df, ignore=["id"]).select("id"), [(2,), (3,)])


def test_schema_alignment_and_union_by_name(spark):
    df = create_dataframe(spark, [(1, "extra", 2)], "b int, c string, a int")
    assert_rows(
        columns.align_to_schema(df, as_schema("a int, missing int, b double")),
        [(2, 0, 1.0)],
    )
    other_df = create_dataframe(spark, [(3, True)], "a int, d boolean")
    assert_rows(
        columns.union_by_name([df, other_df, other_df]),
        [(1, "extra", 2, None)] + [(None, None, 3, True)] * 2,
    )


def test_flatten_structs_preserves_arrays(spark):
    schema = "lead struct<name: string, office: struct<code: int>>, tags array<int>"
    flattened_df = columns.flatten_structs(
        create_dataframe(spark, [({"name": "x", "office": None}, [1])], schema)
    )
    assert flattened_df.columns == ["lead.name", "lead.office.code", "tags"]
    assert_rows(flattened_df, [("x", None, [1])])
