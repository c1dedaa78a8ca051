"""Parse API response envelopes of the form {"result": {NAME: [records], ...}}.

The first key of `result`, in document order, determines the response kind. Schema inference and the variant type both
sort keys, so `result` is parsed as a map of strings to preserve key order. Each record is held as a separate variant
until a job selects its fields, so pages can be any size and a malformed record or field does not affect the others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_values import json_field, parse_object, with_parsed_json

# First keys that identify a special response kind. Any other key holds a plain list of records.
RESPONSE_KINDS = {"error_Code": "error", "values": "values", "actions": "actions"}

_STRING_LIKE_ARRAY = r'"(\[|\\u005[bB])'

# Maps each dotted field path in a record to the `json_values` function that parses it.
FieldParsers = Mapping[str, Callable[[Column], Column]]


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Parse `response_body` and add `result_keys`, `result_lists`, `first_key`, `response_kind` and `records`.

    The kind is 'unreadable' unless the body is a single complete JSON object whose `result` is a non-empty object.
    `result_lists` holds the JSON text of the array under each key, and `records` holds the elements under the first
    key. Both are null where the value is not an array.
    """
    body = F.col("response_body")
    result = F.col("_result")
    # The array [1] and the string "[1]" are indistinguishable once parsed as strings. To disambiguate, reparse the
    # rare body that contains such a string with a space inserted before the bracket.
    reparsed = _result(F.regexp_replace(body, _STRING_LIKE_ARRAY, '" $1'))
    disambiguated = F.when(
        body.contains('"[') | body.contains(r'"\u005'), reparsed
    ).otherwise(result)
    arrays = F.zip_with(
        F.map_values(result),
        F.map_values(disambiguated),
        lambda text, v: F.when(v.startswith("["), text),
    )
    parsed = with_parsed_json(
        with_parsed_json(responses, "_result", _result(body)), "result_lists", arrays
    )

    when_clauses = " ".join(
        f"WHEN first_key = '{key}' THEN '{kind}'"
        for key, kind in RESPONSE_KINDS.items()
    )
    parsed = parsed.withColumn("result_keys", F.map_keys(result)).withColumn(
        "first_key", F.get("result_keys", 0)
    )
    kind = F.expr(
        f"CASE WHEN first_key IS NULL THEN 'unreadable' {when_clauses} ELSE 'other' END"
    )
    return with_parsed_json(
        parsed.withColumn("response_kind", kind).drop("_result"),
        "records",
        _records_at_index(F.lit(0)),
    )


def records_by_key(key: str) -> Column:
    """Return a parsed response's records under `key`, or null if there is no such array. Use `with_parsed_json` to add it."""
    return _records_at_index(F.array_position("result_keys", key).cast("int") - 1)


def _result(body: Column) -> Column:
    return parse_object(body, "result: map<string, string>")["result"]


def _records_at_index(index: Column) -> Column:
    return F.from_json(F.get("result_lists", index), "array<variant>")


def explode_records(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed responses into one row per record: `passthrough_cols`, a zero-based `record_no` and `record`."""
    return parsed.selectExpr(
        *passthrough_cols, "posexplode(records) AS (record_no, record)"
    )


def first_field_values() -> Column:
    """Return the variant value of the first field, in document order, of each record in a parsed response."""

    def get_first_field(record: Column, record_json: Column) -> Column:
        is_object = F.schema_of_variant(record).startswith("OBJECT")
        return F.when(
            is_object,
            F.get(F.map_values(F.from_json(record_json, "map<string, variant>")), 0),
        )

    return F.zip_with(
        "records",
        F.from_json(F.get("result_lists", 0), "array<string>"),
        get_first_field,
    )


def to_snake_case(path: str) -> str:
    """Convert a field path to a snake_case column name: leadAuditor.userId becomes lead_auditor_user_id."""
    return re.sub(r"\.|(?<=[a-z0-9])(?=[A-Z])", "_", path).lower()


def record_columns(parsers: FieldParsers, record_col: str = "record") -> list[Column]:
    """Return typed, snake_case columns for a record's fields. Missing or unparseable values are null."""
    record = F.col(record_col)
    return [
        parse(json_field(record, *path.split("."))).alias(to_snake_case(path))
        for path, parse in parsers.items()
    ]
