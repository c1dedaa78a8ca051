"""Strict JSON parsing and serialization.

Spark's built-in parsers ignore trailing content and coerce types, so both "17" and 12.5 are accepted as integers.
These expressions accept only complete objects and values whose JSON type matches the requested type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import parse_date
from tidewater.operators.columns import with_column_computed_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'


def parse_object(text: Column, fields: str) -> Column:
    """Parse exactly one JSON object into a struct with the given `fields`, e.g. 'a: string, b: variant'.

    Return null for any other input. A sentinel object is appended before parsing, and the parser only reaches it if
    the input is not truncated and has no trailing content. The sentinel contains the input's hash, so the input
    cannot spoof it. Declare fields whose type may vary as string or variant, because a single type mismatch
    invalidates the whole object.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_end":'), sentinel, F.lit("}]}")
    )
    parsed = F.from_json(
        wrapped_json,
        f"items array<struct<{fields}, _end: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(wrapper: Column) -> Column:
        items = wrapper["items"]
        is_valid = (
            wrapper["corrupt"].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)["_end"] == sentinel)
        )
        return F.when(is_valid, F.get(items, 0))

    # Bind the parsed struct to a lambda variable to avoid reparsing the JSON on each reference.
    return F.transform(F.array(parsed), extract_object)[0]


def with_parsed_json(df: DataFrame, column_name: str, parse_expr: Column) -> DataFrame:
    """Add a parsed JSON column, evaluated once per row. Variants keep the last value of a duplicate key.

    Spark rejects duplicate keys by default. Tasks read the config that allows them at execution time, so it is left
    enabled for the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_computed_once(df, column_name, parse_expr)


def quote_numbers(text: Column) -> Column:
    """Quote every number in a JSON string so that parsing preserves its exact digits."""
    return F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')


def unescape_surrogates(text: Column) -> Column:
    """Decode the escaped surrogate pairs that Spark writes to JSON for characters such as emoji."""

    def decode_token(token: Column) -> Column:
        decoded = F.from_json(
            F.concat(F.lit('["'), token, F.lit('"]')), "array<string>"
        )[0]
        return F.when(token.startswith(r"\uD"), decoded).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"(?:\\uD...)++|\\.|[^\\]++"), 0)
    return F.when(
        text.contains(r"\uD"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(text)


def json_field(value: Column, *keys: str) -> Column:
    """Extract the variant at a nested key path, or null if any part of the path is missing."""
    if any('"' in key for key in keys):
        # Keys containing double quotes cannot be used in the variant path, so fall back to slower map lookups.
        return reduce(
            lambda parent, key: parent.try_cast("map<string, variant>")[key],
            keys,
            value,
        )
    return F.try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def json_text(value: Column) -> Column:
    """Cast a variant to string, decoding JSON strings and serializing other non-null values as JSON."""
    return value.try_cast("string")


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint, or return null if it is not an unquoted 64-bit integer."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast a variant to double, or return null if it is not an unquoted number."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_boolean(value: Column) -> Column:
    """Cast a variant to boolean, or return null if it is not a JSON boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_date(value: Column) -> Column:
    """Parse a variant containing a yyyy-MM-dd string as a date."""
    return parse_date(json_text(value))


def json_array(value: Column) -> Column:
    """Cast a variant containing a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def json_text_array(value: Column) -> Column:
    """Cast a variant containing a JSON array to an array of strings."""
    return value.try_cast("array<string>")


def json_literal(value: Column) -> Column:
    """Serialize any value as compact JSON, writing null as `null`."""
    array_json = F.to_json(
        F.array(value), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return F.substring(array_json, 2, F.length(array_json) - 2)
