"""Flatten JSON records that have no declared schema.

Records are first grouped and counted by schema (field names and types). Only one example of each schema is then
traversed, so field inference costs a single aggregation over the records regardless of nesting depth.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_values import (
    json_boolean,
    json_field,
    json_integer,
    json_number,
    json_text,
)
from tidewater.operators.columns import union_by_name
from tidewater.storage.scratch import materialize

MAX_FIELDS = 5_000

# Maps each field path to the variant types observed at that path.
InferredFields = dict[tuple[str, ...], set[str]]


def infer_record_schemas(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `record_count` and one `example` per group and schema (`shape`) of the variant column `record`."""
    grouped = records.groupBy(*by, F.expr("schema_of_variant(record) AS shape"))
    return materialize(
        grouped.agg(
            F.count("*").alias("record_count"), F.first("record").alias("example")
        )
    )


def extract_leaf_fields(schemas: DataFrame) -> DataFrame:
    """Return one row per schema and leaf (non-null, non-object) value, with its `path` and `value_type`."""
    base_cols = [name for name in schemas.columns if name != "example"]
    objects = schemas.selectExpr(
        *base_cols, "CAST(array() AS array<string>) AS path", "example AS value"
    )
    levels = []
    while not levels or not objects.isEmpty():
        entries = objects.selectExpr(
            *base_cols, "path", "explode(try_cast(value AS map<string, variant>))"
        )
        level = entries.selectExpr(
            *base_cols, "array_append(path, key) AS path", "value"
        )
        levels.append(
            level.selectExpr(
                *base_cols, "path", "schema_of_variant(value) AS value_type"
            )
        )
        objects = level.filter("schema_of_variant(value) LIKE 'OBJECT%'")
    return union_by_name(levels).filter(
        "value_type <> 'VOID' AND value_type NOT LIKE 'OBJECT%'"
    )


def infer_fields(
    records: DataFrame, by: str, max_fields: int = MAX_FIELDS
) -> dict[str, InferredFields]:
    """Infer the populated field paths and their types for each value of the column `by`.

    Raises ValueError if a group has more than `max_fields` paths.
    """
    leaves = extract_leaf_fields(infer_record_schemas(records, [by]))
    field_types = leaves.groupBy(by, "path").agg(
        F.expr("collect_set(regexp_substr(value_type, '[A-Z]+'))")
    )
    numbered = field_types.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {by} ORDER BY path) AS number"
    )
    fields: dict[str, InferredFields] = {}
    for group, path, value_types, number in sorted(
        numbered.filter(F.col("number") <= max_fields + 1).collect()
    ):
        if number > max_fields:
            raise ValueError(f"{group} has more than {max_fields:,} fields")
        fields.setdefault(group, {})[tuple(path)] = set(value_types)
    return fields


def merge_fields(groups: Iterable[InferredFields]) -> InferredFields:
    """Merge the inferred fields of several groups, taking the union of the types at each path."""
    merged: InferredFields = {}
    for fields in groups:
        for path, value_types in fields.items():
            merged.setdefault(path, set()).update(value_types)
    return merged


def _text_unless_object(value: Column) -> Column:
    return F.when(~F.schema_of_variant(value).startswith("OBJECT"), json_text(value))


def _select_parser(value_types: set[str]) -> Callable[[Column], Column]:
    if value_types == {"BIGINT"}:
        return json_integer
    if value_types <= {"BIGINT", "DECIMAL", "DOUBLE"}:
        return json_number
    return json_boolean if value_types == {"BOOLEAN"} else _text_unless_object


def make_unique_names(names: Iterable[str], reserved_names: Iterable[str]) -> list[str]:
    """Append underscores to resolve name collisions, ignoring case as Spark does for column names."""
    used = {name.lower() for name in reserved_names}
    unique = []
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        unique.append(name)
    return unique


def flatten_records(
    records: DataFrame, fields: InferredFields, separator: str = "."
) -> DataFrame:
    """Replace the variant column `record` with one column per field, joining nested names with `separator`.

    Each column uses the narrowest of bigint, double, boolean and string that fits all its values. Arrays are kept as
    JSON strings, and missing fields are null.
    """
    base_cols = [name for name in records.columns if name != "record"]
    record = F.col("record")
    names = make_unique_names((separator.join(path) for path in fields), base_cols)
    values = (
        _select_parser(value_types)(json_field(record, *path))
        for path, value_types in fields.items()
    )
    return records.select(
        *base_cols, *(value.alias(name) for value, name in zip(values, names))
    )
