"""JSON records as cells, and cells as a wide table whose columns are added and widened as the records change."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_values import unescape_surrogates, with_parsed_json
from tidewater.functions.text import quoted
from tidewater.operators.columns import union_by_name
from tidewater.operators.flatten import MAX_FIELDS, make_unique_names
from tidewater.sources.literal import collect_at_most
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import RESERVED_COLUMNS

KIND_TYPES = {
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "text": "string",
}
# A double forgets whether it was written as 2 or 2.0. This column remembers, for when its column has to become text.
NUMBER_TEXTS = "_number_texts"

_EXPLODE_MEMBERS_SQL = "inline(arrays_zip(sequence(1, size(texts)), map_keys(texts), map_values(texts), map_values(variants)))"
_VALUE_KIND_SQL = """
    CASE regexp_substr(schema_of_variant(value), '[A-Z]+')
         WHEN 'OBJECT' THEN 'object' WHEN 'BIGINT' THEN 'integer' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'DECIMAL' THEN 'number' WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' ELSE 'text' END AS kind"""


def explode_to_cells(records: DataFrame, key: str, json: str) -> DataFrame:
    """One row of `key, name, kind, text` for every value in the JSON objects of a table with a unique key.

    Nested names are joined by dots, arrays stay whole as JSON text, and of a repeated name the last value counts.
    Nulls and empty texts give no cell.
    """
    objects = records.selectExpr(
        key, "string(NULL) AS name", "array(0) AS places", f"{json} AS text"
    )
    levels = []
    while not levels or not objects.isEmpty():
        parsed = with_parsed_json(
            objects, "texts", F.from_json("text", "map<string, string>")
        )
        parsed = with_parsed_json(
            parsed, "variants", F.from_json("text", "map<string, variant>")
        ).filter("size(texts) > 0")
        backwards = "reverse(map_keys(texts)) AS backwards"
        members = parsed.selectExpr(
            key,
            "name",
            "places",
            backwards,
            f"{_EXPLODE_MEMBERS_SQL} AS (place, field, text, value)",
        )
        members = members.filter(
            "array_position(backwards, field) + place = size(backwards) + 1"
        )
        position = (
            "concat_ws('.', name, field) AS name",
            "array_append(places, place) AS places",
        )
        levels.append(
            materialize(members.selectExpr(key, *position, _VALUE_KIND_SQL, "text"))
        )
        objects = levels[-1].filter("kind = 'object'")

    is_array = F.col("kind") == "array"
    kind = F.when(is_array, "text").otherwise(F.col("kind")).alias("kind")
    text = (
        F.when(is_array, unescape_surrogates(F.col("text")))
        .otherwise(F.col("text"))
        .alias("text")
    )
    leaves = union_by_name(levels).filter("kind <> 'object'").repartition(key)
    cells = leaves.groupBy(key, "name").agg(
        F.max_by(F.struct(kind, text), "places").alias("cell")
    )
    return cells.select(key, "name", "cell.*").filter("text <> ''")


class Field(NamedTuple):
    """A flattened field: its exact name, its column's name, which must differ by more than case, and its kind."""

    name: str
    column: str
    kind: str

    @property
    def value(self) -> Column:
        """The field's column."""
        return F.col(quoted(self.column))


class WideTableLayout:
    """The fields of a wide table, beside the columns in `kept`. A typed table carries them in its own schema."""

    def __init__(self, kept: list[str], kinds: Mapping[str, str]):
        columns = make_unique_names(
            (name or "_" for name in kinds), [*kept, NUMBER_TEXTS, *RESERVED_COLUMNS]
        )
        self.kept = kept
        self.fields = [
            Field(name, column, kinds[name]) for name, column in zip(kinds, columns)
        ]

    @classmethod
    def of(cls, table: DataFrame, kept: list[str]) -> WideTableLayout:
        """The layout of a table that `typed` made."""
        return cls(
            kept,
            dict(
                column.metadata["field"]
                for column in table.schema
                if "field" in column.metadata
            ),
        )

    def widened(
        self, cells: DataFrame, max_fields: int = MAX_FIELDS
    ) -> WideTableLayout:
        """This layout with the cells' new fields added, and each kind made the first that fits old and new values."""
        kinds = {field.name: field.kind for field in self.fields}
        found = cells.groupBy("name").agg(F.collect_set("kind"))
        for name, new in sorted(
            collect_at_most(found, max_fields, "fields in the records")
        ):
            seen = {*new, kinds.get(name, new[0])}
            kinds[name] = (
                new[0]
                if len(seen) == 1
                else "number" if seen == {"integer", "number"} else "text"
            )
        return WideTableLayout(self.kept, kinds)

    def spread(self, cells: DataFrame) -> DataFrame:
        """Cells as a wide table of texts."""
        rows = cells.groupBy(self.kept).agg(
            F.map_from_entries(F.collect_list(F.struct("name", "text"))).alias("_row")
        )
        return rows.select(
            *self.kept,
            *(F.col("_row")[field.name].alias(field.column) for field in self.fields),
        )

    def typed(self, texts: DataFrame) -> DataFrame:
        """A wide table of texts with each field in its kind's type. Fields that it lacks are null."""
        lacking = [
            field.column for field in self.fields if field.column not in texts.columns
        ]
        texts = texts.withColumns(dict.fromkeys(lacking, F.lit(None).cast("string")))
        values = (
            f.value.cast(KIND_TYPES[f.kind]).alias(f.column, metadata={"field": f[::2]})
            for f in self.fields
        )
        numbers = (
            part
            for f in self.fields
            if f.kind == "number"
            for part in (F.lit(f.name), f.value)
        )
        return texts.select(
            *self.kept,
            *values,
            F.create_map(*numbers).cast("map<string, string>").alias(NUMBER_TEXTS),
        )

    def as_texts(self, table: DataFrame) -> DataFrame:
        """The wide table of texts from which a typed one was made."""
        texts = (
            (
                F.col(NUMBER_TEXTS)[f.name]
                if f.kind == "number"
                else f.value.cast("string")
            )
            for f in self.fields
        )
        return table.select(
            *self.kept,
            *(text.alias(field.column) for text, field in zip(texts, self.fields)),
        )

    def as_cells(self, table: DataFrame) -> DataFrame:
        """A typed table's non-null values as rows with `column_name, column_kind, text_value, number_value`."""

        def cell(field: Field) -> Column:
            text, number = (
                (F.lit(None), field.value)
                if field.kind == "number"
                else (field.value, F.lit(None))
            )
            name = F.lit(field.name).alias("column_name")
            kind = F.lit(field.kind).alias("column_kind")
            values = text.cast("string").alias("text_value"), number.cast(
                "double"
            ).alias("number_value")
            return F.struct(name, kind, *values)

        cells = table.select(*self.kept, F.inline(F.array(*map(cell, self.fields))))
        return cells.filter("text_value IS NOT NULL OR number_value IS NOT NULL")
