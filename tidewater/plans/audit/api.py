"""Audit API definitions: collections, their fields and their linked child resources."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_values import (
    json_boolean,
    json_date,
    json_integer,
    json_number,
    json_text,
    json_text_array,
)
from tidewater.operators.envelopes import (
    FieldParsers,
    parse_envelopes,
    record_columns,
    to_snake_case,
    explode_records,
)
from tidewater.operators.keyed import latest_per_key
from tidewater.sources.web_api import ResponseSource

AREAS = "organisationalAreas"
ACTIONS = "workflowActions"
METADATA = "metadataValues"


class Collection(NamedTuple):
    """A paginated API collection: its endpoint path, id field, other fields and child resource kinds."""

    path: str
    id_field: str
    fields: FieldParsers
    child_kinds: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        """The snake_case column name of the id field."""
        return to_snake_case(self.id_field)


_TYPE_FIELDS = {"title": json_text, "active": json_boolean}

COLLECTIONS = {
    "audits": Collection(
        "/api/audit/audits",
        "auditId",
        {
            "title": json_text,
            "auditTypeId": json_integer,
            "status": json_text,
            "startDate": json_date,
            "riskScore": json_number,
            "leadAuditor.userId": json_integer,
            "leadAuditor.name": json_text,
            "leadAuditor.office.code": json_text,
            "tags": json_text_array,
        },
        (AREAS, ACTIONS),
    ),
    "findings": Collection(
        "/api/audit/findings",
        "findingId",
        {
            "auditId": json_integer,
            "findingTypeId": json_integer,
            "title": json_text,
            "description": json_text,
            "status": json_text,
        },
        (AREAS,),
    ),
    "issues": Collection(
        "/api/issue/issues",
        "issueId",
        {"title": json_text, "status": json_text},
        (AREAS, ACTIONS, METADATA),
    ),
    "audittypes": Collection("/api/audit/audittypes", "auditTypeId", _TYPE_FIELDS),
    "findingtypes": Collection(
        "/api/audit/findingtypes", "findingTypeId", _TYPE_FIELDS
    ),
}
PARENT_KINDS = [
    kind for kind, collection in COLLECTIONS.items() if collection.child_kinds
]

ACTION_FIELDS = {
    "actionTypeId": json_integer,
    "sequence": json_integer,
    "title": json_text,
    "instructions": json_text,
    "actioneeType": json_text,
    "actioneeUserId": json_integer,
    "actioneeUserFirstName": json_text,
    "actioneeUserSurname": json_text,
    "actioneeGroupId": json_integer,
    "actioneeGroupCode": json_text,
    "actioneeGroupTitle": json_text,
    "issuedDate": json_date,
    "targetDate": json_date,
    "completedDate": json_date,
    "status": json_text,
    "result": json_text,
}
METADATA_FIELDS = {
    "metadataTypeId": json_integer,
    "title": json_text,
    "dataType": json_text,
    "fieldType": json_text,
    "displayLabel": json_text,
    "tooltip": json_text,
    "value": json_text,
}


def flatten_pages(
    parsed_pages: DataFrame,
    collection: Collection,
    *extra_cols: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record: `response_id`, `record_no`, page columns in `keep`, typed fields and `extra_cols`."""
    fields = [
        *record_columns({collection.id_field: json_integer, **collection.fields}),
        *extra_cols,
    ]
    return explode_records(parsed_pages, "response_id", *keep).select(
        "response_id", "record_no", *keep, *fields
    )


def other_fields(collection: Collection) -> Column:
    """Return the top-level fields not mapped directly to a column as a JSON object, or null if there are none."""
    fields = F.col("record").try_cast("map<string, variant>")
    unmapped = F.map_filter(
        fields, lambda name, _: ~name.isin(collection.id_field, *collection.fields)
    )
    return F.nullif(F.to_json(unmapped), F.lit("{}")).alias("other_fields")


def get_latest_records(
    parsed_pages: DataFrame, collection: Collection, *extra_cols: Column
) -> DataFrame:
    """Return the latest record per id, since an updated version may appear on a later page. Null ids are dropped."""
    records = flatten_pages(parsed_pages, collection, *extra_cols).filter(
        f"{collection.id_column} IS NOT NULL"
    )
    order_cols = ["response_id", "record_no"]
    return latest_per_key(records, [collection.id_column], order_cols).drop(*order_cols)


def _child_path(parent_kind: str, child_kind: str) -> Column:
    if (parent_kind, child_kind) == ("audits", ACTIONS):
        return F.expr(
            "concat('/api/audit/audits/', audit_id, '/findings/workflowactions')"
        )
    return F.col(to_snake_case(child_kind))


def build_child_requests(
    source: ResponseSource,
    parent_kind: str,
    child_kinds: Sequence[str],
    parsed_pages: DataFrame | None = None,
) -> DataFrame:
    """Return one row per current parent and child kind, with the `request_path` for fetching those children.

    Pass `parsed_pages` to reuse parent pages that have already been parsed.
    """
    for child_kind in child_kinds:
        if (
            parent_kind not in COLLECTIONS
            or child_kind not in COLLECTIONS[parent_kind].child_kinds
        ):
            raise ValueError(
                f"the API has no {child_kind!r} for {parent_kind!r}; names are case-sensitive"
            )
    links = COLLECTIONS[parent_kind]._replace(
        fields=dict.fromkeys(child_kinds, json_text)
    )
    parents = get_latest_records(
        (
            parse_envelopes(source.pages(links.path))
            if parsed_pages is None
            else parsed_pages
        ),
        links,
    )
    stack_args = (
        column
        for kind in child_kinds
        for column in (F.lit(kind), _child_path(parent_kind, kind))
    )
    return parents.select(
        F.lit(parent_kind).alias("parent_kind"),
        F.expr(f"{links.id_column} AS parent_id"),
        F.stack(F.lit(len(child_kinds)), *stack_args).alias(
            "child_kind", "request_path"
        ),
    )
