"""Bridge tables that link child records to their parent's id.

An API error response produces one placeholder row for the parent, which distinguishes it from a parent with an empty
child list (no rows). An unusable response produces no rows and is reported as a problem.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_values import (
    json_array,
    json_date,
    json_field,
    json_integer,
    json_text,
    with_parsed_json,
)
from tidewater.operators.columns import union_by_name
from tidewater.operators.envelopes import (
    FieldParsers,
    first_field_values,
    parse_envelopes,
    record_columns,
    records_by_key,
)
from tidewater.plans.audit.api import (
    ACTION_FIELDS,
    ACTIONS,
    AREAS,
    METADATA_FIELDS,
    build_child_requests,
)
from tidewater.sources.web_api import ResponseSource
from tidewater.storage.scratch import materialize

_PROBLEM_SQL = """
    CASE WHEN children IS NOT NULL THEN NULL
         WHEN request_path IS NULL THEN 'no link'
         WHEN response_id IS NULL THEN 'no response'
         WHEN response_kind = 'unreadable' THEN 'unreadable'
         ELSE concat('unexpected content under ', first_key) END AS problem"""


class Bridge(NamedTuple):
    """Bridge table rows, with `is_error` flagging placeholders, plus one row per requested parent."""

    marked_rows: DataFrame
    parents: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The output rows, without the `is_error` flag."""
        return self.marked_rows.drop("is_error")

    @property
    def problems(self) -> DataFrame:
        """The parents whose response could not be used, with the reason."""
        return self.parents.filter("problem IS NOT NULL")


def _child_records(parent_kind: str, child_kind: str) -> Column:
    """Return the expression that extracts child records from a parsed response for this parent and child kind."""
    if child_kind == AREAS:
        return first_field_values()
    if parent_kind == "audits":
        return records_by_key("associatedFindings")
    return F.expr("IF(response_kind IN ('actions', 'values'), records, NULL)")


def _fetch_child_responses(
    source: ResponseSource, requests: DataFrame, children: Column
) -> DataFrame:
    """Fetch and parse the responses once, adding `children` or a `problem` to each request."""
    placeholder = F.expr(
        "IF(response_kind = 'error', array(CAST(NULL AS variant)), NULL)"
    )
    parsed = with_parsed_json(
        parse_envelopes(source.fetch(requests)),
        "children",
        F.coalesce(placeholder, children),
    )
    return materialize(
        parsed.selectExpr(*requests.columns, "response_kind", "children", _PROBLEM_SQL)
    )


def _explode_children(responses: DataFrame) -> Bridge:
    """Explode the responses into one row per child, stored in the variant column `record`."""
    columns = (
        "parent_kind",
        "parent_id",
        "response_kind = 'error' AS is_error",
        "explode(children) AS record",
    )
    return Bridge(
        responses.selectExpr(*columns), responses.drop("response_kind", "children")
    )


def area_bridge(source: ResponseSource, parent_kinds: Sequence[str]) -> Bridge:
    """Link `parent_kind` and `parent_id` to `orgid`: an area record's first field (its name varies), or 0 on error."""
    requests = union_by_name(
        build_child_requests(source, kind, [AREAS]) for kind in parent_kinds
    )
    return _areas(_fetch_child_responses(source, requests, first_field_values()))


def build_issue_bridge(source: ResponseSource, child_kind: str) -> Bridge:
    """Build a bridge from each issue to its full workflow action or metadata records."""
    if child_kind == AREAS:
        raise ValueError("areas are ids and not whole records; use area_bridge")
    requests = build_child_requests(source, "issues", [child_kind])
    records, parents = _explode_children(
        _fetch_child_responses(source, requests, _child_records("issues", child_kind))
    )
    fields = record_columns(ACTION_FIELDS if child_kind == ACTIONS else METADATA_FIELDS)
    return Bridge(
        records.select(F.expr("parent_id AS issueid"), *fields, "is_error"), parents
    )


def build_audit_action_bridge(source: ResponseSource) -> Bridge:
    """Build a bridge of the actions for each audit finding, with both the audit id and the finding id."""
    requests = build_child_requests(source, "audits", [ACTIONS])
    return _build_action_bridge(
        _fetch_child_responses(source, requests, _child_records("audits", ACTIONS)),
        ACTION_FIELDS,
    )


def build_audit_bridges(
    source: ResponseSource,
    parsed_pages: DataFrame | None = None,
    fields: FieldParsers = ACTION_FIELDS,
) -> tuple[Bridge, Bridge]:
    """Build the audit area and action bridges in one pass over the audits and one over the child responses."""
    requests = build_child_requests(source, "audits", [AREAS, ACTIONS], parsed_pages)
    is_areas = F.col("child_kind") == AREAS
    children = F.when(is_areas, _child_records("audits", AREAS)).otherwise(
        _child_records("audits", ACTIONS)
    )
    responses = _fetch_child_responses(source, requests, children)
    return _areas(responses.filter(is_areas)), _build_action_bridge(
        responses.filter(~is_areas), fields
    )


def _areas(responses: DataFrame) -> Bridge:
    areas, parents = _explode_children(responses)
    orgid = F.when(F.col("is_error"), 0).otherwise(json_integer(F.col("record")))
    return Bridge(
        areas.select("parent_kind", "parent_id", orgid.alias("orgid"), "is_error"),
        parents,
    )


def _build_action_bridge(responses: DataFrame, fields: FieldParsers) -> Bridge:
    findings, parents = _explode_children(responses)
    finding = F.col("record")
    finding_actions = json_array(json_field(finding, "associatedActions"))
    actions = F.when(F.col("is_error"), F.array(finding)).otherwise(finding_actions)
    rows = findings.withColumn(
        "findingid", json_integer(json_field(finding, "findingID"))
    ).select(
        F.expr("parent_id AS auditid"),
        "findingid",
        F.explode(actions).alias("record"),
        "is_error",
    )
    return Bridge(
        rows.select("auditid", "findingid", *record_columns(fields), "is_error"),
        parents,
    )


def open_actions_by_area(source: ResponseSource, today: date) -> DataFrame:
    """Count audits, actions, open actions (no completion date) and overdue open actions per area.

    Actions are pre-aggregated per audit before the bridges are joined, to avoid fan-out to one row per action and area.
    """
    date_fields = {"completedDate": json_text, "targetDate": json_date}
    areas, actions = (
        bridge.marked_rows.filter("NOT is_error")
        for bridge in build_audit_bridges(source, fields=date_fields)
    )
    per_audit = actions.groupBy(F.expr("auditid AS parent_id")).agg(
        F.count("*").alias("action_count"),
        F.expr("count_if(completed_date IS NULL) AS open_count"),
        F.count_if(
            F.expr("completed_date IS NULL") & (F.col("target_date") < today)
        ).alias("overdue_count"),
    )
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in per_audit.columns[1:]
    )
    audit_areas = (
        areas.filter("orgid IS NOT NULL").select("parent_id", "orgid").distinct()
    )
    joined = audit_areas.join(per_audit, "parent_id", "left")
    return joined.groupBy("orgid").agg(F.count("*").alias("audit_count"), *totals)
