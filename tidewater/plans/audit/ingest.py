"""Ingest four collections and two bridge tables from the API, through CSV and staging, into target tables.

Each target has a directory under the root containing its `csv` files, quarantined data (`set_aside`), `staging`
table and `target` table. Files and staging tables are overwritten and targets are upserted by key, so an interrupted
run can safely be rerun. Fields without a dedicated column are stored as JSON in the target's `other_fields` column.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidewater.functions.json_values import json_field, json_integer
from tidewater.functions.times import utc_now
from tidewater.operators.columns import columns_of_type
from tidewater.operators.envelopes import parse_envelopes, explode_records
from tidewater.operators.keyed import classify_changes
from tidewater.plans.audit import bridges
from tidewater.plans.audit.api import COLLECTIONS, get_latest_records, other_fields
from tidewater.plans.batches.log import RunLog
from tidewater.session import memoize, map_concurrently
from tidewater.sinks.files import write_csv
from tidewater.sinks.staging import truncate_and_load
from tidewater.sources.literal import create_dataframe
from tidewater.sources.web_api import ResponseSource
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import KeyedTable, StoredTable

# Maps each target table to its upsert key.
TARGET_KEYS = {
    "audits": "audit_id",
    "findings": "finding_id",
    "audittypes": "audit_type_id",
    "findingtypes": "finding_type_id",
    "audit_areas": "auditid",
    "audit_actions": "auditid",
}
REPORT_SCHEMA = "target_name string, loaded_rows bigint, target_rows bigint"


class _Extract(NamedTuple):
    rows: DataFrame
    set_aside: DataFrame
    covered_keys: DataFrame | None = None


def find_invalid_content(parsed_pages: DataFrame, id_field: str) -> DataFrame:
    """Return pages without a record list and records without an ID, with the quarantine reason in `problem`."""
    invalid_pages = parsed_pages.filter("records IS NULL").selectExpr(
        "request_path",
        "response_id",
        "'no list of records' AS problem",
        "response_body AS content",
    )
    records_without_id = (
        explode_records(parsed_pages, "request_path", "response_id")
        .filter(json_integer(json_field(F.col("record"), id_field)).isNull())
        .selectExpr(
            "request_path",
            "response_id",
            "'record without an id' AS problem",
            "to_json(record) AS content",
        )
    )
    return invalid_pages.union(records_without_id)


class _Extractor:
    """Builds the extracts for one run. The three audit-derived targets share cached pages and child requests."""

    def __init__(self, source: ResponseSource):
        self._pages = {
            name: memoize(partial(self._opened, source, name)) for name in COLLECTIONS
        }
        self._bridges = memoize(
            lambda: bridges.build_audit_bridges(source, self._pages["audits"]())
        )

    @staticmethod
    def _opened(source: ResponseSource, name: str) -> DataFrame:
        invalid_body_expr = "IF(records IS NULL, response_body, NULL) AS response_body"
        parsed_pages = parse_envelopes(source.pages(COLLECTIONS[name].path))
        return materialize(
            parsed_pages.selectExpr(
                "request_path", "response_id", "records", invalid_body_expr
            )
        )

    def extract(self, name: str) -> _Extract:
        if name in COLLECTIONS:
            collection = COLLECTIONS[name]
            pages = self._pages[name]()
            records = get_latest_records(pages, collection, other_fields(collection))
            arrays_as_json = {
                column: F.to_json(column)
                for column in columns_of_type(records, ArrayType)
            }
            return _Extract(
                records.withColumns(arrays_as_json),
                find_invalid_content(pages, collection.id_field),
            )
        areas, actions = self._bridges()
        bridge = areas if name == "audit_areas" else actions
        rows = (
            bridge.rows.selectExpr("orgid", "parent_id AS auditid")
            if bridge is areas
            else bridge.rows
        )
        # Clear existing bridge rows for every audit in this run, including audits that no longer have children.
        return _Extract(
            rows, bridge.problems, bridge.parents.selectExpr("parent_id AS auditid")
        )


def get_target_table(spark: SparkSession, root: str, name: str) -> KeyedTable:
    """Return one of the six target tables under an ingestion root."""
    return KeyedTable(spark, f"{root}/{name}/target", [TARGET_KEYS[name]])


def ingest(
    source: ResponseSource,
    root: str,
    batch_name: str = "audit_ingest",
    clock: Callable[[], datetime] = utc_now,
) -> DataFrame:
    """Run the batch once, logging to ROOT/run_log, and return the loaded and total row counts for each target."""
    spark = source.spark
    log = RunLog(spark, f"{root}/run_log", clock)
    extractor = _Extractor(source)

    def load_target(name: str) -> tuple[str, int, int]:
        base_dir = f"{root}/{name}"
        with log.task(batch_name, f"extract_{name}"):
            extract = extractor.extract(name)
            write_csv(extract.rows, f"{base_dir}/csv")
            StoredTable(spark, f"{base_dir}/set_aside").replace(extract.set_aside)
        with log.task(batch_name, f"stage_{name}"):
            staged = truncate_and_load(
                StoredTable(spark, f"{base_dir}/staging"),
                f"{base_dir}/csv",
                extract.rows.schema,
            )
        with log.task(batch_name, f"merge_{name}"):
            target = get_target_table(spark, root, name).upsert(
                staged, clear=extract.covered_keys
            )
        return name, staged.count(), target.read().count()

    with log.batch(batch_name):
        report = map_concurrently(spark, load_target, TARGET_KEYS)
    return create_dataframe(spark, report, REPORT_SCHEMA)


class ChangeTrackedTarget:
    """A collection's target table that tracks which rows each merge inserted, updated or left unchanged."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._collection = COLLECTIONS[name]
        empty_pages = create_dataframe(
            spark, [], "response_id bigint, response_body string"
        )
        fields = get_latest_records(
            parse_envelopes(empty_pages), self._collection
        ).schema.fields
        schema = (
            StructType(list(fields))
            .add("last_extract_no", "integer")
            .add("last_action", "string")
        )
        self._staging = StoredTable(spark, f"{root}/staging")
        self._target = KeyedTable(
            spark, f"{root}/target", [self._collection.id_column], schema
        )
        self._log = StoredTable(
            spark,
            f"{root}/merge_log",
            "extract_no int, inserted bigint, updated bigint, unchanged bigint",
        )

    def read(self) -> DataFrame:
        """Return the target rows, including `last_extract_no` and `last_action`."""
        return self._target.read()

    def merge_log(self) -> DataFrame:
        """Return the inserted, updated and unchanged row counts for each extract."""
        return self._log.read()

    def merge(self, source: ResponseSource, extract_no: int) -> None:
        """Stage an extract's latest records and upsert them by ID, skipping steps that have already completed."""
        tag = f"extract {extract_no}"
        if not self._target.has(tag):
            records = get_latest_records(
                parse_envelopes(source.pages(self._collection.path)), self._collection
            )
            staged = self._staging.replace(records).read()
            changes = classify_changes(
                self.read(), staged, self._target.keys, "last_action"
            )
            rows = changes.selectExpr(
                *staged.columns, f"{extract_no:d} AS last_extract_no", "last_action"
            )
            self._target.upsert(rows, tag)
        count_exprs = (
            f"count_if(last_action = '{action}') AS {action}"
            for action in ("inserted", "updated", "unchanged")
        )
        merged = self.read().filter(F.col("last_extract_no") == extract_no)
        self._log.append(
            merged.selectExpr(f"{extract_no:d} AS extract_no", *count_exprs), tag
        )
