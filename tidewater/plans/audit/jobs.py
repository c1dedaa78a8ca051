"""Jobs that process `api_responses`, the recorded responses from the audit system's API.

Jobs use the latest extract unless stated otherwise. `api_collection_extract` populates this table from the live
API. To also fetch child links live, call the job's underlying function with a `LiveResponseSource`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import parse_key_value_pairs
from tidewater.operators.columns import union_by_name
from tidewater.operators.envelopes import parse_envelopes
from tidewater.operators.flatten import (
    MAX_FIELDS,
    flatten_records,
    infer_fields,
    merge_fields,
)
from tidewater.operators.summaries import distinct_values
from tidewater.plans.audit import api, bridges, discovery
from tidewater.plans.audit.ingest import (
    REPORT_SCHEMA,
    TARGET_KEYS,
    ChangeTrackedTarget,
    ingest,
)
from tidewater.plans.audit.landing import PageLandingZone
from tidewater.plans.audit.undeclared import ingest_with_inferred_schema
from tidewater.session import map_concurrently
from tidewater.sinks.files import write_csv
from tidewater.sources.tables import ensure_min_parallelism, read_table
from tidewater.sources.web_api import (
    PAGE_QUERY,
    Endpoint,
    LiveResponseSource,
    RecordedResponseSource,
    get_latest_attempts,
)
from tidewater.storage.scratch import materialize, new_scratch_path
from tidewater.storage.tables import StoredTable

_IDS_PER_EXTRACT = 10**12
_ID_FIELDS = tuple(
    f"{collection.path}={collection.id_field}"
    for name, collection in api.COLLECTIONS.items()
    if name in TARGET_KEYS
)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _load_latest_extract(spark: SparkSession, data_dir: str) -> RecordedResponseSource:
    return RecordedResponseSource(_responses(spark, data_dir))


def _load_all_extracts(
    spark: SparkSession, data_dir: str
) -> dict[int, RecordedResponseSource]:
    responses = _responses(spark, data_dir)
    return {
        extract_no: RecordedResponseSource(responses, extract_no)
        for extract_no in distinct_values(responses, "extract_no")
    }


def _write_csvs(
    spark: SparkSession, root: str | None, tables: Mapping[str, DataFrame]
) -> None:
    root = root or new_scratch_path(spark, "audit")
    map_concurrently(
        spark, lambda name: write_csv(tables[name], f"{root}/{name}"), tables
    )


def _write_bridge(
    spark: SparkSession, root: str | None, name: str, bridge: bridges.Bridge
) -> DataFrame:
    _write_csvs(spark, root, {name: bridge.rows, f"{name}_problems": bridge.problems})
    return bridge.rows


def api_collection_extract(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    address: str | None = None,
    headers: Sequence[str] = (),
    collections: Sequence[str] = tuple(
        collection.path for collection in api.COLLECTIONS.values()
    ),
) -> DataFrame:
    """Land the raw pages of every collection under `root` and return each requested page with its status.

    Reads recorded responses by default. Given an `address` and API key `headers` (NAME=VALUE), fetches `collections`
    from the live API as the next extract. Other jobs can then use `root` as their `data_dir`.
    """
    landing_zone = PageLandingZone(
        spark, root or new_scratch_path(spark, "audit-pages")
    )
    if address:
        extract_no = max(landing_zone.extracts(), default=0) + 1
        live_source = LiveResponseSource(
            spark, Endpoint(address, parse_key_value_pairs(headers))
        )
        landing_zone.land(
            extract_no,
            lambda: live_source.crawl(
                collections, first_id=extract_no * _IDS_PER_EXTRACT
            ),
        )
    else:
        for extract_no, source in _load_all_extracts(spark, data_dir).items():
            landing_zone.land(extract_no, source.crawl)
    return landing_zone.read()


def audit_api_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the ingestion batch once per pending extract, oldest first, and return the row counts for all runs."""
    root = root or new_scratch_path(spark, "audit-ingest")
    runs = StoredTable(
        spark, f"{root}/finished_runs", f"extract_no int, {REPORT_SCHEMA}"
    )
    completed_tags = runs.tags()
    for extract_no, source in _load_all_extracts(spark, data_dir).items():
        if str(extract_no) not in completed_tags:
            runs.append(
                ingest(source, root)
                .selectExpr(f"{extract_no} AS extract_no", "*")
                .coalesce(1),
                tag=str(extract_no),
            )
    return runs.read()


def api_ingest_without_schema(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    collections: Sequence[str] = _ID_FIELDS,
) -> DataFrame:
    """Load collections, each given as PATH=ID_FIELD, with inferred schemas and return the targets in long format."""
    root = root or new_scratch_path(spark, "audit-undeclared")
    targets = ingest_with_inferred_schema(
        spark,
        _load_all_extracts(spark, data_dir),
        root,
        parse_key_value_pairs(collections),
    )
    return union_by_name(target.cells() for target in targets)


def findings_stage_to_target(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge each extract's findings into the target, classifying rows as inserted, updated or unchanged."""
    target = ChangeTrackedTarget(
        spark,
        f"{root or new_scratch_path(spark, 'audit')}/tracked_findings",
        "findings",
    )
    for extract_no, source in _load_all_extracts(spark, data_dir).items():
        target.merge(source, extract_no)
    return target.read()


def api_response_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the raw responses of all extracts to surface errors and unparseable bodies before loading."""
    parsed_responses = parse_envelopes(
        ensure_min_parallelism(_responses(spark, data_dir))
    )
    return parsed_responses.selectExpr(
        "response_id",
        "first_key",
        "response_kind",
        "array_size(records) AS record_count",
    )


def audit_records_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the audit records of all extracts into typed columns, keeping duplicate and empty records."""
    audits = api.COLLECTIONS["audits"]
    pages = get_latest_attempts(
        _responses(spark, data_dir).filter(
            F.col("request_path").startswith(audits.path + PAGE_QUERY)
        )
    )
    return api.flatten_pages(parse_envelopes(pages), audits, keep=["extract_no"])


def collection_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing each collection's columns per extract and flagging new ones."""
    return discovery.detect_schema_drift(
        discovery.extract_collection_records(_responses(spark, data_dir))
    )


def collections_flatten_inferred(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Flatten every collection using an inferred schema, aligning the pages of all extracts by field name.

    Writes each collection as CSV with its own columns, using dot-separated names for nested fields. Returns one wide
    table of all records, with underscores instead of dots for warehouse compatibility. A collection with more than
    `max_fields` fields is rejected, since its field names are most likely data values.
    """
    records = materialize(
        discovery.extract_collection_records(_responses(spark, data_dir))
    )
    fields_by_collection = infer_fields(records, "collection", max_fields)
    tables = {
        f"collection={quote(name, safe='')}": flatten_records(
            records.filter(F.col("collection") == name).drop("collection"),
            collection_fields,
        )
        for name, collection_fields in fields_by_collection.items()
    }
    _write_csvs(spark, root, tables)
    return flatten_records(
        records, merge_fields(fields_by_collection.values()), separator="_"
    )


def child_link_fetch(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fetch and store the raw child responses for every parent, keeping requests that received no response."""
    source = _load_latest_extract(spark, data_dir)
    requests = (
        api.build_child_requests(source, kind, api.COLLECTIONS[kind].child_kinds)
        for kind in api.PARENT_KINDS
    )
    responses_table = StoredTable(
        spark, f"{root or new_scratch_path(spark, 'audit')}/child_responses"
    )
    return responses_table.replace(source.fetch(union_by_name(requests))).read()


def area_bridge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Link audits, findings and issues to their organisational areas, writing one CSV per parent kind."""
    bridge = bridges.area_bridge(
        _load_latest_extract(spark, data_dir), api.PARENT_KINDS
    )
    tables = {
        f"{kind}_areas": bridge.rows.filter(F.col("parent_kind") == kind).selectExpr(
            "orgid", f"parent_id AS {api.COLLECTIONS[kind].id_field.lower()}"
        )
        for kind in api.PARENT_KINDS
    }
    _write_csvs(spark, root, {**tables, "areas_problems": bridge.problems})
    return bridge.rows


def issue_action_bridge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and write the bridge table linking issues to their workflow actions."""
    return _write_bridge(
        spark,
        root,
        "issue_actions",
        bridges.build_issue_bridge(_load_latest_extract(spark, data_dir), api.ACTIONS),
    )


def issue_metadata_bridge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and write the bridge table linking issues to their custom metadata values."""
    return _write_bridge(
        spark,
        root,
        "issue_metadata",
        bridges.build_issue_bridge(_load_latest_extract(spark, data_dir), api.METADATA),
    )


def audit_action_bridge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and write the bridge table linking audits to actions through their findings."""
    return _write_bridge(
        spark,
        root,
        "audit_actions",
        bridges.build_audit_action_bridge(_load_latest_extract(spark, data_dir)),
    )


def open_actions_by_area(
    spark: SparkSession, data_dir: str, today: str = "2024-06-30"
) -> DataFrame:
    """Count open and overdue actions per organisational area. Open actions due before `today` are overdue."""
    return bridges.open_actions_by_area(
        _load_latest_extract(spark, data_dir), date.fromisoformat(today)
    )
