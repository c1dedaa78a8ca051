"""Tests for audit API ingestion. The API key and all responses, including the malformed ones, are synthetic."""

import io
import json
from datetime import date
from unittest import mock
from urllib.error import HTTPError

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    dirtiest_data,
    read_csv_records,
    run_sql,
    stopping_at,
    write_tables,
)
from tidewater.operators.envelopes import parse_envelopes
from tidewater.plans.audit import api, bridges, jobs, sql
from tidewater.plans.audit.ingest import ChangeTrackedTarget, ingest, get_target_table
from tidewater.plans.audit.landing import PageLandingZone
from tidewater.plans.batches.log import RunLog
from tidewater.sources.literal import create_dataframe
from tidewater.sources.tables import read_table
from tidewater.sources.web_api import (
    Endpoint,
    LiveResponseSource,
    RecordedResponseSource,
    IncompletePaginationError,
)
from tidewater.storage.files import Folder
from tidewater.storage.tables import KeyedTable, StoredTable

AUDITS, FINDINGS, ISSUES = (
    f"{api.COLLECTIONS[name].path}?page=" for name in ("audits", "findings", "issues")
)


def make_response_body(**result):
    return json.dumps({"result": result})


def audit(audit_id, **fields):
    return {"auditId": audit_id, "organisationalAreas": f"/areas/{audit_id}", **fields}


def make_issue(issue_id):
    return {
        "issueId": issue_id,
        "workflowActions": f"/actions/{issue_id}",
        "metadataValues": f"/values/{issue_id}",
    }


def actions_path(audit_id):
    return f"/api/audit/audits/{audit_id}/findings/workflowactions"


ERROR_BODY = make_response_body(error_Code=404, areas=[{"id": 99}])
OPEN_ACTION = {
    "title": 'a "b"\nc',
    "sequence": "2",
    "targetDate": "2024-06-29",
    "issuedDate": "2024-02-30",
}
FIRST_EXTRACT = [
    (AUDITS + "1", make_response_body(audits=[audit(1), audit(2), audit(8)])),
    ("/areas/1", make_response_body(areas=[{"id": 10}])),
    ("/areas/2", make_response_body(areas=[{"id": 20}])),
    ("/areas/8", make_response_body(areas=[{"id": 80}])),
    (
        FINDINGS + "1",
        make_response_body(
            findings=[
                {"findingId": 1, "title": None},
                {"findingId": 2, "title": ""},
                {"findingId": 3},
            ]
        ),
    ),
]
SECOND_EXTRACT = [
    (AUDITS + "1", '{"result": {"audits": [{"auditId": 77}'),
    (
        AUDITS + "1",
        make_response_body(
            z=[
                audit(1, organisationalAreas="/stale"),
                {},
                {"auditId": "5"},
                audit(2, tags=[]),
            ],
            a=[audit(9)],
        ),
    ),
    (
        AUDITS + "2",
        make_response_body(
            audits=[
                audit(1, leadAuditor={"office": {"code": "é"}}, riskScore=2),
                audit(3),
                audit(2**62),
            ]
        ),
    ),
    (
        AUDITS + "3",
        make_response_body(
            audits=[
                audit(4, leadAuditor="nobody", riskScore=0.5),
                {"auditId": 6, "tags": ["x"]},
            ]
        ),
    ),
    (AUDITS + "4", "<html>502</html>"),
    ("/stale", make_response_body(areas=[{"id": 66}])),
    (
        "/areas/1",
        make_response_body(
            sites=[{"z": 11, "a": 5}, {"z": 11}, {"name": "x", "id": 3}, {}, {"id": 0}],
            count=5,
        ),
    ),
    ("/areas/2", make_response_body(areas=[])),
    ("/areas/3", ERROR_BODY),
    ("/areas/4", make_response_body(areas=[{"id": 40}]) + " junk"),
    (
        actions_path(1),
        make_response_body(
            note=1,
            associatedFindings=[
                {"findingID": 7, "associatedActions": [OPEN_ACTION] * 2 + [{}]}
            ],
        ),
    ),
    (
        actions_path(2),
        make_response_body(
            associatedFindings=[
                {"findingID": 8, "associatedActions": []},
                {"findingID": 9},
            ]
        ),
    ),
    (actions_path(3), ERROR_BODY),
    (actions_path(4), make_response_body(notice="[1]")),
    (
        FINDINGS + "1",
        make_response_body(
            findings=[{"findingId": 1}, {"findingId": 2}, {"findingId": 4}]
        ),
    ),
    (
        ISSUES + "1",
        make_response_body(issueList=[make_issue(1), make_issue(2), make_issue(3)]),
    ),
    ("/actions/1", make_response_body(values=[OPEN_ACTION])),
    ("/actions/2", make_response_body(notice="moved", actions=[OPEN_ACTION])),
    ("/actions/3", ERROR_BODY),
    ("/values/1", make_response_body(values=[{"dataType": "Number", "value": "007"}])),
    ("/values/2", None),
    ("/values/3", make_response_body()),
]


def write_extracts(spark, folder, *extracts):
    attempts = [
        (extract_no, *response)
        for extract_no, responses in enumerate(extracts, 1)
        for response in responses
    ]
    columns = ("response_id", "extract_no", "request_path", "response_body")
    records = [
        dict(zip(columns, (response_id, *attempt)))
        for response_id, attempt in enumerate(attempts)
    ]
    return write_tables(spark, folder, api_responses=records)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_extracts(
        spark, tmp_path_factory.mktemp("audit"), FIRST_EXTRACT, SECOND_EXTRACT
    )


@pytest.fixture
def extract(spark, folder):
    return lambda extract_no: RecordedResponseSource(
        read_table(spark, folder, "api_responses"), extract_no
    )


@pytest.mark.parametrize(
    "name",
    [
        "api_response_kinds",
        "audit_records_flat",
        "collection_schema_drift",
        "child_link_fetch",
        "issue_metadata_bridge",
    ],
)
def test_jobs_match_sql_on_edge_case_responses(spark, folder, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, folder), getattr(sql, name.upper()), folder
    )


def test_irregular_record_or_trailing_key_does_not_drop_page(spark, root):
    cases = {
        '{"result": {"z": [{"auditId": 1, "title": "old", "title": "new"}, {"auditId": 2}]}}': (
            "z",
            "other",
            2,
        ),
        '{"result": {"values": [{"auditId": 3, "tags": ["[x"]}], "meta": {"n": 1, "n": 2}}}': (
            "values",
            "values",
            1,
        ),
        '{"result": {"error_Code": 404, "audits": [{"auditId": 4}]}}': (
            "error_Code",
            "error",
            None,
        ),
        '{"result": {"actions": "\\u005b1]"}}': ("actions", "actions", None),
        '{"result": {"audits": [{"auditId": 5}]}},{"_end":1}]} junk': (
            None,
            "unreadable",
            None,
        ),
        '{"result": {}}': (None, "unreadable", None),
    }
    folder = write_extracts(
        spark, root, [(f"{AUDITS}{page}", body) for page, body in enumerate(cases, 1)]
    )
    assert_rows(
        jobs.api_response_kinds(spark, folder),
        [(n, *expected) for n, expected in enumerate(cases.values())],
    )
    flattened = jobs.audit_records_flat(spark, folder).select(
        "response_id", "record_no", "audit_id", "title", "tags"
    )
    assert_rows(
        flattened,
        [(0, 0, 1, "new", None), (0, 1, 2, None, None), (1, 0, 3, None, ["[x"])],
    )


def test_page_exceeding_variant_size_limit_keeps_all_records(spark):
    record = "concat('{\"title\":\"', repeat('x', 1000000), '\"},')"
    page = f"""concat('{{"result":{{"audits":[', repeat({record}, int(140 + id)), '{{}}]}}}}') AS response_body"""
    assert parse_envelopes(spark.range(1).selectExpr(page)).selectExpr(
        "size(records)"
    ).first() == (141,)


def test_schema_drift_links_and_metadata_match_expected_rows(spark, folder):
    drift = jobs.collection_schema_drift(spark, folder).filter(
        "collection = 'findings' OR column_name LIKE 'lead%'"
    )
    findings = [
        (1, "findings", "findingId", 3, 3, True),
        (1, "findings", "title", 1, 3, True),
    ]
    auditors = [
        (2, "audits", name, 1, 9, True)
        for name in ("leadAuditor", "leadAuditor.office.code")
    ]
    assert_rows(
        drift, [*findings, (2, "findings", "findingId", 3, 3, False), *auditors]
    )

    links = jobs.child_link_fetch(spark, folder).filter(
        "parent_kind = 'audits' AND parent_id IN (3, 6)"
    )
    answered = [
        (3, api.AREAS, "/areas/3", 1, 13, ERROR_BODY),
        (3, api.ACTIONS, actions_path(3), 1, 17, ERROR_BODY),
    ]
    unanswered = [
        (6, api.AREAS, None, 0, None, None),
        (6, api.ACTIONS, actions_path(6), 0, None, None),
    ]
    assert_rows(links.drop("parent_kind"), answered + unanswered)
    assert_rows(
        jobs.issue_metadata_bridge(spark, folder),
        [(1, None, None, "Number", None, None, None, "007")],
    )


def test_area_id_is_first_json_field_or_zero_on_error(extract):
    bridge = bridges.area_bridge(extract(2), ["audits"])
    assert_rows(
        bridge.rows.drop("parent_kind"),
        [(1, 11), (1, 11), (1, None), (1, None), (1, 0), (3, 0)],
    )
    assert_rows(
        bridge.problems.select("parent_id", "problem"),
        [(4, "unreadable"), (6, "no link"), (2**62, "no response")],
    )


def test_empty_action_list_is_not_treated_as_error(extract):
    bridge = bridges.build_audit_action_bridge(extract(2))
    action = (1, 7, OPEN_ACTION["title"], None, date(2024, 6, 29), None)
    actual = bridge.rows.select(
        "auditid", "findingid", "title", "sequence", "target_date", "issued_date"
    )
    assert_rows(
        actual,
        [
            action,
            action,
            (1, 7, None, None, None, None),
            (3, None, None, None, None, None),
        ],
    )
    assert_rows(
        bridge.problems.filter("parent_id = 4").select("problem"),
        [("unexpected content under notice",)],
    )


def test_issue_action_bridge_writes_rows_and_problems(spark, folder, root):
    bridge = jobs.issue_action_bridge(spark, folder, root)
    assert_rows(
        bridge.select("issueid", "title"), [(1, OPEN_ACTION["title"]), (3, None)]
    )
    assert read_csv_records(f"{root}/issue_actions")[0] == bridge.columns
    assert read_csv_records(f"{root}/issue_actions_problems")[-1][:2] == ["issues", "2"]


def test_duplicate_area_does_not_double_count_actions(extract):
    assert_rows(
        bridges.open_actions_by_area(extract(2), date(2024, 6, 30)),
        [(11, 1, 3, 3, 2), (0, 1, 3, 3, 2)],
    )


@pytest.mark.parametrize(
    ("parent", "child"),
    [("findings", api.ACTIONS), ("Audits", api.AREAS), ("audits", "areas")],
)
def test_rejects_unsupported_parent_child_pairs(extract, parent, child):
    with pytest.raises(ValueError, match="has no"):
        api.build_child_requests(extract(2), parent, [child])


def test_flattens_collections_with_inferred_schema(spark, folder, root):
    flattened = jobs.collections_flatten_inferred(spark, folder, root)
    assert flattened.count() == 21
    audits = flattened.filter("riskScore IS NOT NULL").select(
        "auditId", "riskScore", "leadAuditor", "leadAuditor_office_code"
    )
    assert_rows(audits, [("1", 2.0, None, "é"), ("4", 0.5, "nobody", None)])
    assert dict(flattened.dtypes)["findingId"] == "bigint"
    assert "leadAuditor.office.code" in read_csv_records(f"{root}/collection=audits")[0]
    assert read_csv_records(f"{root}/collection=findings")[0][3:] == [
        "findingId",
        "title",
    ]
    assert (
        jobs.collections_flatten_inferred(spark, folder, max_fields=6).columns
        == flattened.columns
    )
    with pytest.raises(ValueError, match="audits has more than 5 fields"):
        jobs.collections_flatten_inferred(spark, folder, max_fields=5)


def test_interrupted_ingestion_is_logged_and_completes_on_rerun(spark, root, extract):
    ingest(extract(1), root)
    with stopping_at(
        KeyedTable, "upsert", lambda table, *_, **__: table.keys == ["finding_id"]
    ):
        ingest(extract(2), root)
    report = ingest(extract(2), root)
    counts = {
        "audits": (6, 7),
        "findings": (3, 4),
        "audit_areas": (6, 7),
        "audit_actions": (4, 4),
    }
    assert_rows(
        report,
        [
            (name, *pair)
            for name, pair in {
                "audittypes": (0, 0),
                "findingtypes": (0, 0),
                **counts,
            }.items()
        ],
    )
    assert_rows(
        get_target_table(spark, root, "audit_areas").read().filter("auditid > 1"),
        [(0, 3), (80, 8)],
    )
    statuses = RunLog(spark, f"{root}/run_log").read().groupBy("log_status").count()
    assert_rows(
        statuses, [("STARTED", 3), ("ENDED", 2), ("FAILED", 1), ("COMPLETED", 53)]
    )
    quarantined = StoredTable(spark, f"{root}/audits/set_aside").read()
    assert_rows(
        quarantined.select("content"),
        zip(["<html>502</html>", "{}", '{"auditId":"5"}']),
    )


def test_rerun_skips_completed_extracts_and_preserves_undeclared_fields(
    spark, folder, root
):
    first_report = jobs.audit_api_ingest(spark, folder, root).collect()
    assert_rows(jobs.audit_api_ingest(spark, folder, root), first_report)
    assert (
        RunLog(spark, f"{root}/run_log").read().filter("log_status = 'STARTED'").count()
        == 2
    )
    stored = (
        get_target_table(spark, root, "audits")
        .read()
        .filter("audit_id IN (2, 6)")
        .select("other_fields")
    )
    assert_rows(stored, [('{"organisationalAreas":"/areas/2"}',), (None,)])


def test_schema_evolution_adds_and_widens_columns_after_interruption(spark, root):
    first = r"""{"result": {"a": [
        {"auditId": 1, "n": 2, "x": 1.0, "y": 1, "ok": true, "Ok": "a,\"b\"\r\nc", "blank": "", "none": null},
        {"auditId": 2, "x": 7, "deep": {"er": {"list": [{"z": 1.5, "a": "😀\\"}]}}, "_version": "v"},
        {"auditId": 3, "gone": "old"}, {"auditId": "4"}]}}"""
    second = """{"result": {"a": [
        {"auditId": 3, "n": 9}, {"auditId": 3, "n": 0.5, "x": "high", "y": {"lost": 1}, "y": 2, "a.b": 1, "a": {"b": 2}}
    ]}}"""
    folder = write_extracts(
        spark, root, [(AUDITS + "1", first)], [(AUDITS + "1", second)]
    )
    audits_path = AUDITS[:-6]

    def run_ingestion():
        return jobs.api_ingest_without_schema(
            spark, folder, root, [f"{audits_path}=auditId", "/api/none=id"]
        )

    with stopping_at(
        KeyedTable, "replace", lambda table, rows, tag: tag == "extract 2"
    ):
        run_ingestion()
    ids = [
        (audit_id, "auditId", "integer", str(audit_id), None, 1 + audit_id // 3)
        for audit_id in (1, 2, 3)
    ]
    widened = [
        (1, "n", "number", None, 2.0, 1),
        (1, "x", "text", "1.0", None, 1),
        (2, "x", "text", "7", None, 1),
    ]
    unchanged = [
        (1, "y", "integer", "1", None, 1),
        (1, "ok", "boolean", "true", None, 1),
    ]
    unchanged += [
        (1, "Ok", "text", 'a,"b"\r\nc', None, 1),
        (2, "_version", "text", "v", None, 1),
    ]
    unchanged += [(2, "deep.er.list", "text", r'[{"z":1.5,"a":"😀\\"}]', None, 1)]
    replaced = [(3, "n", "number", None, 0.5, 2), (3, "x", "text", "high", None, 2)]
    replaced += [(3, "y", "integer", "2", None, 2), (3, "a.b", "integer", "2", None, 2)]
    assert_rows(
        run_ingestion().drop("target_name"), ids + widened + unchanged + replaced
    )
    assert (
        RunLog(spark, f"{root}/run_log").read().filter("log_status = 'STARTED'").count()
        == 3
    )


def reference_parse_records(response_body):
    try:
        records = next(iter(json.loads(response_body)["result"].values()))
    except (TypeError, ValueError, KeyError, AttributeError, StopIteration):
        return []
    return records if isinstance(records, list) else []


def reference_flatten_record(record, prefix=""):
    for name, value in record.items():
        if isinstance(value, dict):
            yield from reference_flatten_record(value, f"{prefix}{name}.")
        elif value not in (None, ""):
            yield prefix + name, value


def test_schemaless_ingestion_matches_python_reference(spark):
    latest_attempts_sql = """
        FROM api_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY extract_no, request_path)
        ORDER BY extract_no, response_id"""
    responses = run_sql(latest_attempts_sql, dirtiest_data()).to_pylist()
    expected = []
    for target in ("audits", "findings", "audittypes", "findingtypes"):
        path, id_field, *_ = api.COLLECTIONS[target]
        latest = {
            record[id_field]: (
                page["extract_no"],
                dict(reference_flatten_record(record)),
            )
            for page in responses
            if page["request_path"].startswith(f"{path}?page=")
            for record in reference_parse_records(page["response_body"])
            if type(record.get(id_field)) is int
        }
        float_fields = {
            name
            for _, cells in latest.values()
            for name, value in cells.items()
            if type(value) is float
        }
        for record_id, (extract_no, cells) in latest.items():
            for name, value in cells.items():
                type_name = {int: "integer", bool: "boolean"}.get(type(value), "text")
                text = (
                    value
                    if type(value) is str
                    else json.dumps(value, ensure_ascii=False, separators=",:")
                )
                cell = (
                    ("number", None, float(value))
                    if name in float_fields
                    else (type_name, text, None)
                )
                expected.append((target, record_id, name, *cell, extract_no))
    assert_rows(jobs.api_ingest_without_schema(spark, dirtiest_data()), expected)


def test_recorded_pages_are_landed_idempotently_with_status(spark, root):
    pages = {
        "2": make_response_body(a=[{}, {}]),
        "3": ERROR_BODY,
        "4": None,
        "7": make_response_body(a=[]),
        "08": make_response_body(a=[]),
        "0": make_response_body(a=[]),
    }
    folder = write_extracts(
        spark,
        f"{root}/in",
        [(AUDITS + "2", "junk"), *((AUDITS + n, t) for n, t in pages.items())],
    )
    with stopping_at(Folder, "move"):
        jobs.api_collection_extract(spark, folder, root)
    jobs.api_collection_extract(spark, folder, root)
    expected = [
        (2, "records", 2, 1, pages["2"]),
        (3, "failed", None, 2, ERROR_BODY),
        (4, "failed", None, 3, None),
    ]
    expected += [(5, "unanswered", None, None, None), (7, "empty", 0, 4, pages["7"])]
    assert_rows(
        jobs.api_collection_extract(spark, folder, root),
        [(1, "/api/audit/audits", *row) for row in expected],
    )
    assert_rows(
        PageLandingZone(spark, root).problems().select("page_no"), zip([3, 4, 5])
    )
    assert jobs.audit_records_flat(spark, root).count() == 2


def test_live_pages_are_landed_as_next_extract_despite_missing_pages(
    spark, root, tmp_path
):
    for page, records in {1: [audit(1)], 20: [audit(2)], 21: []}.items():
        (tmp_path / f"audits?page={page}").write_text(
            make_response_body(audits=records)
        )
    endpoint = Endpoint(tmp_path.as_uri(), max_tries=1)
    with mock.patch.object(
        jobs, "Endpoint", return_value=endpoint
    ) as mock_endpoint_class:
        landed = jobs.api_collection_extract(
            spark, "unused", root, endpoint.base_url, ["key=made=up"], ["/audits"]
        )
    mock_endpoint_class.assert_called_once_with(endpoint.base_url, {"key": "made=up"})
    statuses = landed.groupBy("extract_no", "page_status").count()
    assert_rows(statuses, [(1, "records", 2), (1, "unanswered", 18), (1, "empty", 1)])


def test_pagination_completes_only_on_successful_empty_page(spark):
    non_empty_page = make_response_body(audits=[audit(1)])
    empty_page = make_response_body(audits=[])

    def make_source(should_fail):
        def transport(url, headers, timeout):
            page = int(url.rpartition("=")[2])
            if should_fail(page):
                raise ConnectionError(url)
            return non_empty_page if page <= 10 else empty_page

        return LiveResponseSource(
            spark,
            Endpoint("https://audit.invalid", max_tries=1, transport=transport),
            2,
            patience=6,
        )

    pages = (
        make_source(lambda page: page in (3, 4, 10))
        .pages("/audits")
        .select("response_id", "response_body")
    )
    assert_rows(
        pages,
        [
            (page, None if page in (3, 4, 10) else non_empty_page)
            for page in range(1, 11)
        ],
    )
    with pytest.raises(IncompletePaginationError):
        make_source(lambda page: page > 2).pages("/audits")


def test_merges_are_counted_once_after_interruption(spark, root, extract):
    ChangeTrackedTarget(spark, root, "findings").merge(extract(1), 1)
    with stopping_at(
        StoredTable, "append", lambda table, rows, tag: "inserted" in rows.columns
    ):
        ChangeTrackedTarget(spark, root, "findings").merge(extract(2), 2)
    target = ChangeTrackedTarget(spark, root, "findings")
    for extract_no in (1, 2):
        target.merge(extract(extract_no), extract_no)
    actions = [
        (1, 2, "unchanged"),
        (2, 2, "updated"),
        (3, 1, "inserted"),
        (4, 2, "inserted"),
    ]
    assert_rows(
        target.read().select("finding_id", "last_extract_no", "last_action"), actions
    )
    assert_rows(target.merge_log(), [(1, 3, 0, 0), (2, 1, 1, 1)])


def test_live_source_paginates_past_failure_and_sends_api_key(spark):
    responses = {
        f"{AUDITS}{page}": make_response_body(audits=[audit(page)])
        for page in range(1, 8)
        if page != 4
    }
    responses["/areas/7"] = make_response_body(areas=[{"id": 70}])
    empty_page = make_response_body(audits=[])

    def transport(url, headers, timeout):
        path = url.removeprefix("https://audit.invalid")
        if headers != {"x-api-key": "made-up"} or path.endswith("=4"):
            raise ConnectionError(path)
        return responses.get(path, empty_page)

    endpoint = Endpoint(
        "https://audit.invalid/",
        {"x-api-key": "made-up"},
        first_pause_seconds=0,
        transport=transport,
    )
    assert "made-up" not in repr(endpoint)
    source = LiveResponseSource(spark, endpoint, connections=2)
    pages = source.pages("/api/audit/audits").select("response_id", "tries")
    assert_rows(pages, [(page, 3 if page == 4 else 1) for page in range(1, 8)])
    assert_rows(bridges.area_bridge(source, ["audits"]).rows, [("audits", 7, 70)])


def test_default_transport_follows_only_absolute_paths(spark, tmp_path):
    (tmp_path / "areas").write_text("é", encoding="utf-8")
    source = LiveResponseSource(
        spark,
        Endpoint(tmp_path.as_uri(), max_tries=2, first_pause_seconds=0),
        connections=2,
    )
    requests = create_dataframe(
        spark,
        zip(["/areas", "/areas", "/missing", "@elsewhere/", None]),
        "request_path string",
    )
    responses = source.fetch(requests).selectExpr(
        "tries", "response_id IS NOT NULL", "response_body"
    )
    assert_rows(
        responses,
        [
            (1, True, "é"),
            (1, True, "é"),
            (2, False, None),
            (0, False, None),
            (0, False, None),
        ],
    )


@pytest.mark.parametrize(
    ("status", "outcome"), [(404, (1, ERROR_BODY)), (429, (3, None)), (503, (3, None))]
)
def test_returns_body_on_permanent_http_error_and_retries_transient_errors(
    monkeypatch, status, outcome
):
    def raise_http_error(request, timeout):
        assert (
            request.unredirected_hdrs == {"X-api-key": "made-up"}
            and not request.headers
        )
        raise HTTPError(
            request.full_url, status, "refused", {}, io.BytesIO(ERROR_BODY.encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert (
        Endpoint(
            "https://audit.invalid", {"x-api-key": "made-up"}, first_pause_seconds=0
        ).ask("/areas")
        == outcome
    )
