"""DuckDB SQL reference queries for the audit jobs."""


def _json_integer_sql(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast(({value}) ->> '$' AS BIGINT) END"


def _id(field: str, record: str = "record") -> str:
    return _json_integer_sql(f"{record} -> '$.{field}'")


def _json_date_sql(field: str) -> str:
    return f"try_strptime(record ->> '$.{field}', '%Y-%m-%d')::DATE"


_RESPONSES = f"""
    results AS (
        SELECT *, (CASE WHEN json_valid(response_body) THEN response_body END) -> '$.result' AS result
        FROM api_responses),
    opened AS (
        SELECT *, json_keys(result)[1] AS first_key, (result -> '$.*')[1] AS first_value,
               CASE WHEN json_type(first_value) = 'ARRAY' THEN first_value -> '$[*]' END AS records
        FROM results),
    counted AS (
        SELECT *, count(*) OVER tries_at_path AS tries FROM opened
        WINDOW tries_at_path AS (PARTITION BY extract_no, request_path)
        QUALIFY response_id = max(response_id) OVER tries_at_path),
    page_records AS (
        SELECT extract_no, response_id, split_part(split_part(request_path, '?', 1), '/', -1) AS collection,
               unnest(range(len(records)))::INTEGER AS record_no, unnest(records) AS record
        FROM counted WHERE contains(request_path, '?page=')),
    parents AS (
        SELECT * FROM (
            SELECT *, CASE collection WHEN 'audits' THEN {_id("auditId")} WHEN 'findings' THEN {_id("findingId")}
                           WHEN 'issues' THEN {_id("issueId")} WHEN 'audittypes' THEN {_id("auditTypeId")}
                           WHEN 'findingtypes' THEN {_id("findingTypeId")} END AS parent_id
            FROM page_records)
        WHERE parent_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY extract_no, collection, parent_id ORDER BY response_id DESC, record_no DESC) = 1),
    requests AS (
        SELECT extract_no, parent_kind, parent_id, child_kind,
               CASE WHEN parent_kind = 'audits' AND child_kind = 'workflowActions'
                    THEN '/api/audit/audits/' || parent_id || '/findings/workflowactions'
                    ELSE record ->> child_kind END AS request_path
        FROM parents JOIN (VALUES
            ('audits', 'organisationalAreas'), ('findings', 'organisationalAreas'), ('issues', 'organisationalAreas'),
            ('audits', 'workflowActions'), ('issues', 'workflowActions'), ('issues', 'metadataValues')
        ) pairs(parent_kind, child_kind) ON collection = parent_kind),
    children AS (
        SELECT *, extract_no = (SELECT max(extract_no) FROM api_responses) AS is_newest,
               coalesce(first_key = 'error_Code', false) AS is_error
        FROM requests LEFT JOIN counted USING (extract_no, request_path)),
    child_records AS (SELECT *, unnest(CASE WHEN is_error THEN [NULL] ELSE records END) AS record FROM children),
    areas AS (
        SELECT *, CASE WHEN is_error THEN 0 ELSE {_json_integer_sql("(record -> '$.*')[1]")} END AS orgid
        FROM child_records WHERE child_kind = 'organisationalAreas'),
    audit_findings AS (
        SELECT *, unnest(CASE WHEN is_error THEN [NULL] ELSE result -> '$.associatedFindings[*]' END) AS finding
        FROM children WHERE parent_kind = 'audits' AND child_kind = 'workflowActions'),
    audit_actions AS (
        SELECT *, unnest(CASE WHEN is_error THEN [NULL] ELSE finding -> '$.associatedActions[*]' END) AS record
        FROM audit_findings)"""

_ACTION_COLUMNS = f"""
    {_id("actionTypeId")} AS action_type_id, {_id("sequence")} AS sequence, record ->> 'title' AS title,
    record ->> 'instructions' AS instructions, record ->> 'actioneeType' AS actionee_type,
    {_id("actioneeUserId")} AS actionee_user_id, record ->> 'actioneeUserFirstName' AS actionee_user_first_name,
    record ->> 'actioneeUserSurname' AS actionee_user_surname, {_id("actioneeGroupId")} AS actionee_group_id,
    record ->> 'actioneeGroupCode' AS actionee_group_code, record ->> 'actioneeGroupTitle' AS actionee_group_title,
    {_json_date_sql("issuedDate")} AS issued_date, {_json_date_sql("targetDate")} AS target_date,
    {_json_date_sql("completedDate")} AS completed_date, record ->> 'status' AS status, record ->> 'result' AS result"""

_ISSUE_RECORDS = """
    FROM child_records
    WHERE is_newest AND parent_kind = 'issues' AND first_key IN ('error_Code', 'actions', 'values')"""

API_RESPONSE_KINDS = f"""
    WITH {_RESPONSES}
    SELECT response_id, first_key,
           CASE WHEN first_key IS NULL THEN 'unreadable' WHEN first_key = 'error_Code' THEN 'error'
                WHEN first_key IN ('values', 'actions') THEN first_key ELSE 'other' END AS response_kind,
           len(records)::INTEGER AS record_count
    FROM opened"""

AUDIT_RECORDS_FLAT = f"""
    WITH {_RESPONSES}
    SELECT response_id, record_no, extract_no, {_id("auditId")} AS audit_id, record ->> 'title' AS title,
           {_id("auditTypeId")} AS audit_type_id, record ->> 'status' AS status, {_json_date_sql("startDate")} AS start_date,
           try_cast((record -> 'riskScore')::VARCHAR AS DOUBLE) AS risk_score,
           {_id("leadAuditor.userId")} AS lead_auditor_user_id, record ->> '$.leadAuditor.name' AS lead_auditor_name,
           record ->> '$.leadAuditor.office.code' AS lead_auditor_office_code,
           CASE WHEN json_type(record -> 'tags') = 'ARRAY' THEN record ->> '$.tags[*]' END AS tags
    FROM page_records WHERE collection = 'audits'"""

COLLECTION_SCHEMA_DRIFT = f"""
    WITH RECURSIVE {_RESPONSES},
    fields(extract_no, collection, response_id, record_no, column_name, value) AS (
        SELECT extract_no, collection, response_id, record_no, NULL::VARCHAR, record FROM page_records
        UNION ALL
        SELECT extract_no, collection, response_id, record_no, concat_ws('.', column_name, unnest(json_keys(value))),
               unnest(value -> '$.*')
        FROM fields WHERE json_type(value) = 'OBJECT'),
    filled AS (
        SELECT extract_no, collection, column_name, count(DISTINCT (response_id, record_no)) AS filled_count
        FROM fields WHERE column_name IS NOT NULL AND json_type(value) NOT IN ('OBJECT', 'NULL') GROUP BY ALL)
    SELECT *, row_number() OVER (PARTITION BY collection, column_name ORDER BY extract_no) = 1 AS is_new
    FROM filled JOIN (SELECT extract_no, collection, count(*) AS record_count FROM page_records GROUP BY ALL)
    USING (extract_no, collection)"""

CHILD_LINK_FETCH = f"""
    WITH {_RESPONSES}
    SELECT parent_kind, parent_id, child_kind, request_path, coalesce(tries, 0) AS tries, response_id, response_body
    FROM children WHERE is_newest"""

AREA_BRIDGE = (
    f"WITH {_RESPONSES} SELECT parent_kind, parent_id, orgid FROM areas WHERE is_newest"
)

ISSUE_ACTION_BRIDGE = f"""
    WITH {_RESPONSES}
    SELECT parent_id AS issueid, {_ACTION_COLUMNS} {_ISSUE_RECORDS} AND child_kind = 'workflowActions'"""

ISSUE_METADATA_BRIDGE = f"""
    WITH {_RESPONSES}
    SELECT parent_id AS issueid, {_id("metadataTypeId")} AS metadata_type_id, record ->> 'title' AS title,
           record ->> 'dataType' AS data_type, record ->> 'fieldType' AS field_type,
           record ->> 'displayLabel' AS display_label, record ->> 'tooltip' AS tooltip, record ->> 'value' AS value
    {_ISSUE_RECORDS} AND child_kind = 'metadataValues'"""

AUDIT_ACTION_BRIDGE = f"""
    WITH {_RESPONSES}
    SELECT parent_id AS auditid, {_id("findingID", "finding")} AS findingid, {_ACTION_COLUMNS}
    FROM audit_actions WHERE is_newest"""

OPEN_ACTIONS_BY_AREA = f"""
    WITH {_RESPONSES},
    actions AS (
        SELECT parent_id, (record ->> 'completedDate') IS NULL AS is_open, {_json_date_sql("targetDate")} AS target_date
        FROM audit_actions WHERE is_newest AND NOT is_error)
    SELECT orgid, count(DISTINCT parent_id) AS audit_count, count(is_open) AS action_count,
           count(*) FILTER (is_open) AS open_count,
           count(*) FILTER (is_open AND target_date < DATE '2024-06-30') AS overdue_count
    FROM (SELECT DISTINCT parent_id, orgid FROM areas
          WHERE is_newest AND parent_kind = 'audits' AND NOT is_error AND orgid IS NOT NULL)
    LEFT JOIN actions USING (parent_id) GROUP BY ALL"""

FINDINGS_STAGE_TO_TARGET = f"""
    WITH {_RESPONSES},
    staged AS (
        SELECT parent_id AS finding_id, extract_no,
               struct_pack(
                   audit_id := {_id("auditId")}, finding_type_id := {_id("findingTypeId")},
                   title := record ->> 'title', description := record ->> 'description', status := record ->> 'status'
               ) AS fields
        FROM parents WHERE collection = 'findings')
    SELECT finding_id, fields.*, extract_no AS last_extract_no,
           CASE WHEN lag(extract_no) OVER versions IS NULL THEN 'inserted'
                WHEN lag(fields) OVER versions IS DISTINCT FROM fields THEN 'updated'
                ELSE 'unchanged' END AS last_action
    FROM staged WINDOW versions AS (PARTITION BY finding_id ORDER BY extract_no)
    QUALIFY lead(extract_no) OVER versions IS NULL"""

AUDIT_API_INGEST = f"""
    WITH {_RESPONSES},
    runs AS (SELECT DISTINCT extract_no FROM api_responses),
    loads AS (
        SELECT extract_no, target_name, parent_id, sum(row_count) AS row_count FROM (
            SELECT extract_no, collection AS target_name, parent_id, 1 AS row_count FROM parents
            UNION ALL SELECT extract_no, 'audit_areas', parent_id, 1 FROM areas WHERE parent_kind = 'audits'
            UNION ALL SELECT extract_no, 'audit_actions', parent_id, 1 FROM audit_actions
            UNION ALL SELECT extract_no, unnest(['audit_areas', 'audit_actions']), parent_id, 0
                      FROM parents WHERE collection = 'audits'
            UNION ALL SELECT extract_no,
                unnest(['audits', 'findings', 'audittypes', 'findingtypes', 'audit_areas', 'audit_actions']), NULL, 0
                FROM runs)
        WHERE target_name <> 'issues' GROUP BY ALL),
    standing AS (
        SELECT runs.extract_no, target_name, row_count, loads.extract_no = runs.extract_no AS is_loaded
        FROM runs JOIN loads ON loads.extract_no <= runs.extract_no
        QUALIFY row_number() OVER (
            PARTITION BY runs.extract_no, target_name, parent_id ORDER BY loads.extract_no DESC) = 1)
    SELECT extract_no, target_name, (sum(row_count) FILTER (is_loaded))::BIGINT AS loaded_rows,
           sum(row_count)::BIGINT AS target_rows
    FROM standing GROUP BY ALL"""
