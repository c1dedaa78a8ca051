"""DuckDB SQL reference queries for the reporting jobs."""

DATASET_REFRESH_STATUS = """
    SELECT dataset_id, refresh_id, start_time,
           CASE refresh_status WHEN 'Unknown' THEN 'running' WHEN 'Failed' THEN 'failed' ELSE 'completed' END
               AS refresh_state,
           CASE WHEN refresh_state = 'completed' THEN end_time END AS completed_on
    FROM dataset_refreshes
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY start_time DESC NULLS LAST, refresh_id DESC) = 1"""

REFRESH_TIME_PARSE = r"""
    SELECT refresh_id,
           CASE WHEN regexp_full_match(end_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                  OR regexp_full_match(end_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z')
                THEN try_cast(end_time AS TIMESTAMP)
                WHEN regexp_full_match(end_time, '\d\d/\d\d/\d{4}') THEN try_strptime(end_time, '%m/%d/%Y')
           END::TIMESTAMPTZ AS ended_at,
           strftime(ended_at, '%Y-%m-%dT%H:%M:%SZ') AS iso_text, epoch_ms(date_trunc('second', ended_at)) AS epoch_ms
    FROM (SELECT DISTINCT refresh_id, end_time FROM dataset_refreshes)"""

REFRESH_REPORT_EXPORT = """
    SELECT group_id, replace(report_name, '"', '') AS report, start_time::DATE AS refresh_date,
           count(*) AS refreshes, count(*) FILTER (refresh_status = 'Failed') AS failures
    FROM (SELECT DISTINCT * FROM dataset_refreshes)
    WHERE report_name IS NOT NULL AND start_time::DATE > (SELECT max(start_time)::DATE - 10 FROM dataset_refreshes)
    GROUP BY ALL"""

REPORT_REQUEST_BODIES = """
    SELECT group_id, count(report) AS report_count,
           '{"format":"CSV","paginatedReportConfiguration":{"parameterValues":[{"name":"day","value":"10"}'
           || coalesce(
               string_agg(',{"name":"report","value":' || to_json(report) || '}', '' ORDER BY report)
                   FILTER (report IS NOT NULL),
               '')
           || ']}}' AS request_body
    FROM (SELECT DISTINCT group_id, replace(report_name, '"', '') AS report FROM dataset_refreshes) GROUP BY ALL"""
