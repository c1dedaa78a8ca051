"""DuckDB reference queries for the message jobs."""

PARSED_MESSAGES_CTE = r"""
    decoded AS (SELECT *, try(decode(msg_value)) AS text FROM broker_messages),
    objects AS (
        SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS payload
        FROM decoded),
    parsed AS (
        SELECT *, payload ->> '$.col1' AS col1, payload ->> '$.col2' AS col2,
               CASE WHEN json_type(payload, '$.col3') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(payload ->> '$.col3' AS INTEGER) END AS col3,
               CASE WHEN regexp_full_match(payload ->> '$.timestamp', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)?')
                    THEN try_cast(payload ->> '$.timestamp' AS TIMESTAMPTZ) END AS event_time
        FROM objects),
    timed AS (
        SELECT *, date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end
        FROM parsed WHERE event_time IS NOT NULL)"""

MESSAGE_PAYLOAD_PARSE = f"""
    WITH {PARSED_MESSAGES_CTE}
    SELECT msg_partition, msg_offset,
           CASE WHEN msg_value IS NULL THEN 'no_value' WHEN text IS NULL THEN 'bad_encoding'
                WHEN payload IS NULL THEN 'bad_json' ELSE 'parsed' END AS parse_status,
           col1, col2, col3, event_time
    FROM parsed"""

HOURLY_SUMS_BACKFILL = f"""
    WITH {PARSED_MESSAGES_CTE}
    SELECT window_start, window_end, count(*) AS message_count, sum(col3)::BIGINT AS sum_col3 FROM timed GROUP BY ALL"""

STREAM_HOURLY_SUMS = f"""
    WITH {PARSED_MESSAGES_CTE}
    SELECT window_start, window_end, sum(col3)::BIGINT AS sum_col3
    FROM timed WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 HOUR FROM timed) GROUP BY ALL"""

STREAM_ARCHIVE_CSV = f"""
    WITH {PARSED_MESSAGES_CTE}
    SELECT msg_partition, msg_offset, epoch_us(msg_time) // 1000 AS timestamp_ms, text AS message_text
    FROM decoded WHERE text IS NOT NULL"""

LATE_MESSAGE_AUDIT = f"""
    WITH {PARSED_MESSAGES_CTE}
    SELECT msg_partition, msg_offset, event_time, window_start,
           max(event_time) OVER (
               ORDER BY date_trunc('hour', msg_time) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
           ) - INTERVAL 1 HOUR AS watermark,
           col3
    FROM timed QUALIFY window_end <= watermark"""

MESSAGE_OFFSET_GAPS = """
    SELECT msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER log - 1 AS last_missing,
           last_missing - msg_offset AS missing_count, msg_time AS time_before, lead(msg_time) OVER log AS time_after
    FROM broker_messages WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset) QUALIFY missing_count > 0"""

EXACT_DAILY_DELAYS = f"""
    WITH {PARSED_MESSAGES_CTE}
    SELECT msg_time::DATE AS arrival_date,
           list_sort(list(floor((epoch_us(msg_time) - epoch_us(event_time)) / 1000)::BIGINT)) AS delays
    FROM timed GROUP BY ALL"""
