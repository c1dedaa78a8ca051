"""DuckDB reference queries for the batch jobs. A recursive CTE replays each batch's calls sequentially."""

_FIRST_MARK = "TIMESTAMPTZ '1990-01-01 00:00:00+00'"

_STEPS = """
    RECURSIVE ordered AS (
        SELECT *, CASE WHEN task_name IS NULL THEN coalesce(call_flag, '') ELSE 'task' END AS control_flag,
               row_number() OVER (PARTITION BY batch_name ORDER BY called_at, call_id) AS step
        FROM batch_calls),
    states(batch_name, step, run, was_open, is_open) AS (
        SELECT DISTINCT batch_name, 0::BIGINT, 0, false, false FROM ordered
        UNION ALL
        SELECT c.batch_name, c.step, s.run + (control_flag = 'PRE' AND NOT s.is_open)::INTEGER, s.is_open,
               CASE control_flag WHEN 'PRE' THEN true WHEN 'POST' THEN false ELSE s.is_open END
        FROM states s JOIN ordered c ON c.batch_name = s.batch_name AND c.step = s.step + 1),
    steps AS (
        SELECT *, task_name IS NULL AND control_flag <> 'PRE' AND was_open = is_open AS rejected
        FROM ordered JOIN states USING (batch_name, step)),
    runs AS (
        SELECT batch_name, run AS batch_run_id, min(called_at) FILTER (NOT was_open) AS started_at,
               min(called_at) FILTER (NOT is_open) AS ended_at,
               count(*) FILTER (was_open AND control_flag = 'PRE') AS retries,
               count(task_name) FILTER (call_flag = 'COMPLETED') AS tasks_completed,
               count(task_name) FILTER (call_flag = 'FAILED') AS tasks_failed
        FROM steps WHERE was_open OR is_open GROUP BY ALL)"""

BATCH_RUN_HISTORY = f"WITH {_STEPS} SELECT * FROM runs"

BATCH_CONTROL_REPLAY = f"""
    WITH {_STEPS},
    batches AS (
        SELECT batch_name, max(run) AS run, count(*) FILTER (rejected) AS rejected_calls
        FROM steps WHERE task_name IS NULL GROUP BY ALL)
    SELECT b.batch_name, run AS batch_run_id, coalesce(earlier.started_at, {_FIRST_MARK}) AS last_extract_date,
           CASE WHEN latest.ended_at IS NOT NULL THEN 'COMPLETED' WHEN run > 0 THEN 'IN PROGRESS' END AS batch_status,
           latest.started_at AS batch_start_date, latest.ended_at AS batch_end_date, rejected_calls
    FROM batches b
    LEFT JOIN runs latest ON latest.batch_name = b.batch_name AND latest.batch_run_id = run
    LEFT JOIN runs earlier ON earlier.batch_name = b.batch_name AND earlier.batch_run_id = run - 1"""

BATCH_REJECTED_CALLS = f"""
    WITH {_STEPS}
    SELECT call_id, batch_name, call_flag, called_at,
           CASE control_flag WHEN 'POST' THEN 'no open run' ELSE 'unknown flag' END AS reason
    FROM steps WHERE rejected"""

BATCH_HIGH_WATER_MARKS = f"""
    WITH {_STEPS},
    marks AS (
        SELECT batch_name, coalesce(max(started_at) FILTER (ended_at IS NOT NULL), {_FIRST_MARK}) AS mark
        FROM (SELECT DISTINCT batch_name FROM batch_calls) LEFT JOIN runs USING (batch_name) GROUP BY ALL)
    SELECT batch_name, mark, epoch_ms(date_trunc('second', mark)) AS mark_epoch_ms,
           strftime(mark, '%Y-%m-%dT%H:%M:%SZ') AS export_name, mark - INTERVAL 600 SECOND AS extract_from
    FROM marks"""

TASK_LOG_APPEND = """
    SELECT call_id, batch_name, task_name,
           CASE call_flag WHEN 'PRE' THEN 'STARTED' WHEN 'POST' THEN 'ENDED' ELSE call_flag END AS log_status,
           called_at AS started_at, called_at AS ended_at
    FROM batch_calls
    WHERE CASE WHEN task_name IS NULL THEN call_flag IN ('PRE', 'POST') ELSE call_flag IN ('COMPLETED', 'FAILED') END"""

EXTRACT_WINDOW_VOLUMES = f"""
    WITH {_STEPS},
    windows AS (
        SELECT batch_run_id, started_at AS extract_to,
               coalesce(lag(started_at) OVER (ORDER BY batch_run_id), {_FIRST_MARK}) AS mark,
               mark - INTERVAL 600 SECOND AS extract_from
        FROM runs WHERE batch_name = 'forum_export')
    SELECT batch_run_id, extract_from, extract_to, count(loaded_at) AS row_count,
           count(*) FILTER (loaded_at < mark) AS overlap_count
    FROM windows LEFT JOIN forum_posts ON extract_from <= loaded_at AND loaded_at < extract_to GROUP BY ALL"""
