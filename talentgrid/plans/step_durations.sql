-- START/END pairs per session, script step and kind.
WITH e AS (
    SELECT session_id, worker_id, input_line_number, timestamp,
           regexp_extract(event, '^(.*)_(START|END)$', 1) AS kind,
           regexp_extract(event, '^(.*)_(START|END)$', 2) AS side
    FROM session_events WHERE regexp_matches(event, '^(.*)_(START|END)$')
), g AS (
    SELECT session_id, min(worker_id) AS worker_id, input_line_number, kind,
           min(CASE WHEN side = 'START' THEN timestamp END) AS start_ms,
           max(CASE WHEN side = 'END' THEN timestamp END) AS end_ms
    FROM e GROUP BY session_id, input_line_number, kind
)
SELECT session_id, worker_id, input_line_number, kind, start_ms, end_ms, end_ms - start_ms AS duration_ms FROM g
