-- Interaction waits by the number of sessions active when they began.
WITH waits AS (
    SELECT start_ms, duration_ms FROM {{step_durations}}
    WHERE kind = 'WS_RECV' AND input_line_number BETWEEN 38 AND 60 AND duration_ms IS NOT NULL
), load AS (
    SELECT w.start_ms, count(*) AS active_sessions
    FROM (SELECT DISTINCT start_ms FROM waits) w
    JOIN {{session_summary}} s ON w.start_ms BETWEEN s.start_ms AND s.end_ms GROUP BY w.start_ms
)
SELECT active_sessions, count(*) AS n, avg(duration_ms) AS mean_ms, quantile_cont(duration_ms, 0.5) AS p50_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms, max(duration_ms) AS max_ms
FROM waits JOIN load USING (start_ms) GROUP BY active_sessions
