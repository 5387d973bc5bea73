-- First failure of every failed session, with the number of sessions active at that moment.
WITH sessions AS ({{session_summary}}), ranked AS (
    SELECT session_id, timestamp AS failed_ms, input_line_number AS failed_step, nullif(comment, '') AS error,
           row_number() OVER (PARTITION BY session_id
                              ORDER BY timestamp, input_line_number, nullif(comment, '') NULLS LAST) AS place
    FROM session_events WHERE event = 'PLAYBACK_FAIL'
)
SELECT r.session_id, s.worker_id, r.failed_step, r.failed_ms, r.failed_ms - s.start_ms AS ran_ms,
       (SELECT count(*) FROM sessions o WHERE o.start_ms <= r.failed_ms AND r.failed_ms <= o.end_ms) AS active_sessions,
       r.error
FROM ranked r JOIN sessions s ON s.session_id = r.session_id WHERE r.place = 1
