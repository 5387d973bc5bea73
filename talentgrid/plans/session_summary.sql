-- Per session: worker, span, distinct event rows and outcome.
SELECT session_id, min(worker_id) AS worker_id, min(iteration) AS iteration,
       min(timestamp) AS start_ms, max(timestamp) AS end_ms, max(timestamp) - min(timestamp) AS duration_ms,
       count(*) AS n_events, bool_or(event = 'PLAYBACK_DONE') AS completed,
       bool_or(event = 'PLAYBACK_FAIL') AS failed
FROM (SELECT DISTINCT * FROM session_events) GROUP BY session_id
