-- Server-receive waits in the interactive steps 38 to 60.
SELECT count(*) AS n, avg(duration_ms) AS mean_ms,
       quantile_cont(duration_ms, 0.5) AS p50_ms, quantile_cont(duration_ms, 0.95) AS p95_ms,
       max(duration_ms) AS max_ms
FROM {{step_durations}}
WHERE kind = 'WS_RECV' AND input_line_number BETWEEN 38 AND 60 AND duration_ms IS NOT NULL
