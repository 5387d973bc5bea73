-- Count, mean, interpolated median and 95th percentile, and maximum duration per kind.
SELECT kind, count(*) AS n, avg(duration_ms) AS mean_ms,
       quantile_cont(duration_ms, 0.5) AS p50_ms, quantile_cont(duration_ms, 0.95) AS p95_ms,
       max(duration_ms) AS max_ms
FROM {{step_durations}} WHERE duration_ms IS NOT NULL GROUP BY kind
