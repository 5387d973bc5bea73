-- Sessions active in each second from the first start to the last end.
WITH s AS (
    SELECT start_ms // 1000 AS b0, end_ms // 1000 AS b1 FROM {{session_summary}}
), b AS (
    SELECT unnest(range((SELECT min(b0) FROM s), (SELECT max(b1) FROM s) + 1)) AS b
)
SELECT b.b * 1000 AS bucket_start_ms,
       (SELECT count(*) FROM s WHERE s.b0 <= b.b AND s.b1 >= b.b) AS active_sessions
FROM b
