-- Feature ids, map classes and class labels of the zone-year metrics.
WITH m AS (
    SELECT cz20, year,
           CAST(row_number() OVER (PARTITION BY year ORDER BY cz20) AS INTEGER) AS feature_id,
           CASE WHEN target_job_posting IS NOT NULL THEN
               (target_job_posting >= 1000)::INT + (target_job_posting >= 5000)::INT
               + (target_job_posting >= 20000)::INT + (target_job_posting >= 50000)::INT END AS target_class,
           CASE WHEN pct_green IS NOT NULL THEN
               (pct_green >= 20)::INT + (pct_green >= 25)::INT + (pct_green >= 30)::INT + (pct_green >= 35)::INT
           END AS pct_class,
           CASE WHEN per1000 IS NOT NULL THEN
               (per1000 >= 30)::INT + (per1000 >= 50)::INT + (per1000 >= 80)::INT + (per1000 >= 120)::INT
           END AS rate_class
    FROM {{zone_year_metrics}}
)
SELECT cz20, year, feature_id,
       target_class, ['< 1000', '1000 – 5000', '5000 – 20000', '20000 – 50000', '≥ 50000'][target_class + 1] AS target_label,
       pct_class, ['< 20', '20 – 25', '25 – 30', '30 – 35', '≥ 35'][pct_class + 1] AS pct_label,
       rate_class, ['< 30', '30 – 50', '50 – 80', '80 – 120', '≥ 120'][rate_class + 1] AS rate_label
FROM m
