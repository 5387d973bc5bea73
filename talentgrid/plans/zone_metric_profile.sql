-- Distribution summary of the zone-year target percentage and postings rate.
WITH m AS (
    SELECT 'pct_green' AS metric, pct_green AS v FROM {{zone_year_metrics}}
    UNION ALL
    SELECT 'per1000', per1000 FROM {{zone_year_metrics}}
)
SELECT metric, count(v) AS n_values, count(*) - count(v) AS n_missing, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM m GROUP BY metric
