-- Per zone and year up to 2023: postings, target postings, summed population, percentage and rate.
WITH d AS (
    SELECT cz_label, year, sum(total_job_postings) AS total_postings,
           coalesce(sum(CASE WHEN target = 1 THEN total_job_postings END), 0) AS target_job_posting
    FROM {{build_demand}} WHERE year <= 2023 GROUP BY cz_label, year
)
SELECT r.cz AS cz20, d.cz_label, d.year, CAST(d.total_postings AS BIGINT) AS total_postings,
       CAST(d.target_job_posting AS BIGINT) AS target_job_posting, zp.pop,
       CASE WHEN d.total_postings > 0 THEN 100.0 * d.target_job_posting / d.total_postings END AS pct_green,
       CASE WHEN zp.pop > 0 THEN 1000.0 * d.total_postings / zp.pop END AS per1000
FROM d
JOIN {{zone_label_resolution}} r ON r.cz_label = d.cz_label
LEFT JOIN {{zone_population}} zp ON zp.cz = r.cz AND zp.year = d.year
