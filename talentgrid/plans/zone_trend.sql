-- Every zone's yearly postings, target postings, mean population and target rate, 2025 excluded.
WITH t AS (
    SELECT cz_label, year, CAST(sum(total_job_postings) AS BIGINT) AS posts_total,
           CAST(coalesce(sum(CASE WHEN target = 1 THEN total_job_postings END), 0) AS BIGINT) AS posts_target,
           avg(mean_population) AS pop_year
    FROM {{build_demand}} WHERE year <> 2025 GROUP BY cz_label, year
)
SELECT *, CASE WHEN pop_year > 0 THEN 1000.0 * posts_target / pop_year END AS target_per_1000 FROM t
