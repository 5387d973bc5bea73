-- Per zone label and year: totals, mean population, target share and postings per 1,000.
WITH t AS (
    SELECT cz_label, year, CAST(sum(total_job_postings) AS BIGINT) AS posts_total,
           CAST(coalesce(sum(CASE WHEN target = 1 THEN total_job_postings END), 0) AS BIGINT) AS posts_target,
           avg(mean_population) AS cz_pop_year
    FROM {{build_demand}} GROUP BY cz_label, year
)
SELECT cz_label, year, posts_total, posts_target, cz_pop_year,
       CASE WHEN posts_total > 0 THEN posts_target / posts_total END AS target_pct_posts,
       CASE WHEN cz_pop_year > 0 THEN 1000.0 * posts_total / cz_pop_year END AS posts_per_1000
FROM t
