-- National yearly means of zone postings and population; share and rate from the means.
WITH m AS (
    SELECT year, avg(posts_total) AS mean_job_posts, avg(posts_target) AS mean_target_posts,
           avg(cz_pop_year) AS mean_pop_year
    FROM {{demand_table}} GROUP BY year
)
SELECT year, mean_job_posts, mean_target_posts,
       CASE WHEN mean_job_posts > 0 THEN mean_target_posts / mean_job_posts END AS pct_target_posts,
       mean_pop_year,
       CASE WHEN mean_pop_year > 0 THEN 1000.0 * mean_job_posts / mean_pop_year END AS posts_per_1000
FROM m
