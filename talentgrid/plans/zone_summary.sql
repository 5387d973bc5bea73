-- Per zone label over all years: mean population, postings, target postings, share and rate.
WITH m AS (
    SELECT cz_label, avg(cz_pop_year) AS cz_population, avg(posts_total) AS mean_job_posts,
           avg(posts_target) AS target_job_posts
    FROM {{demand_table}} GROUP BY cz_label
)
SELECT cz_label, cz_population, mean_job_posts, target_job_posts,
       CASE WHEN mean_job_posts > 0 THEN target_job_posts / mean_job_posts END AS target_pct_posts,
       CASE WHEN cz_population > 0 THEN 1000.0 * mean_job_posts / cz_population END AS posts_per_1000
FROM m
