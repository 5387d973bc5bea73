-- Zone summary with the target-sector postings rate per 1,000 residents.
SELECT cz_label, mean_job_posts, target_job_posts, target_pct_posts,
       CASE WHEN cz_population > 0 THEN 1000.0 * target_job_posts / cz_population END AS target_per_1000,
       cz_population
FROM {{zone_summary}}
