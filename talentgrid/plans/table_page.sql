-- First page (10 rows) of the zone leaderboard by target share, descending.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY target_pct_posts DESC NULLS LAST, cz_label) AS INTEGER) AS position,
           cz_label, mean_job_posts, target_job_posts, target_pct_posts, target_per_1000, cz_population
    FROM {{zone_leaderboard}}
) WHERE position BETWEEN 1 AND 10
