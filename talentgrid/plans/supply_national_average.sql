-- Yearly mean target completions per name, and mean target over mean total.
WITH n AS (
    SELECT instnm, year, coalesce(sum(total_completions), 0) AS tot,
           coalesce(sum(target_completions), 0) AS tot_target
    FROM {{build_supply}} GROUP BY instnm, year
)
SELECT year, avg(tot_target) AS mean_target_completions,
       CASE WHEN avg(tot) > 0 THEN avg(tot_target) / avg(tot) END AS pct_target_completions
FROM n GROUP BY year
