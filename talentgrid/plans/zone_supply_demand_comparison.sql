-- Per zone label and year 2010-2023: completions beside postings.
WITH s AS (
    SELECT cz_label, year, coalesce(sum(total_completions), 0) AS total_completions,
           coalesce(sum(target_completions), 0) AS target_completions
    FROM {{build_supply}} WHERE year BETWEEN 2010 AND 2023 AND cz_label IS NOT NULL GROUP BY 1, 2
), d AS (
    SELECT cz_label, year, coalesce(sum(total_job_postings), 0) AS total_postings,
           coalesce(sum(CASE WHEN target = 1 THEN total_job_postings END), 0) AS target_postings
    FROM {{build_demand}} WHERE year BETWEEN 2010 AND 2023 AND cz_label IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.cz_label, d.cz_label) AS cz_label, coalesce(s.year, d.year) AS year,
       CAST(coalesce(s.total_completions, 0) AS BIGINT) AS total_completions,
       CAST(coalesce(s.target_completions, 0) AS BIGINT) AS target_completions,
       CAST(coalesce(d.total_postings, 0) AS BIGINT) AS total_postings,
       CAST(coalesce(d.target_postings, 0) AS BIGINT) AS target_postings,
       CASE WHEN coalesce(s.target_completions, 0) > 0 THEN coalesce(d.target_postings, 0) / s.target_completions END
           AS postings_per_completion
FROM s FULL JOIN d ON s.cz_label = d.cz_label AND s.year = d.year
