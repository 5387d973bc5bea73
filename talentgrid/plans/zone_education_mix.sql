-- Target postings per zone label, year and education level, with the level's share.
WITH l AS (
    SELECT cz_label, year, coalesce(ed_req, 'Missing') AS ed_level,
           CAST(sum(total_job_postings) AS BIGINT) AS target_postings
    FROM {{build_demand}} WHERE target = 1 AND year <> 2025 GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sum(target_postings) OVER (PARTITION BY cz_label, year) > 0
               THEN target_postings / sum(target_postings) OVER (PARTITION BY cz_label, year) END AS share
FROM l
