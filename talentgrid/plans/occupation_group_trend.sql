-- Target postings per year and two-digit occupation group, up to 2023.
WITH d AS (
    SELECT year, substr(lpad(regexp_replace(soc, '[^0-9]', '', 'g'), 6, '0'), 1, 2) AS soc2, total_job_postings
    FROM {{build_demand}} WHERE target = 1 AND year <= 2023
)
SELECT d.year, d.soc2, g.group_name, CAST(sum(d.total_job_postings) AS BIGINT) AS target_postings
FROM d JOIN occupation_groups g ON g.code = d.soc2
GROUP BY d.year, d.soc2, g.group_name
