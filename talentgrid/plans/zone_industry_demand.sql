-- Postings per zone, year and industry with their share of the zone's postings that year.
WITH d AS ({{build_demand}}), listed AS (
    SELECT DISTINCT soc, industry FROM occupation_industries WHERE industry IS NOT NULL
), total AS (
    SELECT cz_label, year, sum(total_job_postings) AS postings FROM d GROUP BY cz_label, year
), g AS (
    SELECT d.cz_label, d.year, coalesce(l.industry, 'Unclassified') AS industry, sum(d.total_job_postings) AS postings
    FROM d LEFT JOIN listed l ON l.soc = d.soc GROUP BY ALL
)
SELECT g.cz_label, g.year, g.industry, CAST(g.postings AS BIGINT) AS postings,
       g.postings / nullif(t.postings, 0) AS share
FROM g JOIN total t ON t.cz_label = g.cz_label AND t.year = g.year
