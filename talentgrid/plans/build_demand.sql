-- Postings per zone label, year and occupation code with mean county population
-- and the target-occupation attributes.
WITH occ AS (
    SELECT soc, min(soc2018title) AS soc_title, min(entryedlevel) AS ed_req FROM occupations GROUP BY soc
), p AS (
    SELECT l.cz_label, x.year, x.soc_code AS soc, x.job_posting_count, pc.population
    FROM postings x
    JOIN {{label_zones}} l ON l.county = x.county
    LEFT JOIN {{county_population_clean}} pc ON pc.county = x.county AND pc.year = x.year
    WHERE x.county_name IS NOT NULL AND NOT contains(x.county_name, 'Unknown')
), g AS (
    SELECT cz_label, year, soc, avg(population) AS mean_population,
           CAST(coalesce(sum(job_posting_count), 0) AS BIGINT) AS total_job_postings
    FROM p GROUP BY cz_label, year, soc
)
SELECT g.cz_label, g.year, g.soc, g.mean_population, g.total_job_postings, occ.soc_title, occ.ed_req,
       CASE WHEN occ.soc IS NULL THEN 0 ELSE 1 END AS target
FROM g LEFT JOIN occ ON occ.soc = g.soc
