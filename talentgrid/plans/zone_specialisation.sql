-- Occupations by zone: the share of the zone's postings against the national share.
WITH cell AS (
    SELECT cz_label, soc, max(target) AS target, CAST(coalesce(sum(total_job_postings), 0) AS BIGINT) AS postings
    FROM {{build_demand}} WHERE soc IS NOT NULL AND year <> 2025 GROUP BY cz_label, soc
), shares AS (
    SELECT *, postings / nullif(sum(postings) OVER (PARTITION BY cz_label), 0) AS zone_share,
           sum(postings) OVER (PARTITION BY soc) / nullif(sum(postings) OVER (), 0) AS national_share
    FROM cell
)
SELECT *, zone_share / nullif(national_share, 0) AS quotient FROM shares
