-- Rows and postings per year and outcome: dropped for one of three reasons, or kept.
WITH rows AS (
    SELECT year, job_posting_count,
           CASE WHEN county_name IS NULL THEN 'no county name'
                WHEN contains(county_name, 'Unknown') THEN 'unknown county'
                WHEN county IS NULL OR county NOT IN (SELECT county FROM {{label_zones}}) THEN 'no zone'
                ELSE 'kept' END AS outcome
    FROM postings
), sums AS (
    SELECT year, outcome, count(*) AS n_rows, CAST(coalesce(sum(job_posting_count), 0) AS BIGINT) AS postings
    FROM rows GROUP BY ALL
)
SELECT *, postings / nullif(sum(postings) OVER (PARTITION BY year), 0) AS share FROM sums
