-- Per zone, the 20 largest titled target rows by education level, 2025 excluded.
WITH lv AS (
    SELECT cz_label, soc_title, coalesce(ed_req, 'Missing') AS ed_level,
           CAST(sum(total_job_postings) AS BIGINT) AS postings
    FROM {{build_demand}}
    WHERE year <> 2025 AND target = 1 AND soc_title IS NOT NULL
    GROUP BY 1, 2, 3
), tot AS (
    SELECT *, CAST(sum(postings) OVER (PARTITION BY cz_label, soc_title) AS BIGINT) AS occupation_total FROM lv
)
SELECT cz_label, rank, soc_title, ed_level, postings, occupation_total FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY cz_label
                   ORDER BY occupation_total DESC, soc_title, ed_level) AS INTEGER) AS rank
    FROM tot
) WHERE rank <= 20
