-- Each occupation group's latest point of the target-postings trend.
SELECT soc2, group_name, year, target_postings FROM (
    SELECT *, row_number() OVER (PARTITION BY soc2 ORDER BY year DESC) AS rn FROM {{occupation_group_trend}}
) WHERE rn = 1
