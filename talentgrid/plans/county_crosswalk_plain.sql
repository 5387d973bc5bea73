-- County to zone without Alaska and without any code override.
SELECT DISTINCT TRY_CAST(geoid AS INTEGER) AS county, cz20 AS cz
FROM county_zones
WHERE NOT starts_with(geoid, '02') AND TRY_CAST(geoid AS INTEGER) IS NOT NULL
