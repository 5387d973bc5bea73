-- County to zone without Alaska; the 17 Connecticut codes all mapped to the zone
-- of the earliest stored Connecticut row.
WITH z AS (
    SELECT geoid, cz20, row_number() OVER () AS ord FROM county_zones
), base AS (
    SELECT TRY_CAST(geoid AS INTEGER) AS county, cz20 AS cz, ord
    FROM z WHERE NOT starts_with(geoid, '02') AND TRY_CAST(geoid AS INTEGER) IS NOT NULL
), ct(county) AS (
    VALUES (9001), (9003), (9005), (9007), (9009), (9011), (9013), (9015),
           (9110), (9120), (9130), (9140), (9150), (9160), (9170), (9180), (9190)
), first_ct AS (
    SELECT cz FROM base WHERE county IN (SELECT county FROM ct) ORDER BY ord LIMIT 1
)
SELECT county, cz FROM base WHERE county NOT IN (SELECT county FROM ct)
UNION
SELECT ct.county, first_ct.cz FROM ct CROSS JOIN first_ct
