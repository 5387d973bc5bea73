-- Zone names from the sorted distinct display names of the zone's counties.
WITH cw AS {{county_crosswalk}},
st AS (
    SELECT DISTINCT TRY_CAST(state_code AS INTEGER) AS fips, state FROM state_codes
), named AS (
    SELECT TRY_CAST(n.geoid AS INTEGER) AS county,
           CASE WHEN n.name IS NULL THEN NULL
                WHEN st.state IS NULL THEN regexp_replace(n.name, ' County$', '')
                ELSE regexp_replace(n.name, ' County$', '') || ' Co., ' || st.state END AS display
    FROM county_names n
    LEFT JOIN st ON st.fips = TRY_CAST(n.statefp AS INTEGER)
), ct(county) AS (
    VALUES (9001), (9003), (9005), (9007), (9009), (9011), (9013), (9015),
           (9110), (9120), (9130), (9140), (9150), (9160), (9170), (9180), (9190)
), names AS (
    SELECT county, display FROM named
    UNION ALL
    SELECT county, 'Region ' || county || ', CT' FROM ct
    WHERE county NOT IN (SELECT county FROM named WHERE county IS NOT NULL)
), per_zone AS (
    SELECT cw.cz, list_sort(list_distinct(list(names.display))) AS l
    FROM cw LEFT JOIN names ON names.county = cw.county
    GROUP BY cw.cz
)
SELECT cz,
       CASE WHEN len(l) = 1 THEN 'County: ' ELSE 'Counties: ' END || array_to_string(l, ', ') AS county_label
FROM per_zone WHERE len(l) > 0
