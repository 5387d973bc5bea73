-- Map-variant labels: plain crosswalk, no fallback names, and an unnamed county
-- counts toward the singular/plural prefix.
WITH cw AS {{county_crosswalk_plain}},
c AS (
    SELECT city, state_name, county_fips, population, min(ord) AS ord
    FROM (SELECT *, row_number() OVER () AS ord FROM cities)
    GROUP BY city, state_name, county_fips, population
), st AS (
    SELECT DISTINCT state_name, state FROM state_codes
), j AS (
    SELECT cw.cz, c.population, c.ord,
           CASE WHEN st.state IS NOT NULL THEN c.city || ', ' || st.state ELSE c.city END AS city_st
    FROM c
    JOIN cw ON TRY_CAST(c.county_fips AS INTEGER) = cw.county
    LEFT JOIN st ON st.state_name = c.state_name
    WHERE c.population IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY cz ORDER BY population DESC, ord) AS rn,
           max(population) OVER (PARTITION BY cz) AS top
    FROM j
), s AS (
    SELECT cz, max(CASE WHEN rn = 2 THEN population END) AS second FROM r GROUP BY cz
), city AS (
    SELECT r.cz, string_agg(r.city_st, ' & ' ORDER BY r.rn) AS city_label
    FROM r JOIN s ON r.cz = s.cz
    WHERE CASE WHEN s.second IS NOT NULL AND r.top >= 2 * s.second THEN r.rn = 1
               ELSE r.population >= 0.8 * r.top END
    GROUP BY r.cz
), stf AS (
    SELECT DISTINCT TRY_CAST(state_code AS INTEGER) AS fips, state FROM state_codes
), named AS (
    SELECT TRY_CAST(n.geoid AS INTEGER) AS county,
           CASE WHEN n.name IS NULL THEN NULL
                WHEN stf.state IS NULL THEN regexp_replace(n.name, ' County$', '')
                ELSE regexp_replace(n.name, ' County$', '') || ' Co., ' || stf.state END AS display
    FROM county_names n
    LEFT JOIN stf ON stf.fips = TRY_CAST(n.statefp AS INTEGER)
), per_zone AS (
    SELECT cw.cz, list_sort(list_distinct(list(named.display))) AS l,
           max(CASE WHEN named.display IS NULL THEN 1 ELSE 0 END) AS has_missing
    FROM cw LEFT JOIN named ON named.county = cw.county
    GROUP BY cw.cz
), county AS (
    SELECT cz, CASE WHEN len(l) + has_missing = 1 THEN 'County: ' ELSE 'Counties: ' END
               || array_to_string(l, ', ') AS county_label
    FROM per_zone WHERE len(l) > 0
), base AS (
    SELECT z.cz, coalesce(city.city_label, county.county_label, 'CZ ' || z.cz) AS base_label
    FROM (SELECT DISTINCT cz FROM cw) z
    LEFT JOIN city ON city.cz = z.cz
    LEFT JOIN county ON county.cz = z.cz
), lab AS (
    SELECT cz, CASE WHEN count(*) OVER (PARTITION BY base_label) > 1
                    THEN base_label || ' (CZ ' || cz || ')' ELSE base_label END AS cz_label
    FROM base
)
SELECT cw.county, cw.cz, lab.cz_label FROM cw JOIN lab ON lab.cz = cw.cz
