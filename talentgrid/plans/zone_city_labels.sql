-- Zone names from the dominant city, or the cities within 80% of the largest.
WITH cw AS {{county_crosswalk}},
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
)
SELECT r.cz, string_agg(r.city_st, ' & ' ORDER BY r.rn) AS city_label
FROM r JOIN s ON r.cz = s.cz
WHERE CASE WHEN s.second IS NOT NULL AND r.top >= 2 * s.second THEN r.rn = 1
           ELSE r.population >= 0.8 * r.top END
GROUP BY r.cz
