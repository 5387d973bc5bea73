-- County, zone and unique zone label: city label, else county label, else 'CZ n';
-- labels shared by several zones get ' (CZ n)' appended.
WITH cw AS {{county_crosswalk}},
base AS (
    SELECT z.cz, coalesce(c.city_label, k.county_label, 'CZ ' || z.cz) AS base_label
    FROM (SELECT DISTINCT cz FROM cw) z
    LEFT JOIN {{zone_city_labels}} c ON c.cz = z.cz
    LEFT JOIN {{zone_county_labels}} k ON k.cz = z.cz
), lab AS (
    SELECT cz, CASE WHEN count(*) OVER (PARTITION BY base_label) > 1
                    THEN base_label || ' (CZ ' || cz || ')' ELSE base_label END AS cz_label
    FROM base
)
SELECT cw.county, cw.cz, lab.cz_label FROM cw JOIN lab ON lab.cz = cw.cz
