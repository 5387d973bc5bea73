-- Zones whose base label (before the zone-number suffix) other zones share.
WITH cw AS {{county_crosswalk}},
base AS (
    SELECT z.cz, coalesce(c.city_label, k.county_label, 'CZ ' || z.cz) AS base_label
    FROM (SELECT DISTINCT cz FROM cw) z
    LEFT JOIN {{zone_city_labels}} c ON c.cz = z.cz
    LEFT JOIN {{zone_county_labels}} k ON k.cz = z.cz
)
SELECT * FROM (
    SELECT cz, base_label, count(*) OVER (PARTITION BY base_label) AS n_zones FROM base
) WHERE n_zones > 1
