-- Each zone label's zone with the largest population over all years (ties: smaller zone).
WITH t AS (
    SELECT l.cz_label, zp.cz, sum(zp.pop) AS total
    FROM {{zone_population}} zp
    JOIN (SELECT DISTINCT cz, cz_label FROM {{label_zones}}) l ON l.cz = zp.cz
    GROUP BY l.cz_label, zp.cz
)
SELECT cz_label, cz FROM (
    SELECT *, row_number() OVER (PARTITION BY cz_label ORDER BY total DESC, cz) AS rn FROM t
) WHERE rn = 1
