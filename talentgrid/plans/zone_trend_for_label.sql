-- Yearly trend of the zone holding county 47093, 2025 excluded.
SELECT * FROM {{zone_trend}}
WHERE cz_label = (SELECT cz_label FROM {{label_zones}} WHERE county = 47093)
