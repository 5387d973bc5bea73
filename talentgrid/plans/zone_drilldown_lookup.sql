-- Demand rows of the zone holding county 47093, in 2022.
SELECT * FROM {{build_demand}}
WHERE year = 2022 AND cz_label = (SELECT cz_label FROM {{label_zones}} WHERE county = 47093)
