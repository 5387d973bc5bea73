-- Zone-year population as the sum of county populations, up to 2023.
SELECT cw.cz, p.year, CAST(coalesce(sum(p.population), 0) AS BIGINT) AS pop
FROM {{county_population_clean}} p
JOIN {{county_crosswalk}} cw ON cw.county = p.county
WHERE p.year <= 2023
GROUP BY cw.cz, p.year
