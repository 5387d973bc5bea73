-- One population per county and year: the largest non-null estimate.
SELECT TRY_CAST(geoid AS INTEGER) AS county, year, max(estimate) AS population
FROM county_population GROUP BY 1, 2
