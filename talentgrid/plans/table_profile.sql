-- Row count and year range of the supply and demand facts.
SELECT 'supply' AS table_name, count(*) AS row_count, min(year) AS min_year, max(year) AS max_year FROM {{build_supply}}
UNION ALL
SELECT 'demand', count(*), min(year), max(year) FROM {{build_demand}}
