-- Supply-table rows per rural value and per tribal value.
SELECT 'rural' AS variable, rural AS value, count(*) AS n FROM {{supply_table}} GROUP BY rural
UNION ALL
SELECT 'tribal', tribal, count(*) FROM {{supply_table}} GROUP BY tribal
