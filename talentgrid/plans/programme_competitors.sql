-- The five nearest other institutions awarding the same programme in the latest year, by comparing all of them.
WITH latest AS (
    SELECT * FROM completions WHERE year = (SELECT max(year) FROM completions)
), places AS (
    SELECT unitid, min({'lat': latitude, 'lon': longitud}) AS p FROM latest
    WHERE latitude BETWEEN -90 AND 90 AND longitud BETWEEN -180 AND 180 GROUP BY unitid
), awards AS (
    SELECT unitid, cip, CAST(sum(cmplt_tot) AS BIGINT) AS n, any_value(p.lat) AS lat, any_value(p.lon) AS lon
    FROM latest JOIN places USING (unitid) GROUP BY unitid, cip HAVING sum(cmplt_tot) > 0
), pairs AS (
    SELECT a.unitid, a.cip, b.unitid AS competitor_id, b.n AS competitor_completions,
           round(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), 3) AS distance_km
    FROM awards a JOIN awards b ON a.cip = b.cip AND a.unitid <> b.unitid
)
SELECT unitid, cip, CAST(row_number() OVER w AS INTEGER) AS rank, competitor_id, distance_km, competitor_completions
FROM pairs WINDOW w AS (PARTITION BY unitid, cip ORDER BY distance_km, competitor_id) QUALIFY rank <= 5
