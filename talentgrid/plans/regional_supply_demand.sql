-- Target postings and completions of each zone together with the zones that share a boundary edge with it.
WITH polygons AS (
    SELECT cz20, unnest(geometry) AS polygon, generate_subscripts(geometry, 1) AS p FROM zone_shapes
), rings AS (
    SELECT cz20, p, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS r FROM polygons
), steps AS (
    SELECT cz20, p, r, unnest(ring) AS a, unnest(list_concat(ring[2:], ring[1:1])) AS b FROM rings
), edges AS (
    SELECT cz20, p, r, least([a[1], a[2]], [b[1], b[2]]) AS s, greatest([a[1], a[2]], [b[1], b[2]]) AS e
    FROM steps WHERE a[1] <> b[1] OR a[2] <> b[2]
    QUALIFY count(*) OVER (PARTITION BY cz20, p, r) >= 3
), labels AS (
    SELECT DISTINCT cz, cz_label FROM {{label_zones}}
), borders AS (
    SELECT DISTINCT x.cz_label, y.cz_label AS neighbour
    FROM edges a JOIN edges b ON a.s = b.s AND a.e = b.e AND a.cz20 <> b.cz20
    JOIN labels x ON x.cz = a.cz20 JOIN labels y ON y.cz = b.cz20
), zone_year AS MATERIALIZED (
    SELECT * FROM {{zone_supply_demand_comparison}}
), near AS (
    SELECT b.cz_label, z.year, sum(z.target_completions) AS c, sum(z.target_postings) AS p
    FROM borders b JOIN zone_year z ON z.cz_label = b.neighbour GROUP BY ALL
), counts AS (
    SELECT cz_label, count(*) AS n FROM borders GROUP BY cz_label
), region AS (
    SELECT z.cz_label, z.year, CAST(coalesce(counts.n, 0) AS INTEGER) AS n_neighbours,
           CAST(z.target_completions + coalesce(near.c, 0) AS BIGINT) AS region_completions,
           CAST(z.target_postings + coalesce(near.p, 0) AS BIGINT) AS region_postings,
           z.postings_per_completion AS zone_ratio
    FROM zone_year z LEFT JOIN counts ON counts.cz_label = z.cz_label
    LEFT JOIN near ON near.cz_label = z.cz_label AND near.year = z.year
)
SELECT cz_label, year, n_neighbours, region_completions, region_postings,
       CASE WHEN region_completions > 0 THEN region_postings / region_completions END AS region_ratio, zone_ratio
FROM region
