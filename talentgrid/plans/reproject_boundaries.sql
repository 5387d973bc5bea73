-- Every stored vertex converted from Albers equal-area metres (GRS80, parallels 29.5
-- and 45.5, origin 23 N 96 W) to degrees, latitude by ten fixed-point iterations.
WITH k AS (
    SELECT 6378137.0 AS a, 2 * (1 / 298.257222101) - (1 / 298.257222101) ^ 2 AS e2
), k2 AS (
    SELECT a, e2, sqrt(e2) AS e, radians(29.5) AS p1, radians(45.5) AS p2, radians(23.0) AS p0 FROM k
), k3 AS (
    SELECT *,
        cos(p1) / sqrt(1 - e2 * sin(p1) ^ 2) AS m1, cos(p2) / sqrt(1 - e2 * sin(p2) ^ 2) AS m2,
        (1 - e2) * (sin(p1) / (1 - e2 * sin(p1) ^ 2) - ln((1 - e * sin(p1)) / (1 + e * sin(p1))) / (2 * e)) AS q1,
        (1 - e2) * (sin(p2) / (1 - e2 * sin(p2) ^ 2) - ln((1 - e * sin(p2)) / (1 + e * sin(p2))) / (2 * e)) AS q2,
        (1 - e2) * (sin(p0) / (1 - e2 * sin(p0) ^ 2) - ln((1 - e * sin(p0)) / (1 + e * sin(p0))) / (2 * e)) AS q0
    FROM k2
), c AS (
    SELECT a, e, e2, n, m1 ^ 2 + n * q1 AS cc, a * sqrt(m1 ^ 2 + n * q1 - n * q0) / n AS rho0
    FROM (SELECT *, (m1 ^ 2 - m2 ^ 2) / (q2 - q1) AS n FROM k3)
), polys AS (
    SELECT cz20, geometry, unnest(range(1, len(geometry) + 1)) AS pi FROM zone_shapes
), rings AS (
    SELECT cz20, pi, geometry[pi] AS poly, unnest(range(1, len(geometry[pi]) + 1)) AS ri FROM polys
), verts AS (
    SELECT cz20, pi, ri, poly[ri] AS ring, unnest(range(1, len(poly[ri]) + 1)) AS vi FROM rings
), xy AS (
    SELECT cz20, pi - 1 AS polygon_index, ri - 1 AS ring_index, vi - 1 AS vertex_index,
           ring[vi][1] AS x, ring[vi][2] AS y
    FROM verts
), base AS (
    SELECT xy.*, c.*,
           -96.0 + degrees(atan2(x, c.rho0 - y) / c.n) AS lon,
           (c.cc - (x * x + (c.rho0 - y) ^ 2) * c.n * c.n / (c.a * c.a)) / c.n AS q
    FROM xy CROSS JOIN c
), i0 AS (SELECT *, asin(q / 2) AS phi FROM base)
SELECT cz20, CAST(polygon_index AS INTEGER) AS polygon_index, CAST(ring_index AS INTEGER) AS ring_index,
       CAST(vertex_index AS INTEGER) AS vertex_index, lon, degrees(phi) AS lat
FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM (
    SELECT * REPLACE (phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2) + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e)) AS phi) FROM i0
    ))))))))))
