-- The ten zones with the most similar mix of occupations for each zone, by cosine.
WITH cell AS (
    SELECT cz_label, soc, CAST(postings AS DOUBLE) AS p FROM {{zone_specialisation}} WHERE postings <> 0
), norm AS (
    SELECT cz_label, sqrt(sum(p * p)) AS length FROM cell GROUP BY cz_label
), dot AS (
    SELECT a.cz_label, b.cz_label AS peer_label, sum(a.p * b.p) AS product
    FROM cell a JOIN cell b USING (soc) GROUP BY ALL
), pairs AS (
    SELECT a.cz_label, b.cz_label AS peer_label,
           round(coalesce(product, 0) / (a.length * b.length), 9) AS similarity
    FROM norm a JOIN norm b ON a.cz_label <> b.cz_label
    LEFT JOIN dot ON dot.cz_label = a.cz_label AND dot.peer_label = b.cz_label
)
SELECT cz_label, CAST(row_number() OVER w AS INTEGER) AS rank, peer_label, similarity FROM pairs
WINDOW w AS (PARTITION BY cz_label ORDER BY similarity DESC, peer_label) QUALIFY rank <= 10
