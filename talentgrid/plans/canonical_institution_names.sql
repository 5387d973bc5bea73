-- One name per institution id: the commonest name in its latest year (ties: first name).
WITH c AS (
    SELECT unitid, year, instnm, count(*) AS n FROM completions GROUP BY unitid, year, instnm
), latest AS (
    SELECT unitid, max(year) AS year FROM completions GROUP BY unitid
)
SELECT unitid, instnm FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.unitid ORDER BY c.n DESC, c.instnm) AS rn
    FROM c JOIN latest ON latest.unitid = c.unitid AND latest.year = c.year
) WHERE rn = 1
