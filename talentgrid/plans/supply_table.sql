-- Per institution name and year: totals, earliest-row values, recoded flags, share.
WITH s AS (
    SELECT cn.instnm, c.year, c.cmplt_tot AS total_completions, c.cmplt_tot * c.target_relevant AS target_completions,
           c.eftotlt1 AS total_students_enrolled, c.rural, c.tribal, l.cz_label, c.ord
    FROM (SELECT *, row_number() OVER () AS ord FROM completions) c
    LEFT JOIN {{canonical_institution_names}} cn ON cn.unitid = c.unitid
    LEFT JOIN {{label_zones}} l ON l.county = c.countycd
), g AS (
    SELECT instnm, year,
           CAST(coalesce(sum(total_completions), 0) AS BIGINT) AS tot_completions,
           CAST(coalesce(sum(target_completions), 0) AS BIGINT) AS tot_target_completions,
           min(ord) AS first_ord
    FROM s GROUP BY instnm, year
)
SELECT g.instnm, g.year, g.tot_completions, g.tot_target_completions,
       s.total_students_enrolled AS first_students_enrolled,
       CASE WHEN s.rural = 1 THEN 'Rural' WHEN s.rural IS NOT NULL THEN 'Non-rural' END AS rural,
       CASE WHEN s.tribal = 1 THEN 'Tribal' WHEN s.tribal IS NOT NULL THEN 'Non-tribal' END AS tribal,
       s.cz_label,
       CASE WHEN g.tot_completions > 0 THEN g.tot_target_completions / g.tot_completions END AS pct_target_completions
FROM g JOIN s ON s.ord = g.first_ord
