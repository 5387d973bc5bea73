-- Target completions by programme title and award level, with labels, shares and title ranks.
WITH g AS (
    SELECT instnm, year, ciptitle, award_level,
           CAST(coalesce(sum(target_completions), 0) AS BIGINT) AS total_target_completions
    FROM {{build_supply}} GROUP BY instnm, year, ciptitle, award_level
    HAVING coalesce(sum(target_completions), 0) > 0
), lab AS (
    SELECT DISTINCT code, label FROM value_labels WHERE variable = 'awlevel'
), x AS (
    SELECT g.*,
           CASE WHEN g.award_level IS NULL THEN 'Missing' ELSE coalesce(lab.label, CAST(g.award_level AS VARCHAR)) END AS award_label,
           g.total_target_completions / sum(g.total_target_completions) OVER (PARTITION BY g.instnm, g.year, g.ciptitle) AS share,
           avg(g.total_target_completions) OVER (PARTITION BY g.instnm, g.year, g.ciptitle) AS m
    FROM g LEFT JOIN lab ON lab.code = g.award_level
)
SELECT instnm, year, ciptitle, award_level, award_label, total_target_completions, share,
       CAST(dense_rank() OVER (PARTITION BY instnm, year ORDER BY m, ciptitle NULLS LAST) AS INTEGER) AS title_rank
FROM x
