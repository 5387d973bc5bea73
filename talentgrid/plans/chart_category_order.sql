-- Position of award levels, education levels and occupations in the drill-down charts.
WITH labels AS (SELECT code, label FROM value_labels WHERE variable = 'awlevel'),
awards AS (
    SELECT label, min(code) AS code FROM (
        FROM labels UNION ALL
        SELECT DISTINCT awlevel, CAST(awlevel AS VARCHAR) FROM completions
        WHERE awlevel IS NOT NULL AND awlevel NOT IN (SELECT code FROM labels)
    ) GROUP BY label
), education AS (
    SELECT entryedlevel, min(file_row_number) AS first_row FROM (
        SELECT entryedlevel, row_number() OVER () AS file_row_number FROM occupations
    ) WHERE entryedlevel IS NOT NULL GROUP BY entryedlevel
), places AS (
    SELECT 'award_level' AS chart, label AS category, CAST(-code AS DOUBLE) AS place FROM awards WHERE label <> 'Missing'
    UNION ALL SELECT 'education', entryedlevel, -first_row FROM education WHERE entryedlevel <> 'Missing'
    UNION ALL SELECT 'award_level', 'Missing', CAST('infinity' AS DOUBLE)
    UNION ALL SELECT 'education', 'Missing', CAST('infinity' AS DOUBLE)
    UNION ALL SELECT 'occupation', soc_title, median(occupation_total) FROM {{top_occupations}} GROUP BY soc_title
)
SELECT chart, category, CAST(row_number() OVER (PARTITION BY chart ORDER BY place, category) AS INTEGER) AS position
FROM places
