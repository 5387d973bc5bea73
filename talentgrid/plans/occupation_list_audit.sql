-- Occupation codes listed on two or more rows.
SELECT soc, count(*) AS n_rows,
       count(DISTINCT coalesce(soc2018title, chr(0)) || chr(1) || coalesce(entryedlevel, chr(0))) AS n_variants
FROM occupations GROUP BY soc HAVING count(*) >= 2
