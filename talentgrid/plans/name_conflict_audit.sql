-- Institution ids with two or more distinct names as delivered.
SELECT unitid, count(DISTINCT instnm) AS n_names FROM completions
GROUP BY unitid HAVING count(DISTINCT instnm) > 1
