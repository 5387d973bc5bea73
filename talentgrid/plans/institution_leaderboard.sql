-- Per institution name: yearly means, share, and zone/rural/tribal of its earliest year.
SELECT instnm, avg(tot_completions) AS mean_completions, avg(tot_target_completions) AS mean_target_completions,
       avg(first_students_enrolled) AS mean_students_enrolled,
       CASE WHEN avg(tot_completions) > 0 THEN avg(tot_target_completions) / avg(tot_completions) END AS pct_target,
       arg_min_null(cz_label, year) AS cz_label, arg_min_null(rural, year) AS rural,
       arg_min_null(tribal, year) AS tribal
FROM {{supply_table}} GROUP BY instnm
