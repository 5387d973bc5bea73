-- Yearly completions, summed enrolment and target completions per institution name.
SELECT instnm, year, CAST(coalesce(sum(total_completions), 0) AS BIGINT) AS total_completions,
       CAST(coalesce(sum(total_students_enrolled), 0) AS BIGINT) AS total_students_enrolled,
       CAST(coalesce(sum(target_completions), 0) AS BIGINT) AS total_target_completions
FROM {{build_supply}} GROUP BY instnm, year
