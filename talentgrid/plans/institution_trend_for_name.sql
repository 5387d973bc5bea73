-- Yearly trend of the smallest institution id's canonical name.
SELECT * FROM {{institution_trend}}
WHERE instnm = (
    SELECT instnm FROM {{canonical_institution_names}} WHERE unitid = (SELECT min(unitid) FROM completions))
