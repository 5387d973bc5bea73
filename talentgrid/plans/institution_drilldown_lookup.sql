-- Supply rows of the smallest institution id's canonical name, in 2015.
SELECT * FROM {{build_supply}}
WHERE year = 2015 AND instnm = (
    SELECT instnm FROM {{canonical_institution_names}} WHERE unitid = (SELECT min(unitid) FROM completions))
