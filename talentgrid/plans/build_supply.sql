-- Every completions row with canonical name, target completions, trimmed title and zone label.
SELECT cn.instnm, c.unitid, c.target_ind, c.year, c.state, c.tribal, c.rural, c.cip,
       regexp_replace(c.ciptitle, '^[\x{09}-\x{0D}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{85}\p{Z}]+$', '', 'g') AS ciptitle,
       c.awlevel AS award_level, c.cmplt_tot AS total_completions,
       CAST(c.cmplt_tot * c.target_relevant AS INTEGER) AS target_completions,
       c.eftotlt1 AS total_students_enrolled, c.eftotlt21 AS total_ft_students_enrolled,
       c.webaddr, c.latitude, c.longitud, l.cz_label
FROM completions c
LEFT JOIN {{canonical_institution_names}} cn ON cn.unitid = c.unitid
LEFT JOIN {{label_zones}} l ON l.county = c.countycd
