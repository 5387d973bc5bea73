-- Per institution, year, county and location: totals, share (0 without total) and zone label.
WITH g AS (
    SELECT c.year, c.unitid, cn.instnm, c.countycd AS county, c.latitude, c.longitud,
           CAST(coalesce(sum(c.cmplt_tot), 0) AS BIGINT) AS inst_cmplt_tot,
           CAST(coalesce(sum(c.cmplt_tot * c.target_relevant), 0) AS BIGINT) AS inst_target_cmplt_tot
    FROM completions c
    LEFT JOIN {{canonical_institution_names}} cn ON cn.unitid = c.unitid
    WHERE c.countycd <> -2
    GROUP BY c.year, c.unitid, cn.instnm, c.countycd, c.latitude, c.longitud
)
SELECT g.*, CASE WHEN inst_cmplt_tot > 0 THEN inst_target_cmplt_tot / inst_cmplt_tot ELSE 0.0 END AS inst_pct_target_tot,
       l.cz_label
FROM g LEFT JOIN {{label_zones}} l ON l.county = g.county
