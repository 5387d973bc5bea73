-- Per institution and year: first non-null label and coordinates in stored order, totals, share.
WITH c AS (
    SELECT x.*, cn.instnm AS canon, l.cz_label
    FROM (SELECT *, row_number() OVER () AS ord FROM completions) x
    LEFT JOIN {{canonical_institution_names}} cn ON cn.unitid = x.unitid
    LEFT JOIN {{label_zones}} l ON l.county = x.countycd
), g AS (
    SELECT year, unitid, canon AS instnm,
           arg_min(cz_label, ord) FILTER (WHERE cz_label IS NOT NULL) AS cz_label,
           arg_min(latitude, ord) FILTER (WHERE latitude IS NOT NULL) AS latitude,
           arg_min(longitud, ord) FILTER (WHERE longitud IS NOT NULL) AS longitud,
           CAST(coalesce(sum(cmplt_tot), 0) AS BIGINT) AS inst_cmplt_tot,
           CAST(coalesce(sum(cmplt_tot * target_relevant), 0) AS BIGINT) AS inst_target_cmplt_tot
    FROM c GROUP BY year, unitid, canon
)
SELECT *, CASE WHEN inst_cmplt_tot > 0 THEN inst_target_cmplt_tot / inst_cmplt_tot END AS inst_pct_target_tot
FROM g
