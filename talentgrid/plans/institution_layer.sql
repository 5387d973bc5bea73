-- Institution points with coordinates, target share and symbol size.
SELECT year, unitid, county, instnm, cz_label, longitud AS lon, latitude AS lat, inst_cmplt_tot,
       inst_target_cmplt_tot AS inst_green_cmplt_tot, inst_pct_target_tot AS inst_perc_green_tot,
       CASE WHEN inst_pct_target_tot IS NOT NULL
            THEN 2 + 8 * least(greatest(inst_pct_target_tot, 0.0), 1.0) END AS symbol_size
FROM {{institution_location_summary}}
WHERE latitude IS NOT NULL AND longitud IS NOT NULL
