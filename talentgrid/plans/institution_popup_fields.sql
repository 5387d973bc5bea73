-- Display strings for institution pop-ups.
SELECT year, unitid, county, lon, lat, inst_cmplt_tot,
       format('{:,}', inst_cmplt_tot) AS completions_text,
       format('{:,}', inst_green_cmplt_tot) AS target_text,
       CASE WHEN inst_perc_green_tot IS NOT NULL
            THEN printf('%.1f', round(100 * inst_perc_green_tot, 1)) || '%' END AS share_text
FROM {{institution_layer}}
