-- Institution rows whose county has no zone label.
SELECT instnm, year, unitid, county, latitude, longitud, inst_cmplt_tot
FROM {{institution_location_summary}} WHERE cz_label IS NULL
