-- Zone leaderboard rows whose label contains 'tn', ignoring case.
SELECT * FROM {{zone_leaderboard}} WHERE contains(lower(cz_label), 'tn')
