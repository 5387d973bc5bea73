-- Supply rows per award level.
SELECT award_level, count(*) AS n FROM {{build_supply}} GROUP BY award_level
