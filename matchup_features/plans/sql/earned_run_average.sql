-- Earned run average per baseball club.
WITH __MLB_CTES__
SELECT team, round(CAST(total_er * 9 AS DOUBLE) / (total_ip + CAST(0.000001 AS DOUBLE)), 6) AS season_era
FROM mlb_pitching
