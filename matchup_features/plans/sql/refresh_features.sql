-- Rows written per league: one snapshot row per team seen at either venue.
WITH __MLB_CTES__, __NFL_CTES__
SELECT 'mlb' AS league, count(DISTINCT team) AS feature_rows FROM mlb_totals
UNION ALL
SELECT 'nfl', count(DISTINCT team) FROM nfl_form
