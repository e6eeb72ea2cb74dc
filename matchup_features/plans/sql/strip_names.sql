-- Distinct raw team names of all six name columns with their stripped form.
WITH cells AS (
    SELECT home_team AS raw FROM games UNION ALL SELECT away_team FROM games
    UNION ALL SELECT home_team FROM nfl_games UNION ALL SELECT away_team FROM nfl_games
    UNION ALL SELECT team FROM batter_stats UNION ALL SELECT team FROM pitcher_stats
)
SELECT DISTINCT raw, trim(raw, __WS__) AS stripped FROM cells WHERE raw IS NOT NULL
