-- Raw spellings per table that resolve to no team, with their number of cells.
WITH cells AS (
    SELECT 'games' AS source, home_team AS raw FROM games
    UNION ALL SELECT 'games', away_team FROM games
    UNION ALL SELECT 'batter_stats', team FROM batter_stats
    UNION ALL SELECT 'pitcher_stats', team FROM pitcher_stats
    UNION ALL SELECT 'nfl_games', home_team FROM nfl_games
    UNION ALL SELECT 'nfl_games', away_team FROM nfl_games
), nfl_known AS (
    SELECT raw AS name FROM __NFL_CODES__ UNION SELECT team FROM __NFL_CODES__
)
SELECT c.source, c.raw, count(*) AS occurrences
FROM cells c
WHERE c.raw IS NOT NULL AND CASE
    WHEN c.source = 'nfl_games' THEN trim(c.raw, __WS__) NOT IN (SELECT name FROM nfl_known)
    ELSE trim(c.raw, __WS__) NOT IN (SELECT raw FROM __MLB_ALIASES__) END
GROUP BY c.source, c.raw
