-- Games whose two sides resolve to the same team, in either league.
WITH __MLB_CTES__,
nfl_all AS (
    SELECT n.game_id, coalesce(h.team, n.home_team) AS home_team, coalesce(a.team, n.away_team) AS away_team
    FROM nfl_games n
    LEFT JOIN __NFL_CODES__ h ON h.raw = trim(n.home_team, __WS__)
    LEFT JOIN __NFL_CODES__ a ON a.raw = trim(n.away_team, __WS__)
)
SELECT 'mlb' AS league, game_id, home_team AS team FROM mlb_games WHERE home_team = away_team
UNION ALL
SELECT 'nfl', game_id, home_team FROM nfl_all WHERE home_team = away_team
