-- Batting lines of a resolved club that is neither side of the existing game they name.
WITH __MLB_CTES__
SELECT b.game_id, b.team AS raw_team, m.team, g.home_team, g.away_team
FROM batter_stats b
JOIN __MLB_ALIASES__ m ON m.raw = trim(b.team, __WS__)
JOIN mlb_games g ON g.game_id = b.game_id
WHERE NOT coalesce(m.team = g.home_team, FALSE) AND NOT coalesce(m.team = g.away_team, FALSE)
