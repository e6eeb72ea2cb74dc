-- Baseball games no batting line names.
SELECT g.game_id, timezone('UTC', g.commence_time) AS commence_time, g.home_team, g.away_team
FROM games g
WHERE NOT EXISTS (SELECT 1 FROM batter_stats b WHERE b.game_id = g.game_id)
