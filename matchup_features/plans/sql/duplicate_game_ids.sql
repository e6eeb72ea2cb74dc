-- Game ids occurring in more than one row of their league's games table.
SELECT 'mlb' AS league, game_id, count(*) AS copies FROM games
WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(*) > 1
UNION ALL
SELECT 'nfl', game_id, count(*) FROM nfl_games
WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(*) > 1
