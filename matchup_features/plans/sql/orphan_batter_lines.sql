-- Batting lines whose game id is NULL or names no game.
SELECT b.* FROM batter_stats b
WHERE b.game_id IS NULL OR NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = b.game_id)
