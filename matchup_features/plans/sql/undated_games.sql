-- Games with no usable start time; football games say whether both scores are recorded.
SELECT 'mlb' AS league, game_id, CAST(NULL AS BOOLEAN) AS completed FROM games WHERE commence_time IS NULL
UNION ALL
SELECT 'nfl', game_id, home_score IS NOT NULL AND away_score IS NOT NULL
FROM nfl_games WHERE commence_time IS NULL OR commence_time = ''
