-- Football games with both scores.
SELECT * FROM nfl_games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
