-- Football games missing a score, unplayed or half-recorded.
SELECT *, CASE WHEN home_score IS NULL AND away_score IS NULL THEN 'unscored' ELSE 'half_scored' END AS status
FROM nfl_games WHERE home_score IS NULL OR away_score IS NULL
