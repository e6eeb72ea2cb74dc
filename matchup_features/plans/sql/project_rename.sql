-- The visiting side's view of every completed football game.
SELECT game_id, commence_time, away_team AS team, home_team AS opponent,
       away_score AS points_scored, home_score AS points_allowed
FROM nfl_games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
