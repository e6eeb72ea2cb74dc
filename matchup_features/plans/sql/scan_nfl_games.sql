-- The football games table as stored, unplayed games included.
SELECT game_id, commence_time, home_team, away_team, home_score, away_score FROM nfl_games
