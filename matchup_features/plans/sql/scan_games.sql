-- The baseball games table as stored.
SELECT game_id, timezone('UTC', commence_time) AS commence_time, home_team, away_team FROM games
