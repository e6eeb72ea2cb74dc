-- Each baseball team-game with its game's sides and start time.
WITH __MLB_CTES__
SELECT game_id, team, home_team, away_team, commence_time FROM mlb_totals
