-- Each baseball team-game labelled home or away.
WITH __MLB_CTES__
SELECT game_id, team, home_team, location FROM mlb_totals
