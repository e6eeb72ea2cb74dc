-- Each cleaned batting line with the opponent its club faced.
WITH __MLB_CTES__
SELECT game_id, team, opponent FROM mlb_adjusted
