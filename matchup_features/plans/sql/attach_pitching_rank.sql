-- Each cleaned batting line with its opponent's pitching rank.
WITH __MLB_CTES__
SELECT game_id, team, opponent, pitching_rank FROM mlb_adjusted
