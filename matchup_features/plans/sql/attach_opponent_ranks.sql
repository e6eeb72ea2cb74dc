-- Each football team-game with its opponent's ranks.
WITH __NFL_CTES__
SELECT game_id, team, opponent, offensive_rank, defensive_rank FROM nfl_adjusted
