-- Offensive and defensive rank per football team.
WITH __NFL_CTES__
SELECT team, offensive_rank, defensive_rank FROM nfl_ranks
