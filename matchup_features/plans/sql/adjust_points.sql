-- Football points scaled by the opponent's defensive and offensive ranks.
WITH __NFL_CTES__
SELECT game_id, commence_time, team, opponent, points_scored, points_allowed, offensive_rank,
       defensive_rank, round(adj_points_scored, 6) AS adj_points_scored,
       round(adj_points_allowed, 6) AS adj_points_allowed
FROM nfl_adjusted
