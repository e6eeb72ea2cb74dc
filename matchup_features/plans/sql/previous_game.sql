-- Adjusted points of the previous football game at the same venue.
WITH __NFL_CTES__
SELECT game_id, team, is_home_game, round(prev_adj_points_scored, 6) AS prev_adj_points_scored,
       round(prev_adj_points_allowed, 6) AS prev_adj_points_allowed
FROM nfl_form
