-- Mean adjusted points over the four previous football games at the same venue.
WITH __NFL_CTES__
SELECT game_id, team, is_home_game, commence_time, round(adj_points_scored, 6) AS adj_points_scored,
       round(adj_points_allowed, 6) AS adj_points_allowed,
       round(rolling_avg_adj_pts_scored, 6) AS rolling_avg_adj_pts_scored,
       round(rolling_avg_adj_pts_allowed, 6) AS rolling_avg_adj_pts_allowed
FROM nfl_form
