-- The 25-column football snapshot.
WITH __NFL_CTES__
SELECT team, game_id_x, commence_time_x, opponent_x, points_scored_x, points_allowed_x,
       offensive_rank_x, defensive_rank_x, round(adj_points_scored_x, 6) AS adj_points_scored_x,
       round(adj_points_allowed_x, 6) AS adj_points_allowed_x, is_home_game_x,
       round(rolling_avg_adj_pts_scored_home, 6) AS rolling_avg_adj_pts_scored_home,
       round(rolling_avg_adj_pts_allowed_home, 6) AS rolling_avg_adj_pts_allowed_home,
       game_id_y, commence_time_y, opponent_y, points_scored_y, points_allowed_y,
       offensive_rank_y, defensive_rank_y, round(adj_points_scored_y, 6) AS adj_points_scored_y,
       round(adj_points_allowed_y, 6) AS adj_points_allowed_y, is_home_game_y,
       round(rolling_avg_adj_pts_scored_away, 6) AS rolling_avg_adj_pts_scored_away,
       round(rolling_avg_adj_pts_allowed_away, 6) AS rolling_avg_adj_pts_allowed_away
FROM nfl_snapshot
