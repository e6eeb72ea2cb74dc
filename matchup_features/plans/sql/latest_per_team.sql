-- Each football team's latest non-null value of every column, at home and away.
WITH __NFL_CTES__
SELECT team, is_home_game,
       arg_max(game_id, pos) FILTER (WHERE game_id IS NOT NULL) AS game_id,
       arg_max(commence_time, pos) FILTER (WHERE commence_time IS NOT NULL) AS commence_time,
       arg_max(opponent, pos) FILTER (WHERE opponent IS NOT NULL) AS opponent,
       arg_max(points_scored, pos) FILTER (WHERE points_scored IS NOT NULL) AS points_scored,
       arg_max(points_allowed, pos) FILTER (WHERE points_allowed IS NOT NULL) AS points_allowed,
       arg_max(offensive_rank, pos) FILTER (WHERE offensive_rank IS NOT NULL) AS offensive_rank,
       arg_max(defensive_rank, pos) FILTER (WHERE defensive_rank IS NOT NULL) AS defensive_rank,
       round(arg_max(adj_points_scored, pos) FILTER (WHERE adj_points_scored IS NOT NULL), 6) AS adj_points_scored,
       round(arg_max(adj_points_allowed, pos) FILTER (WHERE adj_points_allowed IS NOT NULL), 6) AS adj_points_allowed,
       round(arg_max(rolling_avg_adj_pts_scored, pos) FILTER (WHERE rolling_avg_adj_pts_scored IS NOT NULL), 6) AS rolling_avg_adj_pts_scored,
       round(arg_max(rolling_avg_adj_pts_allowed, pos) FILTER (WHERE rolling_avg_adj_pts_allowed IS NOT NULL), 6) AS rolling_avg_adj_pts_allowed
FROM nfl_form GROUP BY team, is_home_game
