-- Games and mean points scored and allowed per football team over completed games.
WITH __NFL_CTES__
SELECT team, games, round(mean_points_scored, 6) AS mean_points_scored,
       round(mean_points_allowed, 6) AS mean_points_allowed
FROM nfl_means
