-- Football teams by mean points allowed, fewest first.
WITH __NFL_CTES__
SELECT m.team, round(m.mean_points_allowed, 6) AS mean_points_allowed, r.defensive_rank
FROM nfl_means m JOIN nfl_ranks r ON r.team = m.team
