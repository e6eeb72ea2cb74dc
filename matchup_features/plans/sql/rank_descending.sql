-- Football teams by mean points scored, most first.
WITH __NFL_CTES__
SELECT m.team, round(m.mean_points_scored, 6) AS mean_points_scored, r.offensive_rank
FROM nfl_means m JOIN nfl_ranks r ON r.team = m.team
