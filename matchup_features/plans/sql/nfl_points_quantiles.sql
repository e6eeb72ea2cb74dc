-- Exact medians and 90th percentiles (the ceil(q*n)-th smallest value) per football team.
WITH __NFL_CTES__,
s AS (SELECT team, points_scored, points_allowed, count(*) OVER (PARTITION BY team) AS n,
             row_number() OVER (PARTITION BY team ORDER BY points_scored) AS rs,
             row_number() OVER (PARTITION BY team ORDER BY points_allowed) AS ra
      FROM nfl_sides WHERE team IS NOT NULL)
SELECT team, any_value(n) AS games,
       max(points_scored) FILTER (WHERE rs = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_points_scored,
       max(points_scored) FILTER (WHERE rs = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_points_scored,
       max(points_allowed) FILTER (WHERE ra = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_points_allowed,
       max(points_allowed) FILTER (WHERE ra = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_points_allowed
FROM s GROUP BY team
