-- Clubs ranked by earned run average, lowest first, ties by club code.
WITH totals AS (
    SELECT coalesce(m.team, '0') AS team,
           CAST(sum(coalesce(p.earned_runs, 0)) AS BIGINT) AS total_er,
           sum(coalesce(p.innings_pitched, 0.0)) AS total_ip
    FROM pitcher_stats p LEFT JOIN __MLB_ALIASES__ m ON m.raw = trim(p.team, __WS__)
    GROUP BY 1
), era AS (
    SELECT team, total_er, total_ip,
           CAST(total_er * 9 AS DOUBLE) / (total_ip + CAST(0.000001 AS DOUBLE)) AS season_era
    FROM totals
)
SELECT team, total_er, round(total_ip, 6) AS total_ip, round(season_era, 6) AS season_era,
       CAST(row_number() OVER (ORDER BY season_era, team) AS DOUBLE) AS pitching_rank
FROM era
