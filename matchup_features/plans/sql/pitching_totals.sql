-- Earned runs and innings per club over all pitching lines.
SELECT coalesce(m.team, '0') AS team,
       CAST(sum(coalesce(p.earned_runs, 0)) AS BIGINT) AS total_er,
       round(sum(coalesce(p.innings_pitched, 0.0)), 6) AS total_ip
FROM pitcher_stats p LEFT JOIN __MLB_ALIASES__ m ON m.raw = trim(p.team, __WS__)
GROUP BY 1
