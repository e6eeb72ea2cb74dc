-- Hits, home runs and at-bats per club over all batting lines.
SELECT coalesce(m.team, '0') AS team,
       CAST(sum(coalesce(b.hits, 0)) AS BIGINT) AS total_hits,
       CAST(sum(coalesce(b.home_runs, 0)) AS BIGINT) AS total_homers,
       CAST(sum(coalesce(b.at_bats, 0)) AS BIGINT) AS total_at_bats
FROM batter_stats b LEFT JOIN __MLB_ALIASES__ m ON m.raw = trim(b.team, __WS__)
GROUP BY 1
