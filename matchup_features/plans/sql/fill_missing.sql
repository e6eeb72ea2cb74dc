-- Batting lines with club codes ('0' when unresolved) and missing numbers as 0.
SELECT coalesce(b.game_id, 0) AS game_id, coalesce(m.team, '0') AS team,
       coalesce(b.at_bats, 0) AS at_bats, coalesce(b.hits, 0) AS hits,
       coalesce(b.home_runs, 0) AS home_runs, coalesce(b.walks, 0) AS walks,
       coalesce(b.strikeouts, 0) AS strikeouts
FROM batter_stats b LEFT JOIN __MLB_ALIASES__ m ON m.raw = trim(b.team, __WS__)
