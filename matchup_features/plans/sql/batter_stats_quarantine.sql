-- Every batting line with the first quarantine rule it breaks, NULL when clean.
WITH __MLB_CTES__
SELECT b.game_id, b.team, b.at_bats, b.hits, b.home_runs, b.walks, b.strikeouts,
       CASE WHEN g.game_id IS NULL THEN 'no_game'
            WHEN m.team IS NULL THEN 'unknown_team'
            WHEN NOT coalesce(m.team = g.home_team, FALSE) AND NOT coalesce(m.team = g.away_team, FALSE)
                THEN 'not_in_game'
            WHEN b.at_bats IS NULL OR b.hits IS NULL OR b.home_runs IS NULL OR b.walks IS NULL
                 OR b.strikeouts IS NULL THEN 'missing_stat'
       END AS reason
FROM batter_stats b
LEFT JOIN mlb_games g ON g.game_id = b.game_id
LEFT JOIN __MLB_ALIASES__ m ON m.raw = trim(b.team, __WS__)
