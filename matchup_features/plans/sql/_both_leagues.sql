-- Every game of both leagues with resolved names, start in UTC and final scores.
all_games AS (
    SELECT 'mlb' AS league, x.game_id, timezone('UTC', x.commence_time) AS start, h.team AS home_team,
           a.team AS away_team, r.home_score, r.away_score
    FROM games x LEFT JOIN game_results r ON r.game_id = x.game_id
    LEFT JOIN __MLB_ALIASES__ h ON h.raw = trim(x.home_team, __WS__)
    LEFT JOIN __MLB_ALIASES__ a ON a.raw = trim(x.away_team, __WS__)
    UNION ALL
    SELECT 'nfl', n.game_id,
           CASE WHEN n.commence_time <> '' THEN timezone('UTC', CAST(n.commence_time AS TIMESTAMPTZ)) END,
           coalesce(h.team, n.home_team), coalesce(a.team, n.away_team), n.home_score, n.away_score
    FROM nfl_games n
    LEFT JOIN __NFL_CODES__ h ON h.raw = trim(n.home_team, __WS__)
    LEFT JOIN __NFL_CODES__ a ON a.raw = trim(n.away_team, __WS__)
)
