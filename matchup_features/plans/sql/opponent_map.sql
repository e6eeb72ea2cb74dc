-- Two rows per baseball game: each side with its opponent, as club codes.
WITH g AS (
    SELECT x.game_id, h.team AS home_team, a.team AS away_team
    FROM games x
    LEFT JOIN __MLB_ALIASES__ h ON h.raw = trim(x.home_team, __WS__)
    LEFT JOIN __MLB_ALIASES__ a ON a.raw = trim(x.away_team, __WS__)
)
SELECT game_id, home_team AS team, away_team AS opponent FROM g
UNION ALL
SELECT game_id, away_team AS team, home_team AS opponent FROM g
