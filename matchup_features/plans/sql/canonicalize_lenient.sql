-- Distinct raw football names, the team each resolves to (itself when unmapped), and the cells holding it.
WITH cells AS (
    SELECT home_team AS raw FROM nfl_games UNION ALL SELECT away_team FROM nfl_games
), counts AS (
    SELECT raw, count(*) AS n FROM cells WHERE raw IS NOT NULL GROUP BY raw
)
SELECT c.raw, coalesce(m.team, c.raw) AS team, c.n AS rows
FROM counts c LEFT JOIN __NFL_CODES__ m ON m.raw = trim(c.raw, __WS__)
