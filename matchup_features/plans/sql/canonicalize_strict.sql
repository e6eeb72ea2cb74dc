-- Distinct raw baseball names, the club code each resolves to, and the cells holding it.
WITH cells AS (
    SELECT home_team AS raw FROM games UNION ALL SELECT away_team FROM games
    UNION ALL SELECT team FROM batter_stats UNION ALL SELECT team FROM pitcher_stats
), counts AS (
    SELECT raw, count(*) AS n FROM cells WHERE raw IS NOT NULL GROUP BY raw
)
SELECT c.raw, m.team, c.n AS rows
FROM counts c LEFT JOIN __MLB_ALIASES__ m ON m.raw = trim(c.raw, __WS__)
