-- Spellings outside the alias table with the club that appears in most of their games.
WITH cells AS (
    SELECT game_id, home_team AS raw FROM games UNION ALL SELECT game_id, away_team FROM games
    UNION ALL SELECT game_id, team FROM batter_stats WHERE game_id IN (SELECT game_id FROM games)
), appearances AS (
    SELECT DISTINCT c.game_id, trim(c.raw, __WS__) AS name, m.team AS club
    FROM cells c LEFT JOIN __MLB_ALIASES__ m ON m.raw = trim(c.raw, __WS__) WHERE c.raw IS NOT NULL
), names AS (
    SELECT name, count(*) AS games FROM appearances WHERE club IS NULL GROUP BY name
), shared AS (
    SELECT n.name, c.club, count(DISTINCT n.game_id) AS n
    FROM appearances n JOIN appearances c ON c.game_id = n.game_id AND c.club IS NOT NULL
    WHERE n.club IS NULL GROUP BY n.name, c.club
)
SELECT names.name, names.games, s.club AS suggested_team, coalesce(s.n, 0) AS shared_games
FROM names LEFT JOIN shared s ON s.name = names.name
QUALIFY row_number() OVER (PARTITION BY names.name ORDER BY s.n DESC, s.club) = 1
