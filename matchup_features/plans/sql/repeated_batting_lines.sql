-- Batting lines occurring more than once, identical in every column.
SELECT game_id, team, at_bats, hits, home_runs, walks, strikeouts, count(*) AS copies
FROM batter_stats GROUP BY ALL HAVING count(*) > 1
