-- Pitching lines occurring more than once, identical in every column.
SELECT team, earned_runs, innings_pitched, count(*) AS copies
FROM pitcher_stats GROUP BY ALL HAVING count(*) > 1
