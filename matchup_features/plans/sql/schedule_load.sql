-- Rest, games in the last 168 hours and run of games on one side, over each team's whole schedule.
WITH __BOTH_LEAGUES__,
sides AS (
    SELECT league, game_id, 'home' AS side, home_team AS team, start, 0 AS turn FROM all_games
    UNION ALL SELECT league, game_id, 'away', away_team, start, 1 FROM all_games
), ordered AS (
    SELECT *, row_number() OVER w AS pos, lag(side) OVER w IS DISTINCT FROM side AS changed,
           max(start) OVER (PARTITION BY league, team ORDER BY start
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS before,
           count(*) OVER (PARTITION BY league, team ORDER BY start
                          RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS recent
    FROM sides WHERE team IS NOT NULL AND start IS NOT NULL
    WINDOW w AS (PARTITION BY league, team ORDER BY start, game_id, turn)
)
SELECT league, game_id, side, team, round(epoch_us(start - before) / 3600000000, 6) AS rest_hours,
       recent AS games_last_7_days,
       pos - max(pos) FILTER (WHERE changed) OVER (PARTITION BY league, team ORDER BY pos) + 1 AS side_run
FROM ordered
