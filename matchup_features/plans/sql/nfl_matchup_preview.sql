-- Unplayed football games with the home team's home form and the away team's away form.
WITH __NFL_CTES__,
upcoming AS (
    SELECT n.game_id, timezone('UTC', CAST(n.commence_time AS TIMESTAMPTZ)) AS commence_time,
           coalesce(h.team, n.home_team) AS home_team, coalesce(a.team, n.away_team) AS away_team
    FROM nfl_games n
    LEFT JOIN __NFL_CODES__ h ON h.raw = trim(n.home_team, __WS__)
    LEFT JOIN __NFL_CODES__ a ON a.raw = trim(n.away_team, __WS__)
    WHERE n.home_score IS NULL AND n.away_score IS NULL
      AND n.commence_time IS NOT NULL AND n.commence_time <> ''
)
SELECT u.game_id, u.commence_time, u.home_team, u.away_team,
       round(h.rolling_avg_adj_pts_scored_home, 6) AS home_scored_form,
       round(h.rolling_avg_adj_pts_allowed_home, 6) AS home_allowed_form,
       round(a.rolling_avg_adj_pts_scored_away, 6) AS away_scored_form,
       round(a.rolling_avg_adj_pts_allowed_away, 6) AS away_allowed_form
FROM upcoming u
LEFT JOIN nfl_snapshot h ON h.team = u.home_team
LEFT JOIN nfl_snapshot a ON a.team = u.away_team
