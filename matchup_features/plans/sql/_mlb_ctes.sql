-- Shared baseball steps at batting-line grain: resolved games and lines, pitching ranks, adjusted
-- lines, team-game totals, venue form and the snapshot.
mlb_games AS (
    SELECT x.game_id, timezone('UTC', x.commence_time) AS commence_time, h.team AS home_team,
           a.team AS away_team
    FROM games x
    LEFT JOIN __MLB_ALIASES__ h ON h.raw = trim(x.home_team, __WS__)
    LEFT JOIN __MLB_ALIASES__ a ON a.raw = trim(x.away_team, __WS__)
),
mlb_lines AS (
    SELECT coalesce(b.game_id, 0) AS game_id, coalesce(m.team, '0') AS team,
           coalesce(b.at_bats, 0) AS at_bats, coalesce(b.hits, 0) AS hits,
           coalesce(b.home_runs, 0) AS home_runs, coalesce(b.walks, 0) AS walks,
           coalesce(b.strikeouts, 0) AS strikeouts
    FROM batter_stats b LEFT JOIN __MLB_ALIASES__ m ON m.raw = trim(b.team, __WS__)
),
mlb_pitching AS (
    SELECT coalesce(m.team, '0') AS team, sum(coalesce(p.earned_runs, 0)) AS total_er,
           sum(coalesce(p.innings_pitched, 0.0)) AS total_ip
    FROM pitcher_stats p LEFT JOIN __MLB_ALIASES__ m ON m.raw = trim(p.team, __WS__)
    GROUP BY 1
),
mlb_ranks AS (
    SELECT team, CAST(row_number() OVER (
               ORDER BY CAST(total_er * 9 AS DOUBLE) / (total_ip + CAST(0.000001 AS DOUBLE)), team) AS DOUBLE)
           AS pitching_rank
    FROM mlb_pitching
),
mlb_opponents AS (
    SELECT game_id, home_team AS team, away_team AS opponent FROM mlb_games
    UNION ALL
    SELECT game_id, away_team, home_team FROM mlb_games
),
mlb_adjusted AS (
    SELECT l.game_id, l.team, o.opponent, r.pitching_rank,
           l.hits * (1 + (CAST(15.5 AS DOUBLE) - r.pitching_rank) / CAST(15.5 AS DOUBLE)) AS adj_hits,
           l.home_runs * (1 + (CAST(15.5 AS DOUBLE) - r.pitching_rank) / CAST(15.5 AS DOUBLE)) AS adj_home_runs,
           l.walks * (1 + (CAST(15.5 AS DOUBLE) - r.pitching_rank) / CAST(15.5 AS DOUBLE)) AS adj_walks,
           l.strikeouts * (1 + (CAST(15.5 AS DOUBLE) - r.pitching_rank) / CAST(15.5 AS DOUBLE)) AS adj_strikeouts
    FROM mlb_lines l
    LEFT JOIN mlb_opponents o ON o.game_id = l.game_id AND o.team = l.team
    LEFT JOIN mlb_ranks r ON r.team = o.opponent
),
mlb_totals AS (
    SELECT a.game_id, a.team, g.home_team, g.away_team, g.commence_time,
           coalesce(sum(a.adj_hits), 0) AS total_adj_hits,
           coalesce(sum(a.adj_home_runs), 0) AS total_adj_homers,
           coalesce(sum(a.adj_walks), 0) AS total_adj_walks,
           coalesce(sum(a.adj_strikeouts), 0) AS total_adj_strikeouts,
           CASE WHEN a.team = g.home_team THEN 'Home' ELSE 'Away' END AS location
    FROM mlb_adjusted a JOIN mlb_games g ON g.game_id = a.game_id
    WHERE g.home_team IS NOT NULL AND g.away_team IS NOT NULL
    GROUP BY a.game_id, a.team, g.home_team, g.away_team, g.commence_time
),
mlb_form AS (
    SELECT *,
           avg(total_adj_hits) OVER w AS rolling_avg_adj_hits,
           avg(total_adj_homers) OVER w AS rolling_avg_adj_homers,
           avg(total_adj_walks) OVER w AS rolling_avg_adj_walks,
           avg(total_adj_strikeouts) OVER w AS rolling_avg_adj_strikeouts,
           row_number() OVER o AS pos
    FROM mlb_totals
    WINDOW o AS (PARTITION BY team, location ORDER BY commence_time ASC NULLS LAST, game_id),
           w AS (PARTITION BY team, location ORDER BY commence_time ASC NULLS LAST, game_id
                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
mlb_snapshot AS (
    SELECT team,
           arg_max(game_id, pos) FILTER (WHERE location = 'Home' AND game_id IS NOT NULL) AS game_id_x,
           arg_max(home_team, pos) FILTER (WHERE location = 'Home' AND home_team IS NOT NULL) AS home_team_x,
           arg_max(away_team, pos) FILTER (WHERE location = 'Home' AND away_team IS NOT NULL) AS away_team_x,
           arg_max(total_adj_hits, pos) FILTER (WHERE location = 'Home' AND total_adj_hits IS NOT NULL) AS total_adj_hits_x,
           arg_max(total_adj_homers, pos) FILTER (WHERE location = 'Home' AND total_adj_homers IS NOT NULL) AS total_adj_homers_x,
           arg_max(total_adj_walks, pos) FILTER (WHERE location = 'Home' AND total_adj_walks IS NOT NULL) AS total_adj_walks_x,
           arg_max(total_adj_strikeouts, pos) FILTER (WHERE location = 'Home' AND total_adj_strikeouts IS NOT NULL) AS total_adj_strikeouts_x,
           arg_max(commence_time, pos) FILTER (WHERE location = 'Home' AND commence_time IS NOT NULL) AS commence_time_x,
           arg_max(location, pos) FILTER (WHERE location = 'Home' AND location IS NOT NULL) AS location_x,
           arg_max(rolling_avg_adj_hits, pos) FILTER (WHERE location = 'Home' AND rolling_avg_adj_hits IS NOT NULL) AS rolling_avg_adj_hits_home_perf,
           arg_max(rolling_avg_adj_homers, pos) FILTER (WHERE location = 'Home' AND rolling_avg_adj_homers IS NOT NULL) AS rolling_avg_adj_homers_home_perf,
           arg_max(rolling_avg_adj_walks, pos) FILTER (WHERE location = 'Home' AND rolling_avg_adj_walks IS NOT NULL) AS rolling_avg_adj_walks_home_perf,
           arg_max(rolling_avg_adj_strikeouts, pos) FILTER (WHERE location = 'Home' AND rolling_avg_adj_strikeouts IS NOT NULL) AS rolling_avg_adj_strikeouts_home_perf,
           arg_max(game_id, pos) FILTER (WHERE location = 'Away' AND game_id IS NOT NULL) AS game_id_y,
           arg_max(home_team, pos) FILTER (WHERE location = 'Away' AND home_team IS NOT NULL) AS home_team_y,
           arg_max(away_team, pos) FILTER (WHERE location = 'Away' AND away_team IS NOT NULL) AS away_team_y,
           arg_max(total_adj_hits, pos) FILTER (WHERE location = 'Away' AND total_adj_hits IS NOT NULL) AS total_adj_hits_y,
           arg_max(total_adj_homers, pos) FILTER (WHERE location = 'Away' AND total_adj_homers IS NOT NULL) AS total_adj_homers_y,
           arg_max(total_adj_walks, pos) FILTER (WHERE location = 'Away' AND total_adj_walks IS NOT NULL) AS total_adj_walks_y,
           arg_max(total_adj_strikeouts, pos) FILTER (WHERE location = 'Away' AND total_adj_strikeouts IS NOT NULL) AS total_adj_strikeouts_y,
           arg_max(commence_time, pos) FILTER (WHERE location = 'Away' AND commence_time IS NOT NULL) AS commence_time_y,
           arg_max(location, pos) FILTER (WHERE location = 'Away' AND location IS NOT NULL) AS location_y,
           arg_max(rolling_avg_adj_hits, pos) FILTER (WHERE location = 'Away' AND rolling_avg_adj_hits IS NOT NULL) AS rolling_avg_adj_hits_away_perf,
           arg_max(rolling_avg_adj_homers, pos) FILTER (WHERE location = 'Away' AND rolling_avg_adj_homers IS NOT NULL) AS rolling_avg_adj_homers_away_perf,
           arg_max(rolling_avg_adj_walks, pos) FILTER (WHERE location = 'Away' AND rolling_avg_adj_walks IS NOT NULL) AS rolling_avg_adj_walks_away_perf,
           arg_max(rolling_avg_adj_strikeouts, pos) FILTER (WHERE location = 'Away' AND rolling_avg_adj_strikeouts IS NOT NULL) AS rolling_avg_adj_strikeouts_away_perf
    FROM mlb_form GROUP BY team
)
