-- Shared football steps: completed games resolved, mirrored sides, ranks, adjusted points, venue form.
nfl_g AS (
    SELECT n.game_id,
           CASE WHEN n.commence_time IS NULL OR n.commence_time = '' THEN NULL
                ELSE timezone('UTC', CAST(n.commence_time AS TIMESTAMPTZ)) END AS commence_time,
           coalesce(h.team, n.home_team) AS home_team,
           coalesce(a.team, n.away_team) AS away_team,
           n.home_score, n.away_score
    FROM nfl_games n
    LEFT JOIN __NFL_CODES__ h ON h.raw = trim(n.home_team, __WS__)
    LEFT JOIN __NFL_CODES__ a ON a.raw = trim(n.away_team, __WS__)
    WHERE n.home_score IS NOT NULL AND n.away_score IS NOT NULL
),
nfl_sides AS (
    SELECT game_id, commence_time, home_team AS team, away_team AS opponent,
           home_score AS points_scored, away_score AS points_allowed,
           home_team AS game_home_team, TRUE AS home_side
    FROM nfl_g
    UNION ALL
    SELECT game_id, commence_time, away_team, home_team, away_score, home_score, home_team, FALSE
    FROM nfl_g
),
nfl_means AS (
    SELECT team, count(*) AS games, avg(points_scored) AS mean_points_scored,
           avg(points_allowed) AS mean_points_allowed
    FROM nfl_sides WHERE team IS NOT NULL GROUP BY team
),
nfl_ranks AS (
    SELECT team,
           CAST(row_number() OVER (ORDER BY mean_points_scored DESC, team) AS DOUBLE) AS offensive_rank,
           CAST(row_number() OVER (ORDER BY mean_points_allowed, team) AS DOUBLE) AS defensive_rank
    FROM nfl_means
),
nfl_adjusted AS (
    SELECT s.game_id, s.commence_time, s.team, s.opponent, s.points_scored, s.points_allowed,
           r.offensive_rank, r.defensive_rank,
           s.points_scored * (1 + (CAST(16.5 AS DOUBLE) - r.defensive_rank) / CAST(16.5 AS DOUBLE)) AS adj_points_scored,
           s.points_allowed * (1 + (CAST(16.5 AS DOUBLE) - r.offensive_rank) / CAST(16.5 AS DOUBLE)) AS adj_points_allowed,
           coalesce(s.team = s.game_home_team, FALSE) AS is_home_game,
           s.home_side
    FROM nfl_sides s LEFT JOIN nfl_ranks r ON r.team = s.opponent
),
nfl_form AS (
    SELECT *,
           avg(adj_points_scored) OVER w AS rolling_avg_adj_pts_scored,
           avg(adj_points_allowed) OVER w AS rolling_avg_adj_pts_allowed,
           lag(adj_points_scored) OVER o AS prev_adj_points_scored,
           lag(adj_points_allowed) OVER o AS prev_adj_points_allowed,
           row_number() OVER o AS pos
    FROM nfl_adjusted
    WHERE team IS NOT NULL
    WINDOW o AS (PARTITION BY team, is_home_game
                 ORDER BY commence_time ASC NULLS LAST, game_id, home_side DESC),
           w AS (PARTITION BY team, is_home_game
                 ORDER BY commence_time ASC NULLS LAST, game_id, home_side DESC
                 ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
nfl_snapshot AS (
    SELECT team,
           arg_max(game_id, pos) FILTER (WHERE is_home_game AND game_id IS NOT NULL) AS game_id_x,
           arg_max(commence_time, pos) FILTER (WHERE is_home_game AND commence_time IS NOT NULL) AS commence_time_x,
           arg_max(opponent, pos) FILTER (WHERE is_home_game AND opponent IS NOT NULL) AS opponent_x,
           arg_max(points_scored, pos) FILTER (WHERE is_home_game AND points_scored IS NOT NULL) AS points_scored_x,
           arg_max(points_allowed, pos) FILTER (WHERE is_home_game AND points_allowed IS NOT NULL) AS points_allowed_x,
           arg_max(offensive_rank, pos) FILTER (WHERE is_home_game AND offensive_rank IS NOT NULL) AS offensive_rank_x,
           arg_max(defensive_rank, pos) FILTER (WHERE is_home_game AND defensive_rank IS NOT NULL) AS defensive_rank_x,
           arg_max(adj_points_scored, pos) FILTER (WHERE is_home_game AND adj_points_scored IS NOT NULL) AS adj_points_scored_x,
           arg_max(adj_points_allowed, pos) FILTER (WHERE is_home_game AND adj_points_allowed IS NOT NULL) AS adj_points_allowed_x,
           arg_max(is_home_game, pos) FILTER (WHERE is_home_game) AS is_home_game_x,
           arg_max(rolling_avg_adj_pts_scored, pos) FILTER (WHERE is_home_game AND rolling_avg_adj_pts_scored IS NOT NULL) AS rolling_avg_adj_pts_scored_home,
           arg_max(rolling_avg_adj_pts_allowed, pos) FILTER (WHERE is_home_game AND rolling_avg_adj_pts_allowed IS NOT NULL) AS rolling_avg_adj_pts_allowed_home,
           arg_max(game_id, pos) FILTER (WHERE NOT is_home_game AND game_id IS NOT NULL) AS game_id_y,
           arg_max(commence_time, pos) FILTER (WHERE NOT is_home_game AND commence_time IS NOT NULL) AS commence_time_y,
           arg_max(opponent, pos) FILTER (WHERE NOT is_home_game AND opponent IS NOT NULL) AS opponent_y,
           arg_max(points_scored, pos) FILTER (WHERE NOT is_home_game AND points_scored IS NOT NULL) AS points_scored_y,
           arg_max(points_allowed, pos) FILTER (WHERE NOT is_home_game AND points_allowed IS NOT NULL) AS points_allowed_y,
           arg_max(offensive_rank, pos) FILTER (WHERE NOT is_home_game AND offensive_rank IS NOT NULL) AS offensive_rank_y,
           arg_max(defensive_rank, pos) FILTER (WHERE NOT is_home_game AND defensive_rank IS NOT NULL) AS defensive_rank_y,
           arg_max(adj_points_scored, pos) FILTER (WHERE NOT is_home_game AND adj_points_scored IS NOT NULL) AS adj_points_scored_y,
           arg_max(adj_points_allowed, pos) FILTER (WHERE NOT is_home_game AND adj_points_allowed IS NOT NULL) AS adj_points_allowed_y,
           arg_max(is_home_game, pos) FILTER (WHERE NOT is_home_game) AS is_home_game_y,
           arg_max(rolling_avg_adj_pts_scored, pos) FILTER (WHERE NOT is_home_game AND rolling_avg_adj_pts_scored IS NOT NULL) AS rolling_avg_adj_pts_scored_away,
           arg_max(rolling_avg_adj_pts_allowed, pos) FILTER (WHERE NOT is_home_game AND rolling_avg_adj_pts_allowed IS NOT NULL) AS rolling_avg_adj_pts_allowed_away
    FROM nfl_form GROUP BY team
)
