-- The 27-column baseball snapshot.
WITH __MLB_CTES__
SELECT team,
       game_id_x,
       home_team_x,
       away_team_x,
       round(total_adj_hits_x, 6) AS total_adj_hits_x,
       round(total_adj_homers_x, 6) AS total_adj_homers_x,
       round(total_adj_walks_x, 6) AS total_adj_walks_x,
       round(total_adj_strikeouts_x, 6) AS total_adj_strikeouts_x,
       commence_time_x,
       location_x,
       round(rolling_avg_adj_hits_home_perf, 6) AS rolling_avg_adj_hits_home_perf,
       round(rolling_avg_adj_homers_home_perf, 6) AS rolling_avg_adj_homers_home_perf,
       round(rolling_avg_adj_walks_home_perf, 6) AS rolling_avg_adj_walks_home_perf,
       round(rolling_avg_adj_strikeouts_home_perf, 6) AS rolling_avg_adj_strikeouts_home_perf,
       game_id_y,
       home_team_y,
       away_team_y,
       round(total_adj_hits_y, 6) AS total_adj_hits_y,
       round(total_adj_homers_y, 6) AS total_adj_homers_y,
       round(total_adj_walks_y, 6) AS total_adj_walks_y,
       round(total_adj_strikeouts_y, 6) AS total_adj_strikeouts_y,
       commence_time_y,
       location_y,
       round(rolling_avg_adj_hits_away_perf, 6) AS rolling_avg_adj_hits_away_perf,
       round(rolling_avg_adj_homers_away_perf, 6) AS rolling_avg_adj_homers_away_perf,
       round(rolling_avg_adj_walks_away_perf, 6) AS rolling_avg_adj_walks_away_perf,
       round(rolling_avg_adj_strikeouts_away_perf, 6) AS rolling_avg_adj_strikeouts_away_perf
FROM mlb_snapshot
