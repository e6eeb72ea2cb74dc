-- Each baseball club's latest non-null value of every column, per venue.
WITH __MLB_CTES__
SELECT team,
       location,
       arg_max(game_id, pos) FILTER (WHERE game_id IS NOT NULL) AS game_id,
       arg_max(home_team, pos) FILTER (WHERE home_team IS NOT NULL) AS home_team,
       arg_max(away_team, pos) FILTER (WHERE away_team IS NOT NULL) AS away_team,
       arg_max(commence_time, pos) FILTER (WHERE commence_time IS NOT NULL) AS commence_time,
       round(arg_max(total_adj_hits, pos) FILTER (WHERE total_adj_hits IS NOT NULL), 6) AS total_adj_hits,
       round(arg_max(total_adj_homers, pos) FILTER (WHERE total_adj_homers IS NOT NULL), 6) AS total_adj_homers,
       round(arg_max(total_adj_walks, pos) FILTER (WHERE total_adj_walks IS NOT NULL), 6) AS total_adj_walks,
       round(arg_max(total_adj_strikeouts, pos) FILTER (WHERE total_adj_strikeouts IS NOT NULL), 6) AS total_adj_strikeouts,
       round(arg_max(rolling_avg_adj_hits, pos) FILTER (WHERE rolling_avg_adj_hits IS NOT NULL), 6) AS rolling_avg_adj_hits,
       round(arg_max(rolling_avg_adj_homers, pos) FILTER (WHERE rolling_avg_adj_homers IS NOT NULL), 6) AS rolling_avg_adj_homers,
       round(arg_max(rolling_avg_adj_walks, pos) FILTER (WHERE rolling_avg_adj_walks IS NOT NULL), 6) AS rolling_avg_adj_walks,
       round(arg_max(rolling_avg_adj_strikeouts, pos) FILTER (WHERE rolling_avg_adj_strikeouts IS NOT NULL), 6) AS rolling_avg_adj_strikeouts
FROM mlb_form GROUP BY team, location
