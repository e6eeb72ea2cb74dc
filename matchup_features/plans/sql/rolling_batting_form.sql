-- Mean adjusted batting over the ten previous baseball games at the same venue.
WITH __MLB_CTES__
SELECT game_id, team, home_team, away_team, commence_time,
       round(total_adj_hits, 6) AS total_adj_hits, round(total_adj_homers, 6) AS total_adj_homers,
       round(total_adj_walks, 6) AS total_adj_walks, round(total_adj_strikeouts, 6) AS total_adj_strikeouts,
       location,
       round(rolling_avg_adj_hits, 6) AS rolling_avg_adj_hits,
       round(rolling_avg_adj_homers, 6) AS rolling_avg_adj_homers,
       round(rolling_avg_adj_walks, 6) AS rolling_avg_adj_walks,
       round(rolling_avg_adj_strikeouts, 6) AS rolling_avg_adj_strikeouts
FROM mlb_form
