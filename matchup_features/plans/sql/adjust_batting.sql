-- Every batting line scaled by the opposing pitching staff's rank.
WITH __MLB_CTES__
SELECT game_id, team, opponent, pitching_rank, round(adj_hits, 6) AS adj_hits,
       round(adj_home_runs, 6) AS adj_home_runs, round(adj_walks, 6) AS adj_walks,
       round(adj_strikeouts, 6) AS adj_strikeouts
FROM mlb_adjusted
