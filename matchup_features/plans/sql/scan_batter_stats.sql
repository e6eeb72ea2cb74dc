-- The baseball batting lines as stored.
SELECT game_id, team, at_bats, hits, home_runs, walks, strikeouts FROM batter_stats
