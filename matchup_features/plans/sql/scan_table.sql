-- Rows and declared columns of each source table.
SELECT 'games' AS "table", count(*) AS rows, 'game_id,commence_time,home_team,away_team' AS columns FROM games
UNION ALL
SELECT 'batter_stats', count(*), 'game_id,team,at_bats,hits,home_runs,walks,strikeouts' FROM batter_stats
UNION ALL
SELECT 'pitcher_stats', count(*), 'team,earned_runs,innings_pitched' FROM pitcher_stats
UNION ALL
SELECT 'nfl_games', count(*), 'game_id,commence_time,home_team,away_team,home_score,away_score' FROM nfl_games
