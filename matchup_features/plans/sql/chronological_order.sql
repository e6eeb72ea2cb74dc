-- Position of each football team-game in its team's history at that venue.
WITH __NFL_CTES__
SELECT game_id, team, is_home_game, pos AS position FROM nfl_form
