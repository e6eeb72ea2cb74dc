-- Each football team-game row marked home when its team is the game's home team.
WITH __NFL_CTES__
SELECT game_id, team, coalesce(team = game_home_team, FALSE) AS is_home_game FROM nfl_sides
