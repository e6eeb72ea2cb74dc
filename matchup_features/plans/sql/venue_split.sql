-- Football team-game rows, each in exactly one of the home and away sets.
WITH __NFL_CTES__
SELECT game_id, team, CASE WHEN coalesce(team = game_home_team, FALSE) THEN 'home' ELSE 'away' END AS venue
FROM nfl_sides
