-- Two rows per completed football game with each side's points.
WITH __NFL_CTES__
SELECT game_id, commence_time, team, opponent, points_scored, points_allowed FROM nfl_sides
