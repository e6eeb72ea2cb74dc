-- Kickoff text parsed as an instant and given as a UTC timestamp; NULL and empty text give NULL.
SELECT game_id,
       CASE WHEN commence_time IS NULL OR commence_time = '' THEN NULL
            ELSE timezone('UTC', CAST(commence_time AS TIMESTAMPTZ)) END AS commence_time
FROM nfl_games
