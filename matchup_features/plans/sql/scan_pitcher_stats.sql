-- The baseball pitching lines as stored.
SELECT team, earned_runs, innings_pitched FROM pitcher_stats
