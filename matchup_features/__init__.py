"""Matchup features on Spark: opponent-adjusted team form tables for baseball and American football.

The library turns game schedules, scores and box-score lines into one feature row per team: names are
resolved through fixed alias tables, teams are ranked by strength, each game's statistics are scaled by
the strength of the opponent faced, recent form is averaged separately at home and away, and each team's
latest values are kept. Every step is a Spark DataFrame transformation built from Spark's own functions.
"""
