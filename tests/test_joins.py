"""Opponents, venues and renamed columns on hand-worked rows."""

from __future__ import annotations

from fixtures import close, mlb_tables
from pyspark.sql import functions as F

from matchup_features.operators import cleaning, form, matchups, strength
from matchup_features.plans import baseball

# A normal game, one that names the same club twice, and one with an unknown side.
GAMES = [(1, "2024-04-01", "BOS", "NYY"), (2, "2024-04-02", "NYY", "Yankees"), (3, "2024-04-03", "TB", "WSH")]
LINES = [(1, "BOS", 4, 2, 1, 0, 1), (1, "NYY", 4, 1, 0, 1, 1), (1, "TB", 4, 3, 0, 0, 0), (2, "NYY", 4, 4, 0, 0, 0),
         (3, "TB", 4, 2, 0, 0, 0), (None, "BOS", 4, 1, 0, 0, 0), (9, "BOS", 4, 1, 0, 0, 0)]
# Earned run averages 1, 2 and 3 rank BOS first, NYY second and TB third.
PITCHING = [("BOS", 1, 9.0), ("NYY", 2, 9.0), ("TB", 3, 9.0)]


def tables(spark):
    games, batting, pitching = mlb_tables(spark, GAMES, LINES, PITCHING)
    ranks = strength.pitching_rank(strength.pitching_totals(cleaning.clean_pitching_lines(pitching)))
    return cleaning.clean_batting_lines(batting), cleaning.resolve_mlb_games(games), ranks


def test_each_line_gets_the_opponent_of_its_club(spark):
    batting, games, _ = tables(spark)
    found = form.attach_opponent(batting, games).select("game_id", "team", "opponent").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "BOS", "NYY"), (1, "NYY", "BOS"), (1, "TB", None), (2, "NYY", "NYY"), (2, "NYY", "NYY"), (3, "TB", None),
        (0, "BOS", None), (9, "BOS", None)], key=str)


def test_lines_are_scaled_by_the_opposing_pitchers(spark):
    found = form.adjust_batting(*tables(spark)).collect()
    factor = {"BOS": 2 - 1 / 15.5, "NYY": 2 - 2 / 15.5}
    hits = {("BOS", "NYY"): 2, ("NYY", "BOS"): 1, ("NYY", "NYY"): 4}
    assert len(found) == 8
    for row in found:
        expected = hits[row.team, row.opponent] * factor[row.opponent] if row.opponent else None
        assert close(row.adj_hits, expected), row


def test_a_club_seen_at_one_venue_keeps_nulls_for_the_other(spark):
    games, batting, pitching = mlb_tables(spark, GAMES[:1], LINES[:2], PITCHING)
    latest = baseball.latest_per_club(baseball.stages(games, batting, pitching, checkpoint=True).form)
    found = {r.team: r.asDict() for r in baseball.features_from_latest(latest).collect()}
    assert sorted(found) == ["BOS", "NYY"]
    assert found["BOS"]["game_id_x"] == 1 and found["BOS"]["game_id_y"] is None
    assert found["NYY"]["game_id_x"] is None and found["NYY"]["game_id_y"] == 1


def test_a_split_puts_rows_without_a_flag_with_the_others(spark):
    rows = spark.createDataFrame([(1, True), (2, False), (3, None), (3, None)], "id int, home boolean")
    home, others = matchups.venue_split(rows, F.col("home"))
    assert [r.id for r in home.collect()] == [1] and sorted(r.id for r in others.collect()) == [2, 3, 3]


def test_renamed_columns_can_swap_names(spark):
    rows = spark.createDataFrame([(1, "a", "b", 3)], "id int, home string, away string, dropped int")
    found = matchups.project_rename(rows, {"home": "away", "away": "home"}, keep=["id"])
    assert [r.asDict() for r in found.collect()] == [{"id": 1, "away": "a", "home": "b"}]
