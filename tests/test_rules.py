"""Edge cases of the feature rules, each a small change to the hand-worked fixtures."""

from __future__ import annotations

import pytest
from fixtures import MLB_BATTING, MLB_GAMES, MLB_PITCHING, NFL, close, mlb_tables, nfl_table, rows_by
from pyspark.sql import functions as F

from matchup_features.functions.measures import adjustment_factor, earned_run_average
from matchup_features.functions.names import mlb_team, nfl_team, strip_name
from matchup_features.operators.cleaning import DuplicateKeyError, MalformedTimeError
from matchup_features.plans import baseball, football


def _one(spark, column):
    return spark.range(1).select(column.alias("x")).first()["x"]


def test_strip_removes_every_kind_of_whitespace(spark):
    assert _one(spark, strip_name(F.lit("\t KC\n　"))) == "KC"
    assert _one(spark, strip_name(F.lit("  New  York  "))) == "New  York"
    assert _one(spark, strip_name(F.lit(" \t "))) == ""


def test_mlb_aliases_are_exact_and_applied_once(spark):
    for raw in ["WSH", "Tigers", "bos", "Astros", "Royals"]:
        assert _one(spark, mlb_team(F.lit(raw))) is None
    assert _one(spark, mlb_team(F.lit(" Washington Nationals\t"))) == "WSH"
    assert _one(spark, mlb_team(F.lit("YANKEES"))) == "NYY"


def test_nfl_names_keep_unmapped_values_unstripped(spark):
    assert _one(spark, nfl_team(F.lit(" Buffalo Bills "))) == " Buffalo Bills "
    assert _one(spark, nfl_team(F.lit("LAR"))) == "LAR"
    assert _one(spark, nfl_team(F.lit("\tOAK "))) == "Las Vegas Raiders"
    assert _one(spark, nfl_team(F.lit("LV"))) == "Las Vegas Raiders"


def test_factor_is_unclamped(spark):
    assert close(_one(spark, adjustment_factor(F.lit(33.0), 16.5)), 0.0)
    assert close(_one(spark, adjustment_factor(F.lit(34.0), 16.5)), -0.060606)
    assert close(_one(spark, adjustment_factor(F.lit(1.0), 15.5)), 1.935484)


def test_zero_runs_in_zero_innings_is_the_best_era(spark):
    assert _one(spark, earned_run_average(F.lit(0), F.lit(0.0))) == 0.0


def test_unknown_pitching_club_ranks_first_and_pushes_others_down(spark):
    pitching = MLB_PITCHING + [("Tigers", 0, 1.0)]
    out = rows_by(baseball.mlb_features(*mlb_tables(spark, pitching=pitching)), "team")
    assert close(out["BOS"]["rolling_avg_adj_hits_home_perf"], 4.548387)


def test_unknown_batter_gets_an_away_row(spark):
    batting = MLB_BATTING + [(1, "Tigers", 4, 1, 0, 0, 0)]
    out = rows_by(baseball.mlb_features(*mlb_tables(spark, batting=batting)), "team")
    zero = out["0"]
    assert zero["game_id_x"] is None
    assert zero["total_adj_hits_y"] == 0.0
    assert zero["rolling_avg_adj_hits_away_perf"] is None


def test_batter_of_a_club_not_in_the_game_counts_as_away(spark):
    batting = MLB_BATTING + [(1, "Mets", 4, 1, 0, 0, 0)]
    out = rows_by(baseball.mlb_features(*mlb_tables(spark, batting=batting)), "team")
    assert out["NYM"]["location_y"] == "Away"
    assert out["NYM"]["total_adj_hits_y"] == 0.0


def test_tied_times_break_on_game_id(spark):
    games = [g if g[0] != 4 else (4, "2024-04-02", g[2], g[3]) for g in MLB_GAMES]
    out = rows_by(baseball.mlb_features(*mlb_tables(spark, games=games)), "team")
    assert close(out["BOS"]["rolling_avg_adj_hits_home_perf"], 4.709677)


def test_opponent_without_rank_gives_zero_totals(spark):
    pitching = [p for p in MLB_PITCHING if p[0] != "TBR"]
    st = baseball.stages(*mlb_tables(spark, pitching=pitching))
    bos2 = [r for r in st.totals.collect() if r["team"] == "BOS" and r["game_id"] == 2][0]
    assert bos2["total_adj_hits"] == 0.0
    out = rows_by(baseball.features_from_form(st.form), "team")
    assert close(out["BOS"]["rolling_avg_adj_hits_home_perf"], 2.903226)


def test_line_without_a_game_changes_only_hitting_totals(spark):
    batting = MLB_BATTING + [(99, "BOS", 4, 4, 0, 0, 0)]
    before = rows_by(baseball.mlb_features(*mlb_tables(spark)), "team")
    after = rows_by(baseball.mlb_features(*mlb_tables(spark, batting=batting)), "team")
    assert before == after


def test_at_bats_do_not_affect_the_snapshot(spark):
    batting = [(g, t, 1, h, hr, w, k) for g, t, _, h, hr, w, k in MLB_BATTING]
    before = rows_by(baseball.mlb_features(*mlb_tables(spark)), "team")
    after = rows_by(baseball.mlb_features(*mlb_tables(spark, batting=batting)), "team")
    assert before == after


def test_repeated_game_fails_both_leagues(spark):
    with pytest.raises(DuplicateKeyError):
        baseball.mlb_features(*mlb_tables(spark, games=MLB_GAMES + [MLB_GAMES[0]]))
    with pytest.raises(DuplicateKeyError):
        football.nfl_features(nfl_table(spark, NFL + [NFL[0]]))


def test_malformed_time_fails(spark):
    rows = [r if r[0] != 2 else (2, "soon", *r[2:]) for r in NFL]
    with pytest.raises(MalformedTimeError, match="soon"):
        football.nfl_features(nfl_table(spark, rows))
    with pytest.raises(Exception, match="malformed event time"):
        football.nfl_features(nfl_table(spark, rows), validate=False).collect()


def test_bad_time_of_an_unplayed_game_is_not_read(spark):
    rows = NFL + [(7, "soon", "KC", "BUF", None, None)]
    assert football.nfl_features(nfl_table(spark, rows)).count() == 4


def test_empty_inputs_give_empty_snapshots_with_full_schema(spark):
    mlb = baseball.mlb_features(*mlb_tables(spark, games=[], batting=[], pitching=[]))
    assert mlb.count() == 0 and len(mlb.columns) == 27
    nfl = football.nfl_features(nfl_table(spark, []))
    assert nfl.count() == 0 and len(nfl.columns) == 25


def test_same_team_game_gives_two_home_rows(spark):
    rows = NFL + [(7, "2024-10-20T00:00:00Z", "KC", "Kansas City Chiefs", 10, 3)]
    st = football.stages(nfl_table(spark, rows))
    flags = [r["is_home_game"] for r in st.adjusted.collect() if r["game_id"] == 7]
    assert flags == [True, True]


def test_equal_metrics_rank_the_earlier_name_first_both_ways(spark):
    from matchup_features.operators.strength import ordinal_rank
    df = spark.createDataFrame([("NYY", 2.0), ("BOS", 2.0), ("TB", 1.0), ("0", 3.0)], "team string, m double")
    up = {r["team"]: r["r"] for r in df.select("team", ordinal_rank("m", True).alias("r")).collect()}
    down = {r["team"]: r["r"] for r in df.select("team", ordinal_rank("m", False).alias("r")).collect()}
    assert up == {"TB": 1.0, "BOS": 2.0, "NYY": 3.0, "0": 4.0}
    assert down == {"0": 1.0, "BOS": 2.0, "NYY": 3.0, "TB": 4.0}
