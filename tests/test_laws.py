"""Laws the queries promise, checked on the sf0.01 tables and on the tables with odd rows."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchup_features.functions.names import WHITESPACE, strip_name
from matchup_features.plans import queries
from matchup_features.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_mirroring_doubles_rows_and_balances_points(spark, tables):
    games = read_table(spark, tables, "games").count()
    assert queries.opponent_map(spark, tables).count() == 2 * games
    completed = queries.completed_games(spark, tables).count()
    sides = queries.team_game_scores(spark, tables)
    assert sides.count() == 2 * completed
    sums = sides.agg(F.sum("points_scored"), F.sum("points_allowed")).first()
    assert sums[0] == sums[1]


def test_each_completed_game_has_one_home_row(spark, tables):
    flags = queries.home_flag(spark, tables).groupBy("game_id").agg(
        F.sum(F.col("is_home_game").cast("int")).alias("home_rows"))
    same = {r["game_id"] for r in queries.same_team_games(spark, tables).filter("league = 'nfl'").collect()}
    nulls = {r["game_id"] for r in queries.team_game_scores(spark, tables)
             .filter(F.col("team").isNull()).select("game_id").collect()}
    for row in flags.collect():
        if row["game_id"] in same:
            assert row["home_rows"] == 2
        elif row["game_id"] not in nulls:
            assert row["home_rows"] == 1


def test_completed_and_incomplete_games_partition_the_table(spark, tables):
    everything = read_table(spark, tables, "nfl_games").select("game_id")
    a = queries.completed_games(spark, tables).select("game_id")
    b = queries.incomplete_nfl_games(spark, tables).select("game_id")
    assert a.count() + b.count() == everything.count()
    assert a.unionByName(b).exceptAll(everything).count() == 0


def test_quarantine_keeps_every_line(spark, tables):
    out = queries.batter_stats_quarantine(spark, tables).drop("reason")
    lines = read_table(spark, tables, "batter_stats")
    assert out.count() == lines.count()
    assert out.exceptAll(lines).count() == 0


def test_filled_lines_hold_no_nulls(spark, tables):
    filled = queries.fill_missing(spark, tables)
    nulls = filled.select(*[F.sum(F.col(c).isNull().cast("int")) for c in filled.columns]).first()
    assert all(v == 0 for v in nulls)


def test_ranks_are_permutations(spark, tables):
    for name, column in [("pitching_rank", "pitching_rank"), ("hitting_rank", "hitting_rank"),
                         ("combine_ranks", "offensive_rank"), ("combine_ranks", "defensive_rank")]:
        ranks = sorted(r[0] for r in getattr(queries, name)(spark, tables).select(column).collect())
        assert ranks == [float(i) for i in range(1, len(ranks) + 1)], name


def test_stripping_laws_hold_on_every_raw_name(spark, tables):
    names = queries.strip_names(spark, tables)
    again = names.select("raw", "stripped", strip_name("stripped").alias("twice")).collect()
    for r in again:
        assert r["twice"] == r["stripped"]
        assert r["stripped"] == r["raw"].strip()
        raw = r["raw"]
        padded = bool(raw) and (raw[0] in WHITESPACE or raw[-1] in WHITESPACE)
        assert (raw == r["stripped"]) == (not padded)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("Ab c.-")), max_size=8),
                min_size=1, max_size=30))
def test_strip_matches_the_unicode_whitespace_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    for r in df.select("raw", strip_name("raw").alias("s")).collect():
        assert r["s"] == r["raw"].strip()



def test_snapshots_equal_with_small_chunks_on_real_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    from matchup_features.plans import baseball, football
    mlb_in = [read_table(spark, tables, t) for t in ("games", "batter_stats", "pitcher_stats")]
    nfl_in = read_table(spark, tables, "nfl_games")
    for build, args in ((baseball.mlb_features, mlb_in), (football.nfl_features, [nfl_in])):
        whole = sorted(map(tuple, queries.report(build(*args)).collect()), key=str)
        chunked = sorted(map(tuple, queries.report(build(*args, rows_per_chunk=7)).collect()), key=str)
        assert chunked == whole
