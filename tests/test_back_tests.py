"""Snapshots as of a date and the baseball preview, on the smallest real tables and on a made-up schedule."""

from __future__ import annotations

from fixtures import nfl_table
from pyspark.sql import functions as F

from matchup_features.plans import baseball, football, queries
from matchup_features.sources.tables import GAME_RESULTS, read_table

# Made-up schedule: two games before the date, one exactly at it, one after it and one undated.
GAMES = [
    (1, "2024-09-08T00:00:00Z", "KC", "BUF", 27, 20),
    (2, "2024-09-15T00:00:00Z", "BUF", "KC", 30, 10),
    (3, "2024-09-22T00:00:00Z", "KC", "BUF", 50, 0),
    (4, "2024-09-29T00:00:00Z", "MIA", "KC", 17, 20),
    (5, None, "MIA", "BUF", 3, 2),
]


def test_only_games_before_the_date_count(spark):
    found = {r.team: r for r in football.snapshot_as_of(nfl_table(spark, GAMES), "2024-09-22T00:00:00Z").collect()}
    assert set(found) == {"Kansas City Chiefs", "Buffalo Bills"}
    chiefs = found["Kansas City Chiefs"]
    assert (chiefs.game_id_x, chiefs.points_scored_x, chiefs.game_id_y, chiefs.points_scored_y) == (1, 27, 2, 10)
    # Ranks are the opponent's: Buffalo scored 25 and allowed 18.5 on average, Kansas City the reverse.
    assert (chiefs.offensive_rank_x, chiefs.defensive_rank_x) == (1.0, 1.0)


def test_a_late_date_gives_the_current_snapshot(spark):
    dated = nfl_table(spark, GAMES[:4])
    late = football.snapshot_as_of(dated, "2030-01-01T00:00:00Z")
    assert sorted(late.collect()) == sorted(football.nfl_features(dated).collect())


def test_pitching_strength_comes_from_results(spark):
    games = spark.createDataFrame([(1, "NYY", "BOS"), (2, "BOS", None)], "game_id bigint, home_team string, away_team string")
    results = spark.createDataFrame([(1, 3, 2, 2, 9.0, 3, 8.1), (2, 1, 0, None, None, 1, 9.0), (9, 1, 0, 0, 9.0, 1, 9.0)],
                                    GAME_RESULTS)
    lines = [tuple(r) for r in baseball.pitching_from_results(games, results).collect()]
    assert sorted(lines, key=str) == sorted([("NYY", 2, 9.0), ("BOS", 3, 8.1), ("BOS", None, None), (None, 1, 9.0)], key=str)


def test_preview_lists_dated_games_without_a_result(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = queries.mlb_matchup_preview(spark, tables).collect()
    results = {r.game_id for r in spark.read.parquet(f"{tables}/game_results.parquet").collect()}
    games = read_table(spark, tables, "games").filter(F.col("commence_time").isNotNull()).collect()
    assert {r.game_id for r in found} == {g.game_id for g in games} - results
    form = {r.team: r for r in queries.mlb_features(spark, tables).collect()}
    for r in found:
        if r.home_team in form:
            assert r.home_hits_form == form[r.home_team].rolling_avg_adj_hits_home_perf
        if r.away_team in form:
            assert r.away_walks_form == form[r.away_team].rolling_avg_adj_walks_away_perf
    assert queries.mlb_snapshot_as_of(spark, tables).count() > 0
