"""Times, innings and written tables on small made-up inputs."""

from __future__ import annotations

from datetime import datetime

import pytest
from fixtures import nfl_table
from pyspark.sql import functions as F

from matchup_features.functions.time import parse_event_time
from matchup_features.operators import cleaning, strength
from matchup_features.plans import football, queries


@pytest.mark.parametrize("text", ["2024-09-08T17:00:00Z", "20240908T170000Z", "2024-09-08T22:30+0530", "2024-09-08T17:00",
                                  "2024-09-08T19:00:00.000+02", "2024-09-08T17:00:00,0Z", "2024-09-08T17Z", "2024-W36-7T17:00Z",
                                  "2024W367T1700Z", "2024-252T17:00:00Z", "2024252T17Z"])
def test_every_iso_notation_gives_the_same_instant(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").cast("string")).first()
    assert row[0] == str(datetime(2024, 9, 8, 17))


@pytest.mark.parametrize("text", ["17:00", "2024-9-8", " 2024-09-08T17:00:00Z", "2024-09-08T17:00:00 America/New_York",
                                  "2024-13-08T17:00:00Z", "soon", "2024-09-08T17:00:00Z\n", "2023-366", "2024-W53-1",
                                  "2024-09-08T1700Z", "2024-09-08T24:01Z", "2024-W00-1", "2024-09"])
def test_other_text_fails(spark, text):
    with pytest.raises(Exception, match="malformed event time"):
        spark.createDataFrame([(text,)], "t string").select(parse_event_time("t")).collect()


@pytest.mark.parametrize("text, expected", [
    ("20240908", "2024-09-08 00:00:00"), ("2024-W36-7", "2024-09-08 00:00:00"), ("2024-252", "2024-09-08 00:00:00"),
    ("2020-W53-5", "2021-01-01 00:00:00"), ("2025-W01-1", "2024-12-30 00:00:00"), ("2024-12-31T24:00Z", "2025-01-01 00:00:00"),
    ("2024-09-08T17.5Z", "2024-09-08 17:30:00"), ("2024-09-08T17:30,5+02", "2024-09-08 15:30:30")])
def test_dates_and_fractions(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").cast("string")).first()[0] == expected


def test_the_snapshot_takes_every_time_that_parses(spark):
    times = ["20240908T170000Z", "2024-09-15T17:00+0530", "2024-09-22T17:00:00,5Z", "2024-W40-7"]
    games = nfl_table(spark, [(i, t, "KC", "BUF", 20 + i, 10) for i, t in enumerate(times)])
    latest = {r.team: r.commence_time_x for r in football.nfl_features(games).collect()}
    assert latest["Kansas City Chiefs"].isoformat() == "2024-10-06T00:00:00"
    bad = nfl_table(spark, [(1, "2024-09-08T17:00:00Z\n", "KC", "BUF", 20, 10)])
    with pytest.raises(cleaning.MalformedTimeError):
        football.nfl_features(bad)


def test_equal_earned_run_averages_rank_by_name_whatever_the_order(spark):
    innings = [0.1, 5.2, 6.1, 0.2, 7.0, 1.1, 0.1]
    lines = [("NYY", 1, i) for i in innings] + [("BOS", 1, i) for i in reversed(innings)] + [("BOS", 0, float("nan"))]
    table = spark.createDataFrame(lines, "team string, earned_runs bigint, innings_pitched double").coalesce(1)
    ranks = strength.pitching_rank(strength.pitching_totals(cleaning.clean_pitching_lines(table))).collect()
    assert {r.team: r.pitching_rank for r in ranks} == {"BOS": 1.0, "NYY": 2.0}
    assert len({r.season_era for r in ranks}) == 1


def test_writing_again_replaces_the_snapshot(spark, data_root):
    from matchup_features.sources.snapshots import latest_commit
    first = queries.write_features(spark, f"{data_root}/sf0.001").agg(F.count("*")).first()[0]
    place = queries.published(spark, "nfl-snapshot")
    version = latest_commit(spark, place)["version"]
    again = queries.write_features(spark, f"{data_root}/sf0.001").count()
    assert again == first
    assert latest_commit(spark, place)["version"] == version + 1
