"""Readers enforce declared schemas; snapshots replace each other atomically; refresh isolates leagues."""

from __future__ import annotations

import os

import pytest
from fixtures import mlb_tables, nfl_table
from pyspark.sql import types as T

from matchup_features.plans import football, refresh
from matchup_features.sources import snapshots
from matchup_features.sources.tables import GAMES, MissingColumnError, conform, read_parquet_table, read_table


def test_reader_fails_on_a_missing_column(spark, tmp_path):
    path = str(tmp_path / "games.parquet")
    spark.createDataFrame([(1, "NYY")], "game_id long, home_team string").write.parquet(path)
    with pytest.raises(MissingColumnError, match="commence_time"):
        read_parquet_table(spark, path, GAMES)


def test_reader_keeps_rows_and_declared_types(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    df = read_table(spark, tables, "nfl_games")
    assert [f.dataType.simpleString() for f in df.schema.fields] == \
        ["bigint", "string", "string", "string", "bigint", "bigint"]
    assert df.count() == spark.read.parquet(os.path.join(tables, "nfl_games.parquet")).count()


def test_snapshot_round_trip_and_replacement(spark, tmp_path):
    dest = str(tmp_path / "nfl")
    first = football.nfl_features(nfl_table(spark))
    record = snapshots.write_snapshot(first, dest)
    back = snapshots.read_snapshot(spark, dest)
    assert record["rows"] == 4 and back.columns == first.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    second = snapshots.write_snapshot(first.limit(2), dest)
    assert second["version"] == record["version"] + 1
    assert snapshots.read_snapshot(spark, dest).count() == 2


def test_failed_write_keeps_previous_snapshot(spark, tmp_path):
    dest = str(tmp_path / "nfl")
    snapshots.write_snapshot(football.nfl_features(nfl_table(spark)), dest)
    rows = [(1, "soon", "KC", "BUF", 1, 2)]
    with pytest.raises(Exception):
        snapshots.write_snapshot(football.nfl_features(nfl_table(spark, rows), validate=False), dest)
    assert snapshots.read_snapshot(spark, dest).count() == 4


def test_refresh_writes_the_healthy_league_then_raises(spark, tmp_path):
    games, batting, _ = mlb_tables(spark)
    destinations = {"mlb": str(tmp_path / "mlb"), "nfl": str(tmp_path / "nfl")}

    def broken_mlb():
        raise FileNotFoundError("pitcher_stats")

    builders = {"mlb": broken_mlb, "nfl": lambda: football.nfl_features(nfl_table(spark))}
    with pytest.raises(refresh.RefreshFailed, match="mlb") as info:
        refresh.refresh(spark, builders, destinations)
    assert info.value.written == {"nfl": 4}
    assert snapshots.read_snapshot(spark, destinations["nfl"]).count() == 4
    with pytest.raises(snapshots.SnapshotNotFound):
        snapshots.read_snapshot(spark, destinations["mlb"])


def test_quarantine_tables_partition_the_lines(spark, tmp_path):
    from matchup_features.operators import quality
    # Made-up lines: a clean one, one for a missing game, an unknown club, a club not in the game and
    # a missing count.
    games, _, _ = mlb_tables(spark)
    lines = spark.createDataFrame(
        [(1, "BOS", 4, 1, 0, 0, 1), (99, "BOS", 4, 1, 0, 0, 1), (1, "Tigers", 4, 1, 0, 0, 1),
         (1, "Mets", 4, 1, 0, 0, 1), (1, "NYY", None, 1, 0, 0, 1), (1, "BOS", 4, 1, 0, 0, 1)],
        "game_id long, team string, at_bats long, hits long, home_runs long, walks long, strikeouts long")
    clean, held = refresh.write_quarantine(quality.quarantine_reasons(lines, games),
                                           str(tmp_path / "clean"), str(tmp_path / "held"))
    assert clean.count() == 2 and clean.filter("reason IS NOT NULL").count() == 0
    assert sorted(r["reason"] for r in held.collect()) == ["missing_stat", "no_game", "not_in_game",
                                                           "unknown_team"]
    assert "quarantined" not in clean.columns


def test_quarantine_with_no_held_lines_writes_an_empty_table(spark, tmp_path):
    from matchup_features.operators import quality
    games, lines, _ = mlb_tables(spark)
    clean_lines = lines.filter("walks IS NOT NULL AND game_id < 6 AND team != 'Red Sox'")
    clean, held = refresh.write_quarantine(quality.quarantine_reasons(clean_lines, games),
                                           str(tmp_path / "clean"), str(tmp_path / "held"))
    assert held.count() == 0 and held.columns == clean.columns


def test_refresh_command_writes_both_snapshots(spark, data_root, tmp_path, capsys):
    from matchup_features.__main__ import main
    tables = os.path.join(data_root, "sf0.001")
    code = main(["refresh", "--tables", tables, "--mlb", str(tmp_path / "mlb"), "--nfl", str(tmp_path / "nfl")])
    assert code == 0
    out = capsys.readouterr().out
    assert "mlb:" in out and "nfl:" in out
    assert snapshots.read_snapshot(spark, str(tmp_path / "nfl")).count() > 0


def test_refresh_command_fails_when_a_league_fails(spark, tmp_path, capsys):
    from matchup_features.__main__ import main
    # A folder holding only the football table: the baseball rebuild fails, football is still written.
    tables = tmp_path / "tables"
    nfl_table(spark).write.parquet(str(tables / "nfl_games.parquet"))
    code = main(["refresh", "--tables", str(tables), "--mlb", str(tmp_path / "mlb"), "--nfl", str(tmp_path / "nfl")])
    assert code == 1
    assert "mlb" in capsys.readouterr().err
    assert snapshots.read_snapshot(spark, str(tmp_path / "nfl")).count() == 4


def test_fractions_in_whole_number_columns_fail(spark):
    schema = T.StructType([T.StructField("hits", T.LongType())])
    whole = spark.createDataFrame([(3.0,), (None,), (float("nan"),)], "hits double")
    assert [r.hits for r in conform(whole, schema).collect()] == [3, None, None]
    with pytest.raises(Exception, match="not a whole number: 2.5"):
        conform(spark.createDataFrame([(2.5,)], "hits double"), schema).collect()
