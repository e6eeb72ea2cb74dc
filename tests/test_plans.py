"""Physical plans: no Python evaluation, pruned scans, and no single-partition sort over fact rows."""

from __future__ import annotations

import os

from matchup_features.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_queries_run_without_python(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ["mlb_features", "nfl_features", "rolling_batting_form", "adjust_batting",
                 "unmapped_team_names", "nfl_points_quantiles"]:
        plan = _plan(getattr(queries, name)(spark, tables))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_scans_read_only_needed_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(queries.pitching_rank(spark, tables))
    assert "ReadSchema: struct<team:string,earned_runs:bigint,innings_pitched:double>" in plan
    plan = _plan(queries.hitting_totals(spark, tables))
    assert "ReadSchema: struct<team:string,at_bats:bigint,hits:bigint,home_runs:bigint>" in plan


def test_completed_games_filter_reaches_the_scan(spark, data_root):
    plan = _plan(queries.completed_games(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(home_score), IsNotNull(away_score)]" in plan


def test_only_team_level_tables_use_a_single_partition(spark, data_root):
    """A global ranking sorts in one partition; it must sit on a per-team aggregate, never on lines."""
    from matchup_features.plans import baseball, football
    from matchup_features.sources.tables import read_table
    tables = os.path.join(data_root, "sf0.001")
    mlb = baseball.stages(*(read_table(spark, tables, t) for t in ("games", "batter_stats", "pitcher_stats")))
    nfl = football.stages(read_table(spark, tables, "nfl_games"))
    for df, rankings in ((mlb.totals, 1), (nfl.ranks, 2)):
        lines = _plan(df).splitlines()
        singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
        assert 1 <= len(singles) <= rankings
        for i in singles:
            # The exchange reads a grouped aggregate (one row per team), possibly through a projection.
            below = " ".join(lines[i + 1:i + 4])
            assert "HashAggregate" in below or "Window" in below, lines[i:i + 4]


def test_team_games_are_not_shuffled_to_meet_the_ranks(spark, data_root):
    for name in ("attach_opponent_ranks", "adjust_points"):
        plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.001")))
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan, name


def test_snapshot_pipeline_skips_unused_columns(spark, data_root):
    from matchup_features.plans import baseball
    from matchup_features.sources.tables import read_table
    tables = os.path.join(data_root, "sf0.001")
    st = baseball.stages(*(read_table(spark, tables, t) for t in ("games", "batter_stats", "pitcher_stats")))
    plan = _plan(st.totals)
    assert "ReadSchema: struct<game_id:bigint,team:string,hits:bigint,home_runs:bigint,walks:bigint," \
           "strikeouts:bigint>" in plan


def test_wrong_team_lines_stream_past_the_games(spark, data_root):
    plan = _plan(queries.lines_wrong_team(spark, os.path.join(data_root, "sf0.001")))
    assert "ShuffledHashJoin [game_id" in plan and "BuildRight" in plan


def test_a_larger_table_is_searched_for_repeated_rows_by_more_tasks(spark):
    from matchup_features.operators import quality
    lines = spark.range(0, 3000, 1, 4).selectExpr("id % 2900 AS game_id", "if(id % 2 = 0, 'BOS', NULL) AS team")
    found = quality.repeated_rows(lines, rows_per_task=100)
    assert found.rdd.getNumPartitions() == 30
    assert sorted(r.game_id for r in found.collect()) == list(range(100)) and {r.copies for r in found.collect()} == {2}


def test_adjusted_lines_stream_past_the_games(spark, data_root):
    plan = _plan(queries.adjust_batting(spark, os.path.join(data_root, "sf0.001")))
    assert "ShuffledHashJoin [game_id" in plan and "SortMergeJoin" not in plan


def test_lines_with_opponents_stream_past_the_games(spark, data_root):
    plan = _plan(queries.attach_opponent(spark, os.path.join(data_root, "sf0.001")))
    assert "ShuffledHashJoin [game_id" in plan and "SortMergeJoin" not in plan
