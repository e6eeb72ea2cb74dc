"""Both snapshots on small hand-worked inputs, compared with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from fixtures import close, mlb_tables, nfl_table, rows_by

from matchup_features.plans import baseball, football

MLB_EXPECTED = {
    # team: (home game_id, home hits, homers, walks, strikeouts, away game_id, away means...)
    "BOS": (4, 4.709677, 0.967742, 0.903226, 2.903226, 3, None, None, None, None),
    "NYY": (5, 5.612903, 1.870968, 0.0, 0.0, 4, 1.870968, 0.0, 1.870968, 1.870968),
    "TB": (None, None, None, None, None, 5, 1.870968, 1.870968, 0.0, 3.741935),
}

NFL_EXPECTED = {
    "Buffalo Bills": (5, 46.545455, 39.454545, 1, None, None),
    "Kansas City Chiefs": (4, 52.636364, 28.484848, 3, None, None),
    "LAR": (None, None, None, 5, None, None),
    "Las Vegas Raiders": (None, None, None, 4, 19.393939, 56.363636),
}


def test_mlb_snapshot_matches_hand_worked_values(spark):
    out = baseball.mlb_features(*mlb_tables(spark))
    assert len(out.columns) == 27
    got = rows_by(out, "team")
    assert set(got) == set(MLB_EXPECTED)
    for team, exp in MLB_EXPECTED.items():
        r = got[team]
        assert r["game_id_x"] == exp[0]
        for name, value in zip(["hits", "homers", "walks", "strikeouts"], exp[1:5]):
            assert close(r[f"rolling_avg_adj_{name}_home_perf"], value), (team, name)
        assert r["game_id_y"] == exp[5]
        for name, value in zip(["hits", "homers", "walks", "strikeouts"], exp[6:10]):
            assert close(r[f"rolling_avg_adj_{name}_away_perf"], value), (team, name)


def test_mlb_pitching_ranks_break_ties_by_name(spark):
    st = baseball.stages(*mlb_tables(spark))
    ranks = {r["team"]: r["pitching_rank"] for r in st.pitching_ranks.collect()}
    assert ranks == {"NYY": 1.0, "BOS": 2.0, "TB": 3.0}


def test_mlb_bos_home_totals(spark):
    st = baseball.stages(*mlb_tables(spark))
    home = sorted((r["game_id"], r["total_adj_hits"]) for r in st.totals.collect()
                  if r["team"] == "BOS" and r["location"] == "Home")
    assert [g for g, _ in home] == [1, 2, 4]
    for (_, got), exp in zip(home, [5.806452, 3.612903, 7.741935]):
        assert close(got, exp)


def test_nfl_snapshot_matches_hand_worked_values(spark):
    out = football.nfl_features(nfl_table(spark))
    assert len(out.columns) == 25
    got = rows_by(out, "team")
    assert set(got) == set(NFL_EXPECTED)
    for team, exp in NFL_EXPECTED.items():
        r = got[team]
        assert r["game_id_x"] == exp[0]
        assert close(r["rolling_avg_adj_pts_scored_home"], exp[1])
        assert close(r["rolling_avg_adj_pts_allowed_home"], exp[2])
        assert r["game_id_y"] == exp[3]
        assert close(r["rolling_avg_adj_pts_scored_away"], exp[4])
        assert close(r["rolling_avg_adj_pts_allowed_away"], exp[5])


def test_nfl_ranks(spark):
    st = football.stages(nfl_table(spark))
    ranks = {r["team"]: (r["offensive_rank"], r["defensive_rank"]) for r in st.ranks.collect()}
    assert ranks == {
        "Buffalo Bills": (1.0, 2.0),
        "Kansas City Chiefs": (2.0, 1.0),
        "Las Vegas Raiders": (3.0, 3.0),
        "LAR": (4.0, 4.0),
    }


def test_mlb_undated_latest_game_mixes_columns(spark):
    games = [list(g) for g in __import__("fixtures").MLB_GAMES]
    games[0][1] = None
    out = baseball.mlb_features(*mlb_tables(spark, games=[tuple(g) for g in games]))
    bos = rows_by(out, "team")["BOS"]
    assert bos["game_id_x"] == 1
    assert bos["commence_time_x"] == dt.datetime(2024, 4, 4)
    assert close(bos["rolling_avg_adj_hits_home_perf"], 5.677419)


def test_nfl_null_opponent_keeps_older_values(spark):
    from fixtures import NFL
    rows = [r if r[0] != 4 else (4, r[1], "KC", None, 17, 20) for r in NFL]
    out = football.nfl_features(nfl_table(spark, rows))
    kc = rows_by(out, "team")["Kansas City Chiefs"]
    assert kc["game_id_x"] == 4
    assert kc["points_scored_x"] == 17
    assert kc["opponent_x"] == "Las Vegas Raiders"
    assert close(kc["adj_points_scored_x"], 54.545455)


def test_snapshots_do_not_depend_on_chunk_size(spark):
    base_mlb = sorted(map(tuple, baseball.mlb_features(*mlb_tables(spark)).collect()), key=str)
    base_nfl = sorted(map(tuple, football.nfl_features(nfl_table(spark)).collect()), key=str)
    for rows in (1, 2):
        mlb = baseball.mlb_features(*mlb_tables(spark), rows_per_chunk=rows)
        nfl = football.nfl_features(nfl_table(spark), rows_per_chunk=rows)
        assert sorted(map(tuple, mlb.collect()), key=str) == base_mlb
        assert sorted(map(tuple, nfl.collect()), key=str) == base_nfl
