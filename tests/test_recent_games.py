"""The few recent team-games that a stream keeps give the snapshot of the whole history."""

from __future__ import annotations

import random

import pytest
from fixtures import mlb_tables, nfl_table
from pyspark.sql import functions as F

from matchup_features.operators import cleaning, form, strength
from matchup_features.plans import baseball, football

WAVES = 3


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _waves(rows: list[tuple], rng: random.Random) -> list[list[tuple]]:
    """The rows in arrival order, which has nothing to do with their times."""
    shuffled = rng.sample(rows, len(rows))
    return [shuffled[i::WAVES] for i in range(WAVES)]


@pytest.mark.parametrize("unnamed", [0.1, 0.9])
def test_football_snapshot_needs_only_recent_games(spark, unnamed):
    rng = random.Random(5)
    teams = ["Kansas City Chiefs", "Buffalo Bills", "Miami Dolphins"]

    def game(i: int) -> tuple:
        time = None if rng.random() < 0.1 else f"2024-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T17:00:00Z"
        away = None if rng.random() < unnamed else rng.choice(teams)
        return i, time, rng.choice(teams), away, rng.randint(0, 40), rng.randint(0, 40)

    games = [game(i) for i in range(1, 121)]
    kept = None
    for wave in _waves(games, rng):
        sides = football.team_games(nfl_table(spark, wave))
        kept = football.recent_team_games(sides if kept is None else sides.unionByName(kept), 3).checkpoint()
    whole = nfl_table(spark, games)
    assert kept.count() < 2 * len(games) - sum(g[3] is None for g in games)
    means = strength.scoring_means(football.team_games(whole))
    assert _rows(football.features_from_recent(kept, means)) == _rows(football.nfl_features(whole))


def test_baseball_snapshot_needs_only_recent_games(spark):
    rng = random.Random(6)
    clubs = ["NYY", "BOS", "TB"]

    def game(i: int) -> tuple:
        time = None if rng.random() < 0.1 else f"2024-{rng.randint(4, 9):02}-{rng.randint(1, 28):02}T23:05:00"
        return i, time, rng.choice(clubs), rng.choice(clubs)

    games = [game(i) for i in range(1, 121)]
    batting = [(g[0], side, 4, rng.randint(0, 4), rng.randint(0, 1), rng.randint(0, 2), 1) for g in games for side in g[2:]]
    pitching = [("NYY", 3, 6.0), ("BOS", 2, 5.2), ("TB", 4, 7.0)]
    whole = mlb_tables(spark, games, batting, pitching)
    kept = None
    for wave in _waves(games, rng):
        arrived = whole[0].filter(F.col("game_id").isin([g[0] for g in wave]))
        sums = form.team_game_sums(cleaning.clean_batting_lines(whole[1]), cleaning.resolve_mlb_games(arrived))
        kept = baseball.recent_team_games(sums if kept is None else sums.unionByName(kept), 3).checkpoint()
    assert kept.count() <= 12 * 2 * len(clubs)
    found = baseball.features_from_recent(kept, cleaning.clean_pitching_lines(whole[2]))
    assert _rows(found) == _rows(baseball.mlb_features(*whole))
