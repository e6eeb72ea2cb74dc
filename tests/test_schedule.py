"""Earlier meetings, rest and travel against direct computation on a made-up schedule."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from matchup_features.operators.quality import suggest_aliases
from matchup_features.sources.tables import BATTER_STATS, GAMES

SCHEMA = ("league string, game_id bigint, commence_time timestamp, home_team string, away_team string, "
          "home_score bigint, away_score bigint, is_open boolean, game_date string")
WEEK = dt.timedelta(days=7)


def _schedule(seed: int) -> list[tuple]:
    """Few teams and start times, so that doubleheaders, equal starts and long gaps all occur."""
    rng = random.Random(seed)
    rows = []
    for game in range(150):
        start = dt.datetime(2024, 2, 27, tzinfo=dt.timezone.utc) + dt.timedelta(
            days=rng.choice([rng.randrange(25), rng.randrange(25), 90]), hours=rng.choice([0, 12, 23]))
        home, away = rng.choice(["A", "B", "C", None]), rng.choice(["A", "B", "C"])
        score = rng.choice([None, 1, 2, 3])
        rows.append((rng.choice(["mlb", "nfl"]), game, None if game % 20 == 7 else start, home, away, score, rng.randrange(4),
                     score is None, "clash"))
    return rows


def test_unknown_spellings_get_the_club_of_most_shared_games(spark):
    games = [(1, None, "Beantown", "NYY"), (2, None, "Beantown ", "Yankees"), (3, None, "BOS", "beantown"), (4, None, "TBD", None)]
    lines = [(1, "BOS"), (1, "BOS"), (2, "Red Sox"), (2, "Beantown"), (3, "SEA"), (9, "Nowhere"), (None, "Nobody"), (4, None)]
    found = suggest_aliases(spark.createDataFrame(games, GAMES),
                            spark.createDataFrame([(*line, 1, 1, 1, 1, 1) for line in lines], BATTER_STATS))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Beantown", 2, "BOS", 2), ("TBD", 1, None, 0), ("beantown", 1, "BOS", 1)]
