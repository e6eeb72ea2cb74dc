"""Iterated ratings against a direct linear solve on a small made-up schedule."""

from __future__ import annotations

import numpy as np
from fixtures import nfl_table

from matchup_features.plans import ratings

# Made-up schedule: a connected group with a same-team game and a one-game team, a separate pair,
# a game with a missing side, and an unplayed game.
SCHEDULE = [
    (1, "2024-09-08T00:00:00Z", "KC", "BUF", 27, 20),
    (2, "2024-09-15T00:00:00Z", "BUF", "MIA", 30, 10),
    (3, "2024-09-22T00:00:00Z", "MIA", "KC", 24, 21),
    (4, "2024-09-29T00:00:00Z", "KC", "MIA", 17, 20),
    (5, "2024-10-06T00:00:00Z", "BUF", "KC", 31, 14),
    (6, "2024-10-13T00:00:00Z", "KC", "Kansas City Chiefs", 7, 3),
    (7, "2024-10-20T00:00:00Z", " Miami Dolphins ", "BUF", 10, 13),
    (8, "2024-10-27T00:00:00Z", "AFC All-Stars", "NFC All-Stars", 35, 28),
    (9, "2024-11-03T00:00:00Z", "NFC All-Stars", "AFC All-Stars", 21, 24),
    (10, "2024-11-10T00:00:00Z", None, "BUF", 3, 9),
    (11, "2024-11-17T00:00:00Z", "KC", "BUF", None, None),
]


def direct_solution(rows):
    games = [(h, a, hs, as_) for _, _, h, a, hs, as_ in rows if h and a and hs is not None and as_ is not None]
    from matchup_features.functions.names import NFL_ALIASES
    canon = [(NFL_ALIASES.get(h.strip(), h), NFL_ALIASES.get(a.strip(), a), hs, as_) for h, a, hs, as_ in games]
    teams = sorted({t for h, a, _, _ in canon for t in (h, a)})
    ix = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    lap = np.zeros((n, n))
    rhs = np.zeros(n)
    count = np.zeros(n)
    margin = np.zeros(n)
    for h, a, hs, as_ in canon:
        for t, o, m in ((h, a, hs - as_), (a, h, as_ - hs)):
            lap[ix[t], ix[t]] += 1
            lap[ix[t], ix[o]] -= 1
            rhs[ix[t]] += m
            count[ix[t]] += 1
            margin[ix[t]] += m
    # Minimum-norm solution: each connected group of teams sums to zero.
    sol = np.linalg.lstsq(lap, rhs, rcond=None)[0]
    return {t: (int(count[ix[t]]), margin[ix[t]] / count[ix[t]], sol[ix[t]]) for t in teams}


def test_ratings_solve_the_equations(spark):
    got = {r["team"]: r for r in ratings.iterated_ratings(nfl_table(spark, SCHEDULE)).collect()}
    expected = direct_solution(SCHEDULE)
    assert set(got) == set(expected)
    for team, (games, mean_margin, rating) in expected.items():
        assert got[team]["games"] == games
        assert abs(got[team]["mean_margin"] - mean_margin) < 1e-12
        assert abs(got[team]["rating"] - rating) < 1e-6, team


def test_each_group_sums_to_zero(spark):
    got = {r["team"]: r["rating"] for r in ratings.iterated_ratings(nfl_table(spark, SCHEDULE)).collect()}
    assert abs(got["AFC All-Stars"] + got["NFC All-Stars"]) < 1e-9
    main = [v for t, v in got.items() if "All-Stars" not in t]
    assert abs(sum(main)) < 1e-6


def _chain(teams, margins):
    """Made-up schedule in which each team only plays the next one, `margins` repeating."""
    return [(i, "2024-09-08T00:00:00Z", f"T{i:02d}", f"T{i + 1:02d}", 20 + margins[i % len(margins)], 20)
            for i in range(teams - 1)]


def test_long_chains_are_solved_and_centred(spark):
    for rows in (_chain(13, [1, 1, -1, -1]), _chain(60, [3, -1, 7])):
        got = {r["team"]: r["rating"] for r in ratings.iterated_ratings(nfl_table(spark, rows)).collect()}
        for team, (_, _, rating) in direct_solution(rows).items():
            assert abs(got[team] - rating) < 1e-6, team
