"""The baseball snapshot against a direct Python computation on random made-up games and lines."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from fixtures import mlb_tables

from matchup_features.functions.names import MLB_ALIASES, WHITESPACE
from matchup_features.plans import baseball

SPELLINGS = ["BOS", " Red Sox\t", "NYY", "Yankees", "TBR", "Rays", "WSH", "Tigers", None]
DAYS = ["2024-04-01", "2024-04-02", "2024-04-02", "2024-04-03", "2024-04-05", None]


def _data(seed: int):
    rng = random.Random(seed)
    games = [(gid, rng.choice(DAYS), rng.choice(SPELLINGS), rng.choice(SPELLINGS))
             for gid in rng.sample(range(1, 1000), 25)]
    ids = [g[0] for g in games] + [5000, None]  # lines of unknown and missing games too
    lines = []
    for _ in range(150):
        def count():
            return None if rng.random() < 0.05 else rng.randint(0, 4)
        lines.append((rng.choice(ids), rng.choice(SPELLINGS), count(), count(), count(), count(), count()))
    pitching = [(rng.choice(SPELLINGS), None if rng.random() < 0.1 else rng.randint(0, 6),
                 None if rng.random() < 0.1 else rng.choice([0.0, 1.0, 2.1, 5.2, 9.0]))
                for _ in range(30)]
    return games, lines, pitching


def _club(raw):
    return None if raw is None else MLB_ALIASES.get(raw.strip(WHITESPACE))


def expected_snapshot(games, lines, pitching):
    total_er, total_ip = {}, {}
    for team, er, ip in pitching:
        club = _club(team) or "0"
        total_er[club] = total_er.get(club, 0) + (er or 0)
        total_ip[club] = total_ip.get(club, 0.0) + (ip or 0.0)
    era = {c: total_er[c] * 9 / (total_ip[c] + 1e-6) for c in total_er}
    rank = {c: float(i + 1) for i, c in enumerate(sorted(era, key=lambda c: (era[c], c)))}
    game = {g: (None if t is None else dt.datetime.fromisoformat(t), _club(h), _club(a)) for g, t, h, a in games}
    totals: dict[tuple, list[float]] = {}
    for gid, team, _, hits, hr, walks, so in lines:
        gid = 0 if gid is None else gid
        club = _club(team) or "0"
        if gid not in game or game[gid][1] is None or game[gid][2] is None:
            continue
        _, home, away = game[gid]
        opponents = [o for side, o in ((home, away), (away, home)) if side == club] or [None]
        acc = totals.setdefault((gid, club), [0.0, 0.0, 0.0, 0.0])
        for opp in opponents:
            if opp in rank:
                f = 1 + (15.5 - rank[opp]) / 15.5
                for i, v in enumerate((hits, hr, walks, so)):
                    acc[i] += (v or 0) * f
    rows = []
    for (gid, club), acc in totals.items():
        t, home, away = game[gid]
        rows.append(dict(game_id=gid, team=club, home_team=home, away_team=away, commence_time=t,
                         total_adj_hits=acc[0], total_adj_homers=acc[1], total_adj_walks=acc[2],
                         total_adj_strikeouts=acc[3], location="Home" if club == home else "Away"))
    names = ["hits", "homers", "walks", "strikeouts"]
    out = {}
    for club in sorted({r["team"] for r in rows}):
        snap = {}
        for loc, suffix, tag in (("Home", "_x", "home"), ("Away", "_y", "away")):
            split = sorted((r for r in rows if r["team"] == club and r["location"] == loc),
                           key=lambda r: (r["commence_time"] is None, r["commence_time"] or dt.datetime.min,
                                          r["game_id"]))
            for i, r in enumerate(split):
                for name in names:
                    window = [p[f"total_adj_{name}"] for p in split[max(0, i - 10):i]]
                    r[f"avg_{name}"] = sum(window) / len(window) if window else None
            for col in ("game_id", "home_team", "away_team", "total_adj_hits", "total_adj_homers",
                        "total_adj_walks", "total_adj_strikeouts", "commence_time", "location"):
                values = [r[col] for r in split if r[col] is not None]
                snap[col + suffix] = values[-1] if values else None
            for name in names:
                values = [r[f"avg_{name}"] for r in split if r[f"avg_{name}"] is not None]
                snap[f"rolling_avg_adj_{name}_{tag}_perf"] = values[-1] if values else None
        out[club] = snap
    return out


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_snapshot_matches_direct_computation(spark, seed):
    games, lines, pitching = _data(seed)
    got = {r["team"]: r.asDict() for r in
           baseball.mlb_features(*mlb_tables(spark, games, lines, pitching), rows_per_chunk=2).collect()}
    expected = expected_snapshot(games, lines, pitching)
    assert set(got) == set(expected)
    for club, row in expected.items():
        for col, value in row.items():
            assert _same(got[club][col], value), (club, col, got[club][col], value)
