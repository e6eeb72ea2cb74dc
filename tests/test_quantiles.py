"""Approximate percentiles against exact ranks computed by brute force."""

from __future__ import annotations

import math
import random

from fixtures import nfl_table

from matchup_features.plans import football


def test_percentiles_are_within_rank_tolerance(spark):
    rng = random.Random(7)
    teams = ["KC", "BUF", "MIA", "NYJ", "Chiefs"]
    rows = []
    for gid in range(1, 1201):
        h, a = rng.sample(teams, 2)
        rows.append((gid, "2024-09-08T00:00:00Z", h, a, rng.randint(0, 50), rng.randint(0, 50)))
    rows.append((5000, "2024-09-08T00:00:00Z", "KC", "BUF", None, 3))
    out = {r["team"]: r for r in football.points_quantiles(nfl_table(spark, rows)).collect()}
    from matchup_features.functions.names import NFL_ALIASES
    per_team: dict[str, dict[str, list[int]]] = {}
    for _, _, h, a, hs, as_ in rows:
        if hs is None or as_ is None:
            continue
        for t, s, al in ((h, hs, as_), (a, as_, hs)):
            name = NFL_ALIASES.get(t.strip(), t)
            d = per_team.setdefault(name, {"scored": [], "allowed": []})
            d["scored"].append(s)
            d["allowed"].append(al)
    assert set(out) == set(per_team)
    for team, d in per_team.items():
        n = len(d["scored"])
        assert out[team]["games"] == n
        for kind in ("scored", "allowed"):
            values = sorted(d[kind])
            for q in (0.5, 0.9):
                got = out[team][f"p{int(q * 100)}_points_{kind}"]
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks, (team, kind, q)
                assert min(abs(r - target) for r in ranks) <= 0.01 * n, (team, kind, q)
