"""The win-probability model on a made-up schedule where stronger form really does win."""

from __future__ import annotations

import datetime as dt
import random

from fixtures import nfl_table

from matchup_features.plans import history, prediction


def _season(seed: int = 11):
    """Made-up games: each team has a fixed strength, and the stronger side usually wins."""
    rng = random.Random(seed)
    strength = {t: s for t, s in zip(["KC", "BUF", "MIA", "NYJ", "NE", "DAL", "PHI", "SF"],
                                     [30, 27, 24, 21, 18, 15, 12, 9])}
    teams = list(strength)
    rows, start = [], dt.datetime(2020, 9, 1)
    for gid in range(1, 801):
        h, a = rng.sample(teams, 2)
        when = (start + dt.timedelta(days=gid // 4)).strftime("%Y-%m-%dT%H:%M:%SZ")
        hs = max(0, int(rng.gauss(strength[h] + 2, 5)))
        as_ = max(0, int(rng.gauss(strength[a], 5)))
        rows.append((gid, when, h, a, hs, as_))
    rows.append((900, "2030-01-01T00:00:00Z", "KC", "SF", None, None))
    rows.append((901, "2030-01-02T00:00:00Z", "SF", "KC", None, None))
    return rows


def _predicted(spark, rows):
    return prediction.win_probabilities(history.nfl_labelled_games(nfl_table(spark, rows), upcoming=True))


def test_held_out_accuracy_beats_chance(spark):
    out = _predicted(spark, _season())
    accuracy = prediction.holdout_accuracy(out)
    assert accuracy is not None and accuracy > 0.65
    upcoming = {r["game_id"]: r for r in out.filter("split = 'upcoming'").collect()}
    assert set(upcoming) == {900, 901}
    # The strongest team is favoured at home against the weakest, and the weakest is the underdog.
    assert upcoming[900]["home_win_probability"] > upcoming[901]["home_win_probability"]
    held = out.filter("split = 'holdout'")
    assert held.filter("home_win_probability < 0 OR home_win_probability > 1").count() == 0
    assert held.count() > 100


def test_a_later_score_changes_no_held_out_game(spark):
    rows = _season()
    last = max((r for r in rows if r[4] is not None), key=lambda r: (r[1], r[0]))
    changed = [(*r[:4], r[5] + 40, r[4]) if r is last else r for r in rows]

    def held_out(data):
        return {r.game_id: r.home_win_probability for r in _predicted(spark, data).filter("split = 'holdout'").collect()}

    before, after = held_out(rows), held_out(changed)
    del before[last[0]], after[last[0]]
    assert len(before) > 100 and before == after
