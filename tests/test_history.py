"""Ranks, form and win chances known before a game day, against direct computation on made-up schedules."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from matchup_features.operators.cleaning import resolve_nfl_games
from matchup_features.plans import history
from matchup_features.sources.tables import BATTER_STATS, GAME_RESULTS, GAMES, NFL_GAMES

NFL_TEAMS = ["Buffalo Bills", "Miami Dolphins", "New York Jets", "Chicago Bears"]
CLUBS = ["BOS", "NYY", "SEA"]
START = dt.datetime(2024, 9, 1, 17)


def _nfl_rows(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for game in range(60):
        start = START + dt.timedelta(days=rng.randrange(12), hours=rng.randrange(12))
        home, away = rng.sample(NFL_TEAMS, 2)
        text = "" if game % 17 == 3 else start.strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((game, text, home, None if game == 20 else away,
                     None if game % 13 == 5 else rng.randrange(30), rng.randrange(30)))
    rng.shuffle(rows)
    return rows


def _ranks(values: dict[str, float], ascending: bool) -> dict[str, float]:
    order = sorted(values, key=lambda t: (values[t] if ascending else -values[t], t))
    return {team: float(i + 1) for i, team in enumerate(order)}


def _nfl_ranks(rows: list[tuple], date: str) -> tuple[dict, dict]:
    scored, allowed = {}, {}
    for _, text, home, away, hs, as_ in rows:
        if text and text[:10] < date and hs is not None:
            for team, own, other in ((home, hs, as_), (away, as_, hs)):
                if team:
                    scored.setdefault(team, []).append(own)
                    allowed.setdefault(team, []).append(other)
    return (_ranks({t: sum(v) / len(v) for t, v in scored.items()}, False),
            _ranks({t: sum(v) / len(v) for t, v in allowed.items()}, True))


def test_football_ranks_and_form_use_earlier_days_only(spark):
    rows = _nfl_rows()
    games = spark.createDataFrame(rows, NFL_GAMES)
    got = {(str(r.game_date), r.team): (r.offensive_rank, r.defensive_rank) for r in history.nfl_ranks(games).collect()}
    want = {}
    for date in {r[1][:10] for r in rows if r[1]}:
        offence, defence = _nfl_ranks(rows, date)
        want.update({(date, t): (offence[t], defence[t]) for t in offence})
    assert got == want

    def form(team, side, date):
        past = []
        for game, text, home, away, hs, as_ in rows:
            if text and text[:10] < date and hs is not None and team == (home if side == "home" else away):
                offence, defence = want.get((text[:10], away if side == "home" else home), (None, None))
                own, other = (hs, as_) if side == "home" else (as_, hs)
                past.append((text, game, None if offence is None else (own * (2 - defence / 16.5),
                                                                       other * (2 - offence / 16.5))))
        known = [p[2] for p in sorted(past, key=lambda p: p[:2])[-4:] if p[2]]
        return [sum(v) / len(v) for v in zip(*known)] if known else [None, None]

    labelled = {r.game_id: r for r in history.nfl_labelled_games(games).collect()}
    assert set(labelled) == {r[0] for r in rows if r[1] and r[4] is not None}
    for game, text, home, away, hs, as_ in rows:
        if game in labelled:
            r = labelled[game]
            assert (r.home_offensive_rank, r.home_defensive_rank) == want.get((text[:10], home), (None, None))
            assert (r.away_offensive_rank, r.away_defensive_rank) == want.get((text[:10], away), (None, None))
            assert [r.home_scored_form, r.home_allowed_form] == pytest.approx(form(home, "home", text[:10]))
            assert [r.away_scored_form, r.away_allowed_form] == pytest.approx(form(away, "away", text[:10]))
            assert r.home_won == (None if hs == as_ else hs > as_)


def test_win_chances_ignore_the_same_and_later_days(spark):
    rows = _nfl_rows(2)
    changed_day = "2024-09-07"
    later = [(*r[:4], None if r[4] is None else 50 - r[4], r[5]) if r[1][:10] >= changed_day else r for r in rows]

    def chances(data):
        found = history.win_probabilities(resolve_nfl_games(spark.createDataFrame(data, NFL_GAMES)))
        return {r.game_id: (str(r.commence_time)[:10], r.home_win_probability) for r in found.collect()}

    before, after = chances(rows), chances(later)
    assert set(before) == {r[0] for r in rows if r[1]}
    assert all(0 <= p <= 1 for _, p in before.values())
    assert all(before[g][1] == pytest.approx(after[g][1], abs=1e-9) for g in before if before[g][0] <= changed_day)
    assert any(abs(before[g][1] - after[g][1]) > 1e-6 for g in before if before[g][0] > changed_day)


def _mlb(spark):
    rng = random.Random(3)
    games, lines, results = [], [], []
    for game in range(1, 41):
        start = START + dt.timedelta(days=rng.randrange(10), hours=rng.randrange(6))
        home, away = rng.sample(CLUBS, 2)
        games.append((game, None if game == 9 else start.replace(tzinfo=dt.timezone.utc), home, away))
        for club in (home, away, home, away):
            at_bats = rng.randrange(1, 6)
            lines.append((game, club, at_bats, rng.randrange(at_bats), 0, rng.randrange(3), None))
        if game % 8:
            results.append((game, rng.randrange(9), rng.randrange(9), rng.randrange(6), 8.1, rng.randrange(6), 9.0))
    lines.append((None, "BOS", 4, 4, 4, 0, 0))
    tables = (spark.createDataFrame(games, GAMES), spark.createDataFrame(lines, BATTER_STATS),
              spark.createDataFrame(results, GAME_RESULTS))
    return games, lines, results, tables


def test_baseball_ranks_and_form_use_earlier_days_only(spark):
    games, lines, results, tables = _mlb(spark)
    day = {g: t.date() for g, t, _, _ in games if t}
    sides = {g: (h, a) for g, _, h, a in games}
    want = {}
    for date in set(day.values()):
        bat, pitch = {}, {}
        for g, club, at_bats, hits, homers, _, _ in lines:
            if g in day and day[g] < date:
                b = bat.setdefault(club, [0, 0])
                b[0] += hits + 2 * homers
                b[1] += at_bats
        for g, _, _, home_runs, home_innings, away_runs, away_innings in results:
            if g in day and day[g] < date:
                for club, runs, innings in zip(sides[g], (home_runs, away_runs), (home_innings, away_innings)):
                    p = pitch.setdefault(club, [0, 0])
                    p[0] += runs
                    p[1] += round(innings * 10)
        offence = _ranks({c: b[0] / (b[1] + 1e-6) for c, b in bat.items()}, False)
        defence = _ranks({c: p[0] * 9 / (p[1] / 10 + 1e-6) for c, p in pitch.items()}, True)
        want.update({(date, c): (offence.get(c), defence.get(c)) for c in {*offence, *defence}})
    got = {(r.game_date, r.team): (r.offensive_rank, r.defensive_rank) for r in history.mlb_ranks(*tables).collect()}
    assert got == want

    def hits_form(club, side, date):
        past = []
        for g, start, *teams in games:
            if g in day and day[g] < date and teams[side] == club:
                rank = want.get((day[g], teams[1 - side]), (None, None))[1]
                hits = sum(line[3] for line in lines if line[:2] == (g, club))
                past.append((start, g, 0.0 if rank is None else hits * (2 - rank / 15.5)))
        last = [p[2] for p in sorted(past)[-10:]]
        return sum(last) / len(last) if last else None

    labelled = history.mlb_labelled_games(*tables).collect()
    assert {r.game_id for r in labelled} == {r[0] for r in results} & set(day)
    for r in labelled:
        date = day[r.game_id]
        assert (r.home_offensive_rank, r.home_defensive_rank) == want.get((date, r.home_team), (None, None))
        assert r.home_hits_form == pytest.approx(hits_form(r.home_team, 0, date))
        assert r.away_hits_form == pytest.approx(hits_form(r.away_team, 1, date))


def test_no_games_give_empty_results(spark):
    empty = [spark.createDataFrame([], s) for s in (GAMES, BATTER_STATS, GAME_RESULTS)]
    assert history.mlb_labelled_games(*empty).count() == 0
    assert history.win_probabilities(resolve_nfl_games(spark.createDataFrame([], NFL_GAMES))).count() == 0
