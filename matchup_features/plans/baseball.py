"""Baseball feature pipeline: from games and box-score lines to one feature row per club.

Recipe: resolve club names, rank clubs by pitching, scale every game's batting by the opposing staff's
rank, sum it per team-game, average the previous ten games at the same venue, and keep each club's
latest values at home and away side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.operators import cleaning, form, snapshot, strength
from matchup_features.operators.matchups import venue_label

ROLLING_GAMES = 10

_SIDE_COLUMNS = ["game_id", "home_team", "away_team", "total_adj_hits", "total_adj_homers",
                 "total_adj_walks", "total_adj_strikeouts", "commence_time", "location"]
_FORM = ["hits", "homers", "walks", "strikeouts"]
# Columns that are NULL in the same rows: never; when a club has no earlier game at the venue.
_TOGETHER = [["game_id", "home_team", "away_team", *form.BATTING_TOTALS, "location"],
             [f"rolling_avg_adj_{s}" for s in _FORM]]


@dataclass(frozen=True)
class BaseballStages:
    """The intermediate tables of the baseball pipeline. The rolling form is built on first use."""

    games: DataFrame
    batting: DataFrame
    pitching: DataFrame
    pitching_ranks: DataFrame
    totals: DataFrame
    n: int
    rows_per_chunk: int

    @cached_property
    def form(self) -> DataFrame:
        return form.rolling_batting_form(self.totals, n=self.n, rows_per_chunk=self.rows_per_chunk)


def stages(games: DataFrame, batter_stats: DataFrame, pitcher_stats: DataFrame,
           n: int = ROLLING_GAMES, rows_per_chunk: int = form.CHUNK_ROWS,
           checkpoint: bool = False) -> BaseballStages:
    """Build every stage lazily.

    With `checkpoint`, the team-game totals are computed once and stored in the session's checkpoint
    directory before the rolling form reads them twice; this also cuts the lineage, so a lost executor
    recomputes from the stored totals instead of from the batting lines.
    """
    return stages_from_clean(games, cleaning.clean_batting_lines(batter_stats),
                             cleaning.clean_pitching_lines(pitcher_stats), n, rows_per_chunk, checkpoint)


def stages_from_clean(games: DataFrame, batting: DataFrame, pitching: DataFrame,
                      n: int = ROLLING_GAMES, rows_per_chunk: int = form.CHUNK_ROWS,
                      checkpoint: bool = False) -> BaseballStages:
    """Stages from raw games and already cleaned lines.

    Cleaned lines may be pre-summed per (game_id, team) for batting and per team for pitching: the
    pipeline only ever adds them up, so partial sums give the same snapshot as the lines themselves.
    """
    mlb_games = cleaning.resolve_mlb_games(games)
    ranks = strength.pitching_rank(strength.pitching_totals(pitching))
    totals = form.team_game_totals(batting, mlb_games, ranks)
    if checkpoint:
        totals = totals.checkpoint()
    return BaseballStages(mlb_games, batting, pitching, ranks, totals, n, rows_per_chunk)


def latest_per_club(rolling: DataFrame) -> DataFrame:
    """Each (team, location): every column's latest non-null value in history order."""
    columns = ["game_id", "home_team", "away_team", "commence_time",
               *form.BATTING_TOTALS, *[f"rolling_avg_adj_{s}" for s in _FORM]]
    return snapshot.latest_values(rolling, ["team", "location"], form.mlb_order(), columns, _TOGETHER)


def _snapshot_columns() -> tuple[dict[str, str], dict[str, str]]:
    home = {f"{c}_x": c for c in _SIDE_COLUMNS}
    home.update({f"rolling_avg_adj_{s}_home_perf": f"rolling_avg_adj_{s}" for s in _FORM})
    away = {f"{c}_y": c for c in _SIDE_COLUMNS}
    away.update({f"rolling_avg_adj_{s}_away_perf": f"rolling_avg_adj_{s}" for s in _FORM})
    return home, away


def features_from_form(rolling: DataFrame) -> DataFrame:
    """The 27-column snapshot: home values suffixed _x, away values suffixed _y."""
    home, away = _snapshot_columns()
    return snapshot.side_by_side(rolling, "team", F.col("location") == F.lit("Home"),
                                 form.mlb_order(), home, away, _TOGETHER)


def features_from_latest(latest: DataFrame) -> DataFrame:
    """The same 27-column snapshot from per-venue latest rows, by a full outer join of the venues."""
    home, away = _snapshot_columns()
    return snapshot.merge_sides(latest, "team", "location", "Home", home, away)


def recent_team_games(sums: DataFrame, spread: int, n: int = ROLLING_GAMES) -> DataFrame:
    """The team-game sums (see `form.team_game_sums`) that the snapshot depends on: a few per club and venue."""
    placed = sums.withColumn("location", venue_label("team", "home_team"))
    return form.recent_rows(placed, ["team", "location"], form.mlb_order(), n, F.lit(True), spread).drop("location")


def features_from_recent(recent: DataFrame, pitching: DataFrame, n: int = ROLLING_GAMES) -> DataFrame:
    """The snapshot from `recent_team_games` and cleaned pitching lines, which may be summed per club."""
    ranks = strength.pitching_rank(strength.pitching_totals(pitching))
    totals = form.adjusted_totals(form.attach_pitching_rank(recent, ranks))
    return features_from_form(form.rolling_mean_single_window(
        totals, ["team", "location"], form.mlb_order(), form.BATTING_FORM, n))


def mlb_features(games: DataFrame, batter_stats: DataFrame, pitcher_stats: DataFrame,
                 validate: bool = True, n: int = ROLLING_GAMES,
                 rows_per_chunk: int = form.CHUNK_ROWS) -> DataFrame:
    """Build the baseball snapshot. Fails first when a game id repeats in `games`."""
    if validate:
        cleaning.ensure_unique(games, "game_id", "games")
    return features_from_form(stages(games, batter_stats, pitcher_stats, n, rows_per_chunk, checkpoint=True).form)


def pitching_from_results(games: DataFrame, game_results: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two pitching lines per recorded result, one for each side of its game, with the columns `keep` of the game."""
    played = games.select(*keep, "game_id", "home_team", "away_team").join(game_results, "game_id")
    return played.select(*keep, F.inline(F.array(*[
        F.struct(F.col(f"{side}_team").alias("team"), F.col(f"{side}_earned_runs").alias("earned_runs"),
                 F.col(f"{side}_innings_pitched").alias("innings_pitched")) for side in ("home", "away")])))


def snapshot_as_of(games: DataFrame, batter_stats: DataFrame, game_results: DataFrame, as_of: str) -> DataFrame:
    """The baseball snapshot as it stood at `as_of` (UTC): only games that started before it count.

    Pitching lines carry no date, so pitching strength comes from the results of those games. A game without
    a start time counts as later than all others.
    """
    cleaning.ensure_unique(games, "game_id", "games")
    before = games.filter(F.col("commence_time") < F.to_timestamp(F.lit(as_of)))
    return mlb_features(before, batter_stats, pitching_from_results(before, game_results), validate=False)


def matchup_preview(games: DataFrame, game_results: DataFrame, features: DataFrame) -> DataFrame:
    """Every dated game without a result, with the home club's home form and the away club's away form.

    Forms come from the snapshot `features`. A club that is unknown or not in the snapshot has NULL form; its
    games stay.
    """
    waiting = cleaning.resolve_mlb_games(games.filter(F.col("commence_time").isNotNull())
                                         .join(game_results, "game_id", "left_anti"))
    for side in ("home", "away"):
        form_of = features.select(F.col("team").alias(f"{side}_team"), *[
            F.col(f"rolling_avg_adj_{s}_{side}_perf").alias(f"{side}_{s}_form") for s in _FORM])
        waiting = waiting.join(form_of, f"{side}_team", "left")
    return waiting.select("game_id", "commence_time", "home_team", "away_team",
                          *[f"{side}_{s}_form" for side in ("home", "away") for s in _FORM])
