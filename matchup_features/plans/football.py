"""Football feature pipeline: from game scores to one feature row per team.

Recipe: keep completed games, resolve team names, mirror each game into a row per side, rank teams by
mean points scored and allowed, scale each side's points by the opponent's ranks, average the previous
four games at the same venue, and keep each team's latest values at home and away side by side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.functions.time import parse_event_time
from matchup_features.operators import cleaning, form, matchups, snapshot, strength
from matchup_features.sources.workspace import scratch_folder, stored

ROLLING_GAMES = 4

_SIDE_COLUMNS = ["game_id", "commence_time", "opponent", "points_scored", "points_allowed",
                 "offensive_rank", "defensive_rank", "adj_points_scored", "adj_points_allowed",
                 "is_home_game"]


@dataclass(frozen=True)
class FootballStages:
    """The intermediate tables of the football pipeline. Those that need stored tables are built on first use."""

    games: DataFrame
    team_games: DataFrame
    means: DataFrame
    ranks: DataFrame
    n: int
    rows_per_chunk: int
    checkpoint: bool

    @cached_property
    def stored_ranks(self) -> DataFrame:
        """`ranks` as a stored table of known size: if small, it is broadcast and team-games are not shuffled to meet it."""
        return stored(self.ranks, scratch_folder(self.ranks.sparkSession, "football-ranks"))

    @cached_property
    def adjusted(self) -> DataFrame:
        adjusted = (strength.adjust_points(self.team_games, self.stored_ranks)
                    .withColumn("is_home_game", matchups.is_home("team", "game_home_team")))
        return adjusted.checkpoint() if self.checkpoint else adjusted

    @cached_property
    def form(self) -> DataFrame:
        return form.rolling_scoring_form(self.adjusted.filter(F.col("team").isNotNull()), n=self.n,
                                         rows_per_chunk=self.rows_per_chunk)


def team_games(nfl_games: DataFrame) -> DataFrame:
    """Completed games, resolved and mirrored: two rows per game, NULL names kept."""
    resolved = cleaning.resolve_nfl_games(cleaning.completed_games(nfl_games))
    return matchups.team_game_scores(resolved)


def stages(nfl_games: DataFrame, n: int = ROLLING_GAMES, rows_per_chunk: int = form.CHUNK_ROWS,
           checkpoint: bool = False) -> FootballStages:
    """Build every stage lazily; with `checkpoint`, store the adjusted team-games before the form."""
    resolved = cleaning.resolve_nfl_games(cleaning.completed_games(nfl_games))
    sides = matchups.team_game_scores(resolved)
    means = strength.scoring_means(sides)
    return FootballStages(resolved, sides, means, strength.combine_ranks(means), n, rows_per_chunk, checkpoint)


# Columns that are NULL in the same rows: never; when the opponent has no rank; when no earlier game counts.
_TOGETHER = [["game_id", "points_scored", "points_allowed", "is_home_game"],
             ["offensive_rank", "defensive_rank", "adj_points_scored", "adj_points_allowed"],
             ["rolling_avg_adj_pts_scored", "rolling_avg_adj_pts_allowed"]]

LATEST_COLUMNS = ["game_id", "commence_time", "opponent", "points_scored", "points_allowed",
                  "offensive_rank", "defensive_rank", "adj_points_scored", "adj_points_allowed",
                  "rolling_avg_adj_pts_scored", "rolling_avg_adj_pts_allowed"]


def latest_per_team(rolling: DataFrame) -> DataFrame:
    """Each (team, is_home_game): every column's latest non-null value in history order."""
    return snapshot.latest_values(rolling, ["team", "is_home_game"], form.nfl_order(), LATEST_COLUMNS,
                                  _TOGETHER)


def features_from_form(rolling: DataFrame) -> DataFrame:
    """The 25-column snapshot: home values suffixed _x, away values suffixed _y."""
    home = {f"{c}_x": c for c in _SIDE_COLUMNS}
    home.update({"rolling_avg_adj_pts_scored_home": "rolling_avg_adj_pts_scored",
                 "rolling_avg_adj_pts_allowed_home": "rolling_avg_adj_pts_allowed"})
    away = {f"{c}_y": c for c in _SIDE_COLUMNS}
    away.update({"rolling_avg_adj_pts_scored_away": "rolling_avg_adj_pts_scored",
                 "rolling_avg_adj_pts_allowed_away": "rolling_avg_adj_pts_allowed"})
    return snapshot.side_by_side(rolling, "team", F.col("is_home_game"), form.nfl_order(), home, away,
                                 _TOGETHER)


def recent_team_games(sides: DataFrame, spread: int, n: int = ROLLING_GAMES) -> DataFrame:
    """The rows of `team_games` that the snapshot depends on: a few per team and venue."""
    placed = (sides.filter(F.col("team").isNotNull())
              .withColumn("is_home_game", matchups.is_home("team", "game_home_team")))
    return form.recent_rows(placed, ["team", "is_home_game"], form.nfl_order(), n, F.col("opponent").isNotNull(),
                            spread).drop("is_home_game")


def features_from_recent(recent: DataFrame, means: DataFrame, n: int = ROLLING_GAMES) -> DataFrame:
    """The snapshot from `recent_team_games` and every team's scoring means."""
    adjusted = (strength.adjust_points(recent, strength.combine_ranks(means))
                .withColumn("is_home_game", matchups.is_home("team", "game_home_team")))
    return features_from_form(form.rolling_mean_single_window(
        adjusted, ["team", "is_home_game"], form.nfl_order(), form.SCORING_FORM, n))


def nfl_features(nfl_games: DataFrame, validate: bool = True, n: int = ROLLING_GAMES,
                 rows_per_chunk: int = form.CHUNK_ROWS) -> DataFrame:
    """Build the football snapshot.

    Fails first when a game id repeats in `nfl_games` or a completed game's kickoff text is malformed;
    without `validate`, malformed text still fails the query when the snapshot is computed.
    """
    if validate:
        cleaning.ensure_unique(nfl_games, "game_id", "nfl_games")
        cleaning.ensure_valid_times(cleaning.completed_games(nfl_games))
    return features_from_form(stages(nfl_games, n, rows_per_chunk, checkpoint=True).form)


def matchup_preview(nfl_games: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Every unplayed game (both scores missing, known kickoff) with both teams' venue form.

    The home team brings its home form and the away team its away form, from `features` (by default
    the snapshot built from the same games). A team without a snapshot row gets NULL form.
    """
    snap = nfl_features(nfl_games) if features is None else features
    unplayed = cleaning.resolve_nfl_games(
        nfl_games.filter(F.col("home_score").isNull() & F.col("away_score").isNull())
    ).filter(F.col("commence_time").isNotNull())
    home_form = snap.select(F.col("team").alias("home_team"),
                            F.col("rolling_avg_adj_pts_scored_home").alias("home_scored_form"),
                            F.col("rolling_avg_adj_pts_allowed_home").alias("home_allowed_form"))
    away_form = snap.select(F.col("team").alias("away_team"),
                            F.col("rolling_avg_adj_pts_scored_away").alias("away_scored_form"),
                            F.col("rolling_avg_adj_pts_allowed_away").alias("away_allowed_form"))
    return (unplayed.join(home_form, on="home_team", how="left")
            .join(away_form, on="away_team", how="left")
            .select("game_id", "commence_time", "home_team", "away_team", "home_scored_form",
                    "home_allowed_form", "away_scored_form", "away_allowed_form"))


def points_quantiles(nfl_games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per team: games, and approximate 50th and 90th percentiles of points scored and allowed.

    Each percentile is a value taken from the data whose rank is within games / `accuracy` of the
    exact rank. The sketches merge map-side, so a team with many games is never gathered in one place.
    """
    sides = team_games(nfl_games).filter(F.col("team").isNotNull())
    scored = F.percentile_approx("points_scored", [0.5, 0.9], accuracy)
    allowed = F.percentile_approx("points_allowed", [0.5, 0.9], accuracy)
    agg = sides.groupBy("team").agg(F.count(F.lit(1)).alias("games"), scored.alias("_s"), allowed.alias("_a"))
    return agg.select(
        "team", "games",
        F.col("_s")[0].alias("p50_points_scored"), F.col("_s")[1].alias("p90_points_scored"),
        F.col("_a")[0].alias("p50_points_allowed"), F.col("_a")[1].alias("p90_points_allowed"))


def snapshot_as_of(nfl_games: DataFrame, as_of: str) -> DataFrame:
    """The football snapshot as it stood at `as_of` (UTC): only games that started before it count.

    A game without a start time counts as later than all others. A repeated game id or malformed kickoff text
    anywhere in `nfl_games` fails the job, as for the current snapshot.
    """
    cleaning.ensure_unique(nfl_games, "game_id", "nfl_games")
    cleaning.ensure_valid_times(nfl_games)
    started = parse_event_time("commence_time") < F.to_timestamp(F.lit(as_of))
    return nfl_features(nfl_games.filter(started), validate=False)
