"""Iterated football ratings: scoring margin adjusted for every opponent's own rating.

Each team's rating solves  rating_t = mean_margin_t + mean(rating_opponent over t's games).  The
solution is unique up to one constant per group of teams connected by games, so each group is shifted
to sum to zero.

The game rows are reduced once to a team table (games, mean margin) and an edge table (team, opponent,
games between them); both have at most one row per team or team pair, however many games there are. With
every equation multiplied by its team's games, the system is symmetric, and conjugate gradients scaled by
the number of games solve it in far fewer steps than repeated averaging. Each step is one join of the two
small tables, stored in the session's checkpoint directory, so the plan stays short and a lost executor
recomputes one step.

The solver stops on a bound of the error, not on small steps: in a connected group, the error is at most
the scaled residual times the group's diameter times its number of team-games.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.operators import cleaning, matchups
from matchup_features.sources.workspace import scratch_folder, stored

# Largest error of a rating.
TOLERANCE = 1e-7


class NotConverged(ArithmeticError):
    """The ratings could not be brought within their error bound."""


def rating_inputs(nfl_games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Team table (team, games, mean_margin) and edge table (team, opponent, weight).

    Completed games with both sides resolved; a team named on both sides of a game gets two rows.
    """
    resolved = cleaning.resolve_nfl_games(cleaning.completed_games(nfl_games))
    played = resolved.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    sides = matchups.team_game_scores(played).withColumn(
        "margin", F.col("points_scored") - F.col("points_allowed"))
    teams = sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("games"), F.avg("margin").alias("mean_margin"))
    edges = sides.groupBy("team", "opponent").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return teams, edges


def _with_groups(teams: DataFrame, edges: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Label each team with the smallest name in its connected group; also a bound on the groups' diameter.

    Labels spread along the edges until none changes. A label needs as many rounds as its farthest team is
    games away, so no two teams of a group are further apart than twice the rounds.
    """
    now, rounds, changed = teams.withColumn("group_id", F.col("team")), 0, 1
    while changed:
        known = now.select(F.col("team").alias("opponent"), F.col("group_id").alias("_near"))
        near = edges.join(known, "opponent").groupBy("team").agg(F.min("_near").alias("_near"))
        spread = now.withColumnRenamed("group_id", "_old").join(near, "team").withColumn(
            "group_id", F.least("_old", "_near"))
        rounds += 1
        now = stored(spread.drop("_near"), f"{folder}/groups-{rounds}")
        changed = now.where(F.col("group_id") != F.col("_old")).count()
        now = now.drop("_old")
    return now, 2 * rounds


def solve_ratings(teams: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Ratings for a team table and edge table as built by `rating_inputs`.

    Every rating lies within `tolerance` of the solution, or `NotConverged` is raised. In exact arithmetic
    the solver needs at most one step per team; it is given twice that to make up for rounding.
    """
    folder = scratch_folder(teams.sparkSession, "ratings")
    edges = stored(edges, f"{folder}/edges")
    grouped, diameter = _with_groups(stored(teams, f"{folder}/teams"), edges, folder)
    # left: what is missing from each team's equation, times its games; towards: the direction of the next step.
    state = grouped.select("team", "games", "mean_margin", "group_id", F.lit(0.0).alias("rating"),
                           (F.col("games") * F.col("mean_margin")).alias("left"),
                           F.col("mean_margin").alias("towards"))
    count, rows, error = state.agg(F.count("*"), F.sum("games"),
                                   F.sum(F.col("left") * F.col("left") / F.col("games"))).first()
    steps = 0
    while count and math.sqrt(error) * diameter * rows > tolerance:
        if steps >= 2 * count + 10:
            raise NotConverged(f"ratings are not within {tolerance} after {steps} steps")
        theirs = state.select(F.col("team").alias("opponent"), F.col("towards").alias("_theirs"))
        pulled = edges.join(theirs, "opponent").groupBy("team").agg(
            F.sum(F.col("weight") * F.col("_theirs")).alias("_pulled"))
        steps += 1
        moved = stored(state.join(pulled, "team").withColumn(
            "change", F.col("games") * F.col("towards") - F.col("_pulled")).drop("_pulled"), f"{folder}/step-{steps}")
        along, across, square = moved.agg(
            F.sum(F.col("towards") * F.col("change")), F.sum(F.col("left") * F.col("change") / F.col("games")),
            F.sum(F.col("change") * F.col("change") / F.col("games"))).first()
        if not along > 0:
            break
        length = error / along
        remaining = max(error - 2 * length * across + length * length * square, 0.0)
        left = F.col("left") - length * F.col("change")
        state = moved.select("team", "games", "mean_margin", "group_id",
                             (F.col("rating") + length * F.col("towards")).alias("rating"), left.alias("left"),
                             (left / F.col("games") + remaining / error * F.col("towards")).alias("towards"))
        error = remaining
    centred = state.withColumn(
        "rating", F.col("rating") - F.avg("rating").over(Window.partitionBy("group_id")))
    return centred.select("team", "games", "mean_margin", "rating")


def iterated_ratings(nfl_games: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per team: games, mean scoring margin and opponent-adjusted rating."""
    return solve_ratings(*rating_inputs(nfl_games), tolerance)
