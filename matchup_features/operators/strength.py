"""Team strength: season totals, rate statistics and tie-free rankings.

Strength covers the whole history in the tables: there is no date filter, so the rank used to adjust an
old game already reflects later games. Features built from these ranks therefore leak the future when
used to train a model on past games.

Totals are grouped aggregations with map-side partial aggregation, so a club that holds a large share of
all lines costs no more than any other. Rankings run over the per-team result, which has one row per
team; that is the only place a single-partition sort is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.functions.measures import (
    NFL_MIDPOINT,
    adjustment_factor,
    earned_run_average,
    production_score,
    total_innings,
)


def ordinal_rank(metric: Column | str, ascending: bool = True, tie_key: str = "team",
                 by: Sequence[str] = ()) -> Column:
    """Rank 1..n with no ties, apart for each value of `by`: by `metric`, then by `tie_key` ascending, as a double.

    Apply only to a table with one row per team (and `by`): each ranking needs its rows in one sorted partition.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    order = m.asc() if ascending else m.desc()
    return F.row_number().over(Window.partitionBy(*by).orderBy(order, F.col(tie_key).asc())).cast("double")


def pitching_totals(clean_pitching: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per club (and `by`): total earned runs and total innings (innings added as plain numbers)."""
    return clean_pitching.groupBy(*by, "team").agg(
        F.sum("earned_runs").alias("total_er"),
        total_innings("innings_pitched").alias("total_ip"),
    )


def pitching_rank(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clubs ranked by earned run average, lowest first; 0 runs in 0 innings is the best ERA."""
    with_era = totals.withColumn("season_era", earned_run_average("total_er", "total_ip"))
    return with_era.withColumn("pitching_rank", ordinal_rank("season_era", ascending=True, by=by))


def hitting_totals(clean_batting: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per club (and `by`): total hits, home runs and at-bats over all lines, whether or not the game exists."""
    return clean_batting.groupBy(*by, "team").agg(
        F.sum("hits").alias("total_hits"),
        F.sum("home_runs").alias("total_homers"),
        F.sum("at_bats").alias("total_at_bats"),
    )


def hitting_rank(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clubs ranked by production score, highest first."""
    scored = totals.withColumn(
        "production_score", production_score("total_hits", "total_homers", "total_at_bats"))
    return scored.withColumn("hitting_rank", ordinal_rank("production_score", ascending=False, by=by))


def scoring_means(team_games: DataFrame) -> DataFrame:
    """Per non-null team: games played and mean points scored and allowed, both venues together."""
    return (team_games.filter(F.col("team").isNotNull())
            .groupBy("team").agg(
                F.count(F.lit(1)).alias("games"),
                F.avg("points_scored").alias("mean_points_scored"),
                F.avg("points_allowed").alias("mean_points_allowed"),
            ))


def combine_ranks(means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Offensive rank (most points scored first) and defensive rank (fewest allowed first) per team.

    Both ranks come from one per-team table, so no join between them is needed.
    """
    return means.select(
        *by, "team",
        ordinal_rank("mean_points_scored", ascending=False, by=by).alias("offensive_rank"),
        ordinal_rank("mean_points_allowed", ascending=True, by=by).alias("defensive_rank"),
    )


def attach_opponent_ranks(team_games: DataFrame, ranks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Team-game rows with the opponent's offensive and defensive ranks (NULL when unranked)."""
    opponent_ranks = ranks.select(
        *by, F.col("team").alias("opponent"), "offensive_rank", "defensive_rank")
    return team_games.join(opponent_ranks, on=[*by, "opponent"], how="left")


def adjust_points(team_games: DataFrame, ranks: DataFrame, midpoint: float = NFL_MIDPOINT,
                  by: Sequence[str] = ()) -> DataFrame:
    """Attach the opponent's ranks and scale each side's points by the opponent's strength.

    Points scored are scaled by the opponent's defensive rank and points allowed by its offensive rank.
    A NULL or unranked opponent leaves the ranks and adjusted points NULL. Give `ranks` as a stored table: Spark then
    knows its size before the join, and a small one is broadcast instead of shuffling all team-games.
    """
    joined = attach_opponent_ranks(team_games, ranks, by)
    return (joined
            .withColumn("adj_points_scored",
                        F.col("points_scored") * adjustment_factor("defensive_rank", midpoint))
            .withColumn("adj_points_allowed",
                        F.col("points_allowed") * adjustment_factor("offensive_rank", midpoint)))
