"""Cleaning steps: resolved names, filled counts, completed games and key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.functions.names import mlb_team, mlb_team_or_unknown, nfl_team
from matchup_features.functions.time import is_malformed, parse_event_time

BATTING_COUNTS = ["at_bats", "hits", "home_runs", "walks", "strikeouts"]


class DuplicateKeyError(ValueError):
    """A table that must have unique keys holds a key more than once."""


class MalformedTimeError(ValueError):
    """An event time is neither missing nor valid ISO-8601 text."""


def clean_batting_lines(batter_stats: DataFrame) -> DataFrame:
    """Batting lines with club codes ('0' for an unresolved or missing club) and every NULL count 0.

    A missing game id also becomes 0, which matches no real game. One row per input row.
    """
    return batter_stats.select(
        F.coalesce(F.col("game_id"), F.lit(0).cast("bigint")).alias("game_id"),
        mlb_team_or_unknown("team").alias("team"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in BATTING_COUNTS],
    )


def clean_pitching_lines(pitcher_stats: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pitching lines with club codes ('0' when unresolved) and missing (NULL or NaN) runs or innings as 0.

    The columns in `keep` pass unchanged.
    """
    return pitcher_stats.select(
        *keep,
        mlb_team_or_unknown("team").alias("team"),
        F.coalesce(F.col("earned_runs"), F.lit(0).cast("bigint")).alias("earned_runs"),
        F.coalesce(F.nanvl("innings_pitched", F.lit(0.0)), F.lit(0.0)).alias("innings_pitched"),
    )


def resolve_mlb_games(games: DataFrame) -> DataFrame:
    """Baseball games with both sides as club codes; unresolved sides stay NULL."""
    return games.select(
        "game_id",
        "commence_time",
        mlb_team("home_team").alias("home_team"),
        mlb_team("away_team").alias("away_team"),
    )


def completed_games(nfl_games: DataFrame) -> DataFrame:
    """Football games with both scores recorded, rows unchanged."""
    return nfl_games.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def incomplete_games(nfl_games: DataFrame) -> DataFrame:
    """Football games missing a score: 'unscored' when both are missing, else 'half_scored'."""
    home_missing = F.col("home_score").isNull()
    away_missing = F.col("away_score").isNull()
    return (nfl_games.filter(home_missing | away_missing)
            .withColumn("status", F.when(home_missing & away_missing, F.lit("unscored"))
                        .otherwise(F.lit("half_scored"))))


def resolve_nfl_games(nfl_games: DataFrame) -> DataFrame:
    """Football games with parsed kickoff times and team names resolved to full names."""
    return nfl_games.select(
        "game_id",
        parse_event_time("commence_time").alias("commence_time"),
        nfl_team("home_team").alias("home_team"),
        nfl_team("away_team").alias("away_team"),
        "home_score",
        "away_score",
    )


def duplicate_keys(df: DataFrame, key: str = "game_id") -> DataFrame:
    """Each non-null key value that occurs in more than one row, with its number of rows."""
    return (df.select(key).filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def ensure_unique(df: DataFrame, key: str = "game_id", what: str = "table") -> None:
    """Fail when `key` repeats in `df`. Runs one aggregation over the key column only."""
    found = duplicate_keys(df, key).limit(1).collect()
    if found:
        row = found[0]
        raise DuplicateKeyError(f"{what}: {key} {row[key]} occurs {row['copies']} times")


def ensure_valid_times(nfl_games: DataFrame, column: str = "commence_time") -> None:
    """Fail when a time text is one that `parse_event_time` fails on. Runs one filtered scan."""
    bad = nfl_games.filter(is_malformed(column)).select("game_id", column).limit(1).collect()
    if bad:
        raise MalformedTimeError(f"game {bad[0]['game_id']}: malformed event time {bad[0][column]!r}")
