"""Matchups: mirror each game into one row per side, and label the side's venue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOME_SIDE = "home_side"


def mirror(df: DataFrame, keep: list[str], sides: dict[str, tuple[str, str]],
           side_flag: str | None = HOME_SIDE) -> DataFrame:
    """Turn each row into two: the home side's view, then the away side's.

    `sides` maps each output column to its (home view, away view) source columns, so roles swap
    simultaneously, e.g. {"team": ("home_team", "away_team"), "opponent": ("away_team", "home_team")}.
    `side_flag`, when given, names a boolean column that is true on the row made from the home side.
    The input is scanned once: both rows come from one generator over a two-element array.
    """
    def view(pick: int) -> Column:
        fields = [F.col(c) for c in keep]
        fields += [F.col(src[pick]).alias(out) for out, src in sides.items()]
        if side_flag is not None:
            fields.append(F.lit(pick == 0).alias(side_flag))
        return F.struct(*fields)

    return df.select(F.inline(F.array(view(0), view(1))))


def project_rename(df: DataFrame, renames: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Select `keep` unchanged plus each `old` column as `new`, all at once.

    The renames are simultaneous, so two columns can swap roles, e.g. {"home_team": "away_team",
    "away_team": "home_team"}.
    """
    return df.select(*[F.col(c) for c in (keep or [])],
                     *[F.col(old).alias(new) for old, new in renames.items()])


def venue_split(df: DataFrame, home: Column) -> tuple[DataFrame, DataFrame]:
    """The rows where `home` holds, and all the others (including rows where it is NULL)."""
    flag = F.coalesce(home, F.lit(False))
    return df.filter(flag), df.filter(~flag)


def held_in_memory(games: DataFrame) -> DataFrame:
    """`games` for a join with their lines: a task keeps its share of the games and streams the lines past them.

    There are many lines to a game. Sorting both sides, as Spark does by default, takes memory for every line.
    """
    return games.hint("shuffle_hash")


def opponent_map(mlb_games: DataFrame) -> DataFrame:
    """Two (game_id, team, opponent) rows per baseball game; NULL names are kept."""
    return mirror(mlb_games, ["game_id"],
                  {"team": ("home_team", "away_team"), "opponent": ("away_team", "home_team")},
                  side_flag=None)


def team_game_scores(nfl_games: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Two rows per football game with points scored and allowed from each side's view.

    The game's home team and a flag for the row made from the home side are carried along, so the
    venue of each row can be decided without looking the game up again.
    """
    keep = ["game_id", "commence_time"] + list(extra or [])
    return mirror(
        nfl_games.withColumn("_home_team", F.col("home_team")),
        keep + ["_home_team"],
        {
            "team": ("home_team", "away_team"),
            "opponent": ("away_team", "home_team"),
            "points_scored": ("home_score", "away_score"),
            "points_allowed": ("away_score", "home_score"),
        },
    ).withColumnRenamed("_home_team", "game_home_team")


def is_home(team: Column | str, home_team: Column | str) -> Column:
    """True when the row's team is the game's home team; false otherwise, including for NULLs."""
    t = F.col(team) if isinstance(team, str) else team
    h = F.col(home_team) if isinstance(home_team, str) else home_team
    return F.coalesce(t == h, F.lit(False))


def venue_label(team: Column | str, home_team: Column | str) -> Column:
    """'Home' when the team is the game's home team, otherwise 'Away' (also when either is NULL)."""
    return F.when(is_home(team, home_team), F.lit("Home")).otherwise(F.lit("Away"))
