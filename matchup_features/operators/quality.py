"""Data-quality reports over the raw tables: what the feature jobs silently drop, merge or repeat.

Each report is a plain aggregation or join, so it scales with the tables: distinct-value reports are
partially aggregated before the shuffle, and line-level reports join on the game key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchup_features.functions.names import MLB_ALIASES, mlb_team, nfl_name_known, nfl_team, strip_name
from matchup_features.operators.cleaning import BATTING_COUNTS, duplicate_keys
from matchup_features.operators.matchups import held_in_memory

# Batting lines that one task compares to find repeated ones.
LINES_PER_TASK = 1_000_000


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def name_cells(columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """Every non-null cell of the given team-name columns as one `raw` column."""
    return _stack([df.select(F.col(c).alias("raw")) for df, c in columns]).filter(F.col("raw").isNotNull())


def name_counts(columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct raw names over the given columns with the number of cells holding each."""
    return name_cells(columns).groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))


def stripped_names(columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """Each distinct raw name with its whitespace-stripped form."""
    return name_cells(columns).distinct().select("raw", strip_name("raw").alias("stripped"))


def mlb_name_resolution(columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """Each distinct raw baseball name, the club code it resolves to (or NULL) and its cell count."""
    counts = name_counts(columns)
    return counts.select("raw", mlb_team("raw").alias("team"), "rows")


def nfl_name_resolution(columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """Each distinct raw football name, the team it resolves to and its cell count."""
    counts = name_counts(columns)
    return counts.select("raw", nfl_team("raw").alias("team"), "rows")


def unmapped_names(sources: list[tuple[str, DataFrame, str, Column]]) -> DataFrame:
    """Raw names that resolve to no team, per source table, with how often each occurs.

    Each source is (table name, DataFrame, name column, predicate over `raw` telling a known name).
    All cells are counted in one aggregation keyed by (source, raw); the name checks then run once
    per distinct value.
    """
    cells = _stack([df.select(F.lit(name).alias("source"), F.col(c).alias("raw"))
                    for name, df, c, _ in sources]).filter(F.col("raw").isNotNull())
    counts = cells.groupBy("source", "raw").agg(F.count(F.lit(1)).alias("occurrences"))
    known = F.lit(False)
    for name, _, _, check in reversed(sources):
        known = F.when(F.col("source") == F.lit(name), check).otherwise(known)
    return counts.filter(~known)


def suggest_aliases(games: DataFrame, batter_stats: DataFrame) -> DataFrame:
    """The likely club behind every baseball spelling that the alias table lacks.

    A name appears in a game as one of its sides or on one of its batting lines. `suggested_team` is the club
    that appears in most of the name's games (`shared_games` of `games`), the first code on ties, and NULL if none
    ever does.
    """
    sides = games.select("game_id", F.explode(F.array("home_team", "away_team")).alias("raw"))
    lines = batter_stats.select("game_id", F.col("team").alias("raw")).filter(F.col("game_id").isNotNull())

    def appearances(cells: DataFrame) -> DataFrame:
        # All spellings of a club count as the club, so few distinct rows are left to shuffle.
        named = cells.filter(F.col("raw").isNotNull()).select("game_id", mlb_team("raw").alias("club"), "raw")
        return named.select("game_id", "club", F.when(F.col("club").isNull(), strip_name("raw")).alias("name")).distinct()

    played = appearances(lines).join(games.select("game_id"), "game_id", "left_semi")
    found = appearances(sides).unionByName(played)
    clubs = (found.filter(F.col("club").isNotNull()).groupBy("game_id")
             .agg(F.collect_set("club").alias("clubs")))
    names = found.filter(F.col("name").isNotNull()).select("game_id", "name").distinct()
    # The NULL entry stands for the game itself, so it counts all of a name's games.
    entries = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("clubs", F.array().cast("array<string>")))
    shared = (names.join(clubs, "game_id", "left").select("name", F.explode(entries).alias("club"))
              .groupBy("name", "club").agg(F.count(F.lit(1)).alias("n")))
    most = F.min(F.when(F.col("club").isNotNull(), F.struct((-F.col("n")).alias("less"), "club")))
    return (shared.groupBy("name").agg(F.max(F.when(F.col("club").isNull(), F.col("n"))).alias("games"), most.alias("best"))
            .select("name", "games", F.col("best.club").alias("suggested_team"),
                    F.coalesce(-F.col("best.less"), F.lit(0).cast("bigint")).alias("shared_games")))


def mlb_name_known() -> Column:
    return strip_name("raw").isin(list(MLB_ALIASES))


def nfl_known() -> Column:
    return nfl_name_known("raw")


def orphan_lines(batter_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Batting lines whose game id is NULL or names no game, rows unchanged.

    Lines without a game id can never match, so they bypass the join instead of all hashing to one
    shuffle partition.
    """
    missing = batter_stats.filter(F.col("game_id").isNull())
    unknown = batter_stats.filter(F.col("game_id").isNotNull()).join(
        games.select("game_id"), on="game_id", how="left_anti")
    return unknown.unionByName(missing)


def games_without_lines(games: DataFrame, batter_stats: DataFrame) -> DataFrame:
    """Games that no batting line names.

    The line side is reduced to distinct game ids first (map-side), so a game id carried by a large
    share of the lines costs one row in the join.
    """
    ids = batter_stats.select("game_id").filter(F.col("game_id").isNotNull()).distinct()
    return games.join(ids, on="game_id", how="left_anti")


def lines_wrong_team(batter_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Batting lines of a resolved club that is neither side of the (existing) game they name."""
    g = games.select("game_id", mlb_team("home_team").alias("home_team"),
                     mlb_team("away_team").alias("away_team"))
    lines = batter_stats.select("game_id", F.col("team").alias("raw_team"), mlb_team("team").alias("team"))
    joined = lines.filter(F.col("team").isNotNull()).join(held_in_memory(g), on="game_id", how="inner")
    on_side = F.coalesce(F.col("team") == F.col("home_team"), F.lit(False)) | \
        F.coalesce(F.col("team") == F.col("away_team"), F.lit(False))
    return joined.filter(~on_side).select("game_id", "raw_team", "team", "home_team", "away_team")


def same_team_games(games: DataFrame, nfl_games: DataFrame) -> DataFrame:
    """Games of either league whose two sides resolve to the same non-null team."""
    mlb = games.select(F.lit("mlb").alias("league"), "game_id",
                       mlb_team("home_team").alias("h"), mlb_team("away_team").alias("a"))
    nfl = nfl_games.select(F.lit("nfl").alias("league"), "game_id",
                           nfl_team("home_team").alias("h"), nfl_team("away_team").alias("a"))
    both = mlb.unionByName(nfl)
    return both.filter(F.col("h").isNotNull() & (F.col("h") == F.col("a"))) \
        .select("league", "game_id", F.col("h").alias("team"))


def undated_games(games: DataFrame, nfl_games: DataFrame) -> DataFrame:
    """Games without a usable start time; `completed` tells football games with both scores."""
    mlb = games.filter(F.col("commence_time").isNull()).select(
        F.lit("mlb").alias("league"), "game_id", F.lit(None).cast("boolean").alias("completed"))
    text = F.col("commence_time")
    nfl = nfl_games.filter(text.isNull() | (text == F.lit(""))).select(
        F.lit("nfl").alias("league"), "game_id",
        (F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).alias("completed"))
    return mlb.unionByName(nfl)


def repeated_rows(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Each distinct row (NULLs matching NULLs) that occurs more than once, with its copies.

    A task keeps every distinct row that it meets in memory. Give `rows_per_task` for tables where most rows are
    distinct: the larger the table, the more tasks share it.
    """
    if rows_per_task is not None:
        least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(max(-(-df.count() // rows_per_task), least), *df.columns)
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def duplicate_game_ids(games: DataFrame, nfl_games: DataFrame) -> DataFrame:
    """Game ids that occur in more than one row of their league's games table."""
    return (duplicate_keys(games).select(F.lit("mlb").alias("league"), "game_id", "copies")
            .unionByName(duplicate_keys(nfl_games).select(F.lit("nfl").alias("league"), "game_id", "copies")))


def quarantine_reasons(batter_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Every batting line with the first rule it breaks, or a NULL reason for a clean line.

    Rules, in order: 'no_game' (NULL or unknown game id), 'unknown_team' (NULL or unresolved club),
    'not_in_game' (the club is neither side of the game), 'missing_stat' (a NULL count).
    """
    g = games.select("game_id", mlb_team("home_team").alias("_home"), mlb_team("away_team").alias("_away"),
                     F.lit(True).alias("_game"))
    # Lines without a game id match nothing; keeping them out of the join spreads them over all tasks.
    keyed = batter_stats.filter(F.col("game_id").isNotNull()).join(held_in_memory(g), on="game_id", how="left")
    keyless = batter_stats.filter(F.col("game_id").isNull())
    joined = keyed.unionByName(keyless, allowMissingColumns=True)
    team = mlb_team("team")
    on_side = F.coalesce(team == F.col("_home"), F.lit(False)) | F.coalesce(team == F.col("_away"), F.lit(False))
    missing_stat = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in BATTING_COUNTS])
    reason = (F.when(F.col("_game").isNull(), F.lit("no_game"))
              .when(team.isNull(), F.lit("unknown_team"))
              .when(~on_side, F.lit("not_in_game"))
              .when(missing_stat, F.lit("missing_stat")))
    return joined.select(*batter_stats.columns, reason.alias("reason"))

