"""Recent form: per-game totals and rolling means over the previous games at the same venue.

Rolling means run over each (team, venue) history in time order. A plain window partitioned by team
and venue would send one team's whole history to a single task, and one club can play a quarter of all
games. `rolling_mean_before` therefore splits every history into chunks, runs the window per
(team, venue, chunk), and adds the exact contribution of the rows just before each chunk from a small
table of chunk tails. The result equals the single-window answer row for row, with no task holding more
than one chunk of one history. Chunks are cut by row count (`with_row_chunks`): a short history stays
one chunk, and a long one is cut into runs of about a million rows, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.functions.measures import MLB_MIDPOINT, adjustment_factor
from matchup_features.operators.matchups import held_in_memory, venue_label

# Default width of fixed time chunks (`time_chunk`): four weeks.
CHUNK_DAYS = 28
# Default chunk size for row-counted chunks: rows of one (team, venue) history per window task.
CHUNK_ROWS = 1_000_000
# Chunks of undated games start here, after every dated chunk, in game-id order.
_UNDATED_CHUNK_BASE = 1 << 40


def time_chunk(ts: Column | str, game_id: Column | str, days: int = CHUNK_DAYS) -> Column:
    """A chunk number that never decreases along (time with NULLs last, game_id).

    Dated rows fall into fixed windows of `days` days. Undated rows sort after all dated rows by
    game id, so they are split into 128 game-id ranges instead of sharing one chunk.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    g = F.col(game_id) if isinstance(game_id, str) else game_id
    dated = F.floor(F.unix_seconds(t) / F.lit(days * 86400)).cast("bigint")
    undated = F.lit(_UNDATED_CHUNK_BASE) + F.shiftright(g, 56)
    return F.when(t.isNull(), undated).otherwise(dated)


def day_unit(ts: Column | str, game_id: Column | str) -> Column:
    """The calendar day of a row, in history order; undated rows follow in 128 game-id ranges."""
    return time_chunk(ts, game_id, 1)


def row_chunk_table(df: DataFrame, keys: list[str], unit: Column, rows_per_chunk: int = CHUNK_ROWS,
                    name: str = "_chunk") -> DataFrame:
    """One row per (`keys` group, unit) with the chunk number of that unit.

    Rows are counted per (group, unit), those counts are summed in unit order, and a new chunk starts
    every `rows_per_chunk` rows. The table has one row per group and unit, however many rows a unit
    holds.
    """
    counts = df.select(*keys, unit.alias("_unit")).groupBy(*keys, "_unit").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*keys, "_unit", F.floor(
        F.coalesce(F.sum("_n").over(before), F.lit(0)) / F.lit(rows_per_chunk)).cast("bigint").alias(name))


def with_row_chunks(df: DataFrame, keys: list[str], unit: Column, rows_per_chunk: int = CHUNK_ROWS,
                    name: str = "_chunk", table: DataFrame | None = None) -> DataFrame:
    """Add a chunk number that cuts each `keys` group into runs of about `rows_per_chunk` rows.

    `unit` (by default a row's day) must never decrease along the group's order. Chunks are even
    however the rows spread over time and however large one group is; a unit is never split, so a
    chunk can exceed the target by one unit's rows.
    """
    chunks = row_chunk_table(df, keys, unit, rows_per_chunk, name) if table is None else table
    return df.withColumn("_unit", unit).join(chunks, on=keys + ["_unit"], how="inner").drop("_unit")


def rolling_mean_before(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, str],
                        n: int, chunk: Column) -> DataFrame:
    """Add, per output column, the mean of the non-null source values among the up to `n` rows
    before each row of its `keys` group, in `order`. The current row is never included; a NULL value
    still takes one of the `n` places; the mean is NULL when no place holds a value.

    `order` must order the rows of a group strictly, `chunk` must never decrease along `order` within a
    group, and the key columns must be non-null. `values` maps output column to source column.

    The input is read once for the chunk windows and again for the chunk tails; pass a checkpointed or
    stored table when it is expensive to compute.
    """
    chunk_col, rn, cnt, t_idx, carry_k = "_chunk", "_rn", "_cnt", "_t", "_k"
    part = keys + [chunk_col]
    items = list(values.items())

    d = df.withColumn(chunk_col, chunk)
    w = Window.partitionBy(*part).orderBy(*order)
    before = w.rowsBetween(-n, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local_cols = [F.row_number().over(w).alias(rn), F.count(F.lit(1)).over(whole).alias(cnt)]
    for i, (_, src) in enumerate(items):
        local_cols.append(F.sum(src).over(before).alias(f"_ls{i}"))
        local_cols.append(F.count(src).over(before).alias(f"_lc{i}"))
    local = d.select("*", *local_cols)

    # Tail of each chunk: its last min(n, size) rows, numbered along the whole history. The number of
    # tail rows before a chunk locates the rows that precede it.
    tail_pos = F.col(rn) - (F.col(cnt) - F.least(F.col(cnt), F.lit(n)))
    tails = (local.filter(F.col(rn) > F.col(cnt) - n)
             .select(*part, rn, cnt, *[F.col(src).alias(f"_v{i}") for i, (_, src) in enumerate(items)])
             .withColumn(t_idx, F.row_number().over(
                 Window.partitionBy(*keys).orderBy(F.col(chunk_col), F.col(rn))))
             .withColumn("_before", F.col(t_idx) - tail_pos))

    # For each chunk and j = 1..n, the j-th row before the chunk, then running sums over j.
    firsts = (tails.filter(tail_pos == 1)
              .select(*part, "_before", F.explode(F.sequence(F.lit(1), F.lit(n))).alias(carry_k)))
    wanted = firsts.withColumn(t_idx, F.col("_before") - F.col(carry_k) + 1)
    picked = wanted.join(tails.select(*keys, t_idx, *[f"_v{i}" for i in range(len(items))]),
                         on=keys + [t_idx], how="left")
    upto = Window.partitionBy(*part).orderBy(carry_k).rowsBetween(Window.unboundedPreceding, 0)
    carry = picked.select(*part, carry_k, *[
        c for i in range(len(items))
        for c in (F.sum(f"_v{i}").over(upto).alias(f"_cs{i}"), F.count(f"_v{i}").over(upto).alias(f"_cc{i}"))
    ])

    # The first rows of a chunk take the remaining places from the rows before the chunk.
    need = F.when(F.col(rn) <= n, F.lit(n) - F.col(rn) + 1)
    joined = local.withColumn(carry_k, need).join(carry, on=part + [carry_k], how="left")
    out = joined
    for i, (name, _) in enumerate(items):
        total = F.coalesce(F.col(f"_ls{i}"), F.lit(0)) + F.coalesce(F.col(f"_cs{i}"), F.lit(0))
        count = F.coalesce(F.col(f"_lc{i}"), F.lit(0)) + F.coalesce(F.col(f"_cc{i}"), F.lit(0))
        out = out.withColumn(name, F.when(count > 0, total.cast("double") / count))
    return out.select(*df.columns, *[name for name, _ in items])


def history_position(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
                     name: str = "position") -> DataFrame:
    """Number each row 1, 2, ... along `order` within its `keys` group, as a sort would.

    Rows are numbered within their chunk, and the sizes of the earlier chunks of the group are added
    from a table with one row per (group, chunk), so no task sorts a whole group.
    """
    chunk_col = "_chunk"
    d = df.withColumn(chunk_col, chunk)
    local = d.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, chunk_col).orderBy(*order)))
    sizes = d.groupBy(*keys, chunk_col).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, chunk_col, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off"))
    return (local.join(offsets, on=keys + [chunk_col], how="inner")
            .select(*df.columns, (F.col("_off") + F.col("_rn")).alias(name)))


def rolling_mean_single_window(df: DataFrame, keys: list[str], order: list[Column],
                               values: dict[str, str], n: int) -> DataFrame:
    """The same means from one window per key group.

    One group is one task, so this suits only groups known to be small.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-n, -1)
    return df.select("*", *[F.avg(src).over(w).alias(name) for name, src in values.items()])


def recent_rows(df: DataFrame, keys: list[str], order: list[Column], n: int, known: Column, spread: int) -> DataFrame:
    """The rows of each history that its latest values and latest mean over `n` rows can depend on.

    These are the last n + 1 rows, every row from the last but one `known` row on, and the latest dated row. A row
    left out stays unneeded however many rows are added later, so the result can be kept instead of the
    history. Each history is first thinned out in `spread` parts, so that none is sorted whole in one task.
    """
    def thinned(rows: DataFrame, *part: str | Column) -> DataFrame:
        newest_first = Window.partitionBy(*part).orderBy(*[c.desc() for c in order])
        later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
        numbered = rows.select("*", F.row_number().over(newest_first).alias("_place"),
                               F.count(F.when(known, 1)).over(later).alias("_known"),
                               F.count("commence_time").over(later).alias("_dated"))
        return numbered.filter((F.col("_place") <= n + 1) | (F.col("_known") < 2)
                               | (F.col("commence_time").isNotNull() & (F.col("_dated") == 0))).select(*rows.columns)

    return thinned(thinned(df, *keys, F.pmod(F.hash("game_id"), F.lit(spread))), *keys)


# --- Baseball -------------------------------------------------------------------------------------

BATTING_TOTALS = {
    "total_adj_hits": "hits",
    "total_adj_homers": "home_runs",
    "total_adj_walks": "walks",
    "total_adj_strikeouts": "strikeouts",
}
BATTING_FORM = {f"rolling_avg_{total[len('total_'):]}": total for total in BATTING_TOTALS}


def opponent_of(team: Column, home: Column, away: Column) -> Column:
    """The other side of the game when `team` is one of its sides, else NULL."""
    return F.when(team == home, away).when(team == away, home)


def team_game_sums(clean_batting: DataFrame, mlb_games: DataFrame) -> DataFrame:
    """Batting sums per (game_id, team) with the game's sides and the `opponent` faced.

    Lines whose game is missing or has an unresolved side are dropped. Lines are summed first, as exact
    integers, so the game join reads one row per team-game instead of every line.
    """
    sums = clean_batting.groupBy("game_id", "team").agg(*[F.sum(src).alias(src) for src in BATTING_TOTALS.values()])
    games = mlb_games.select("game_id", "commence_time", "home_team", "away_team").filter(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    return sums.join(games, on="game_id", how="inner").withColumn(
        "opponent", opponent_of(F.col("team"), F.col("home_team"), F.col("away_team")))


def adjusted_totals(sums: DataFrame, midpoint: float = MLB_MIDPOINT) -> DataFrame:
    """Team-game sums scaled by the opponent's `pitching_rank` and labelled 'Home' or 'Away'.

    A team named on both sides of a game meets itself twice, so its sums count twice. An unknown or
    unranked opponent gives totals of 0.0.
    """
    team, home, away = F.col("team"), F.col("home_team"), F.col("away_team")
    copies = F.when((team == home) & (team == away), F.lit(2)).otherwise(F.lit(1))
    factor = adjustment_factor("pitching_rank", midpoint)
    return sums.select(
        "game_id", "team", "home_team", "away_team", "commence_time",
        *[F.coalesce(F.col(src) * copies * factor, F.lit(0.0)).alias(out) for out, src in BATTING_TOTALS.items()],
        venue_label(team, home).alias("location"),
    )


def team_game_totals(clean_batting: DataFrame, mlb_games: DataFrame, pitching_ranks: DataFrame,
                     midpoint: float = MLB_MIDPOINT) -> DataFrame:
    """Opponent-adjusted batting totals per (game_id, team), labelled 'Home' or 'Away'.

    A line's adjustment factor depends only on its game and team, so it applies to the team-game's sums.
    """
    return adjusted_totals(attach_pitching_rank(team_game_sums(clean_batting, mlb_games), pitching_ranks), midpoint)


def attach_opponent(clean_batting: DataFrame, mlb_games: DataFrame) -> DataFrame:
    """Batting lines with their game's sides and the opponent faced (NULL when the club is neither side).

    A line of a club named on both sides of its game meets itself twice, so it appears twice.
    """
    games = mlb_games.select("game_id", "home_team", "away_team")
    joined = clean_batting.join(held_in_memory(games), on="game_id", how="left")
    team, home, away = F.col("team"), F.col("home_team"), F.col("away_team")
    both = (team == home) & (team == away)
    copies = F.explode(F.when(both, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))))
    return (joined.select("*", copies.alias("_copy")).drop("_copy")
            .withColumn("opponent", opponent_of(team, home, away)))


def attach_pitching_rank(lines: DataFrame, pitching_ranks: DataFrame) -> DataFrame:
    """Lines with the opponent's pitching rank (NULL for an unknown or unranked opponent).

    The rank table has at most one row per club code plus the unknown club, so it is broadcast.
    """
    ranks = F.broadcast(pitching_ranks.select(F.col("team").alias("opponent"), "pitching_rank"))
    return lines.join(ranks, on="opponent", how="left")


def adjust_batting(clean_batting: DataFrame, mlb_games: DataFrame, pitching_ranks: DataFrame,
                   midpoint: float = MLB_MIDPOINT) -> DataFrame:
    """Every batting line scaled by its opponent's pitching strength; NULL when the factor is."""
    lines = attach_pitching_rank(attach_opponent(clean_batting, mlb_games), pitching_ranks)
    factor = adjustment_factor("pitching_rank", midpoint)
    return lines.select(
        "game_id", "team", "opponent", "pitching_rank",
        (F.col("hits") * factor).alias("adj_hits"),
        (F.col("home_runs") * factor).alias("adj_home_runs"),
        (F.col("walks") * factor).alias("adj_walks"),
        (F.col("strikeouts") * factor).alias("adj_strikeouts"),
    )


def mlb_order(ts: str = "commence_time") -> list[Column]:
    """Baseball history order: time with undated games last, then game id."""
    return [F.col(ts).isNull(), F.col(ts), F.col("game_id")]


def rolling_by_history(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, str], n: int,
                       rows_per_chunk: int = CHUNK_ROWS) -> DataFrame:
    """Rolling means over each history, cut into row-counted chunks of its games' days."""
    unit = day_unit("commence_time", "game_id")
    table = row_chunk_table(df, keys, unit, rows_per_chunk, "_history_chunk")
    chunked = with_row_chunks(df, keys, unit, rows_per_chunk, "_history_chunk", table)
    return rolling_mean_before(chunked, keys, order, values, n, F.col("_history_chunk")).drop("_history_chunk")


def rolling_batting_form(totals: DataFrame, n: int = 10, rows_per_chunk: int = CHUNK_ROWS) -> DataFrame:
    """Team-game totals with the mean of each total over the `n` previous games at the same venue."""
    return rolling_by_history(totals, ["team", "location"], mlb_order(), BATTING_FORM, n, rows_per_chunk)


# --- Football -------------------------------------------------------------------------------------

SCORING_FORM = {"rolling_avg_adj_pts_scored": "adj_points_scored", "rolling_avg_adj_pts_allowed": "adj_points_allowed"}


def nfl_order(ts: str = "commence_time") -> list[Column]:
    """Football history order: time with undated games last, then game id, then the home side's row."""
    return [F.col(ts).isNull(), F.col(ts), F.col("game_id"), ~F.col("home_side")]


def rolling_scoring_form(team_games: DataFrame, n: int = 4, rows_per_chunk: int = CHUNK_ROWS) -> DataFrame:
    """Adjusted team-game rows with the mean adjusted points of the `n` previous games at the venue."""
    return rolling_by_history(team_games, ["team", "is_home_game"], nfl_order(), SCORING_FORM, n, rows_per_chunk)


def previous_game(team_games: DataFrame, rows_per_chunk: int = CHUNK_ROWS) -> DataFrame:
    """Adjusted points of each team's previous game at the same venue (NULL for the first game)."""
    return rolling_by_history(
        team_games, ["team", "is_home_game"], nfl_order(),
        {"prev_adj_points_scored": "adj_points_scored",
         "prev_adj_points_allowed": "adj_points_allowed"}, 1, rows_per_chunk)
