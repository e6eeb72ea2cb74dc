"""What was known before each game day: ranks, form and win chances that no later result can change.

The feature snapshots rank teams over all games, which suits the coming slate but leaks later results into
features of past games. Here every value given to a game rests on games of earlier UTC dates only, so past
games can train and test models.

Games are first reduced to one row per team and game day. Running totals over those days are then carried
forward to each later game day. Windows therefore run over calendar days, however many games a day holds.
Game ids must be unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup_features.operators import cleaning, form, matchups, strength
from matchup_features.plans import baseball, football
from matchup_features.sources.workspace import scratch_folder, stored

DAY = "game_date"
RANKS = ["offensive_rank", "defensive_rank"]
# A team's mean margin counts as if it had also played this many level games.
LEVEL_GAMES = 5
# The model starts as if it had seen this many games that teach nothing: even chances, no effect of strength.
PRIOR_GAMES = 50


def utc_date(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def dated(games: DataFrame) -> DataFrame:
    """Games with a start time, with their UTC date as `game_date`."""
    return games.filter(F.col("commence_time").isNotNull()).withColumn(DAY, utc_date("commence_time"))


def _kept(df: DataFrame, purpose: str) -> DataFrame:
    return stored(df, scratch_folder(df.sparkSession, purpose))


def game_days(dated_games: DataFrame) -> DataFrame:
    """The distinct game dates, numbered from 1 in `day`; `days` is their number. Stored, one row per date."""
    days = dated_games.select(DAY).distinct()
    return _kept(days.select(DAY, F.row_number().over(Window.orderBy(DAY)).alias("day"),
                             F.count(F.lit(1)).over(Window.partitionBy()).alias("days")), "game-days")


def running_totals(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Sum every other column of `daily` over a group's days so far.

    Fractions are added as decimals, so equal totals are equal in any order.
    """
    so_far = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)

    def total(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.DoubleType):
            return F.sum(F.col(field.name).cast("decimal(28,6)")).over(so_far).cast("double")
        return F.sum(field.name).over(so_far)

    return daily.select(DAY, *keys, *[total(f).alias(f.name) for f in daily.schema if f.name not in (DAY, *keys)])


def carried_forward(known: DataFrame, keys: list[str], days: DataFrame) -> DataFrame:
    """For each game day, every group's values from its latest earlier day.

    `known` has at most one row per group and day. A row covers the days after its own, up to and including
    the group's next one, so the result has one row per day and group seen before it.
    """
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    spans = (known.join(days, DAY).withColumn("until", F.coalesce(following, F.col("days")))
             .filter(F.col("day") < F.col("until")))
    covered = spans.withColumn("day", F.explode(F.sequence(F.col("day") + 1, F.col("until")))).drop(DAY, "until", "days")
    return covered.join(days.select(DAY, "day"), "day").drop("day")


def form_before(team_games: DataFrame, venue: str, order: list[Column], values: dict[str, str], n: int,
                days: DataFrame, lengths: Sequence[int] = ()) -> DataFrame:
    """For each game day, the mean of a team's last `n` games at each venue before that day.

    `values` maps output to source columns. A NULL value takes a place among the `n` without counting. Only
    a day's last `n` games can matter later, so the others are left out before days are put in order. With
    `lengths`, none above `n`, each value is the list of its means over that many games.
    """
    latest_first = Window.partitionBy("team", venue, DAY).orderBy(*[c.desc() for c in order])
    recent = team_games.withColumn("back", F.row_number().over(latest_first)).filter(F.col("back") <= n)
    history = Window.partitionBy("team", venue).orderBy(F.col(DAY), F.col("back").desc())

    def mean(value: str, games: int) -> Column:
        return F.avg(value).over(history.rowsBetween(1 - games, 0))

    means = {out: F.array(*[mean(src, k) for k in lengths]) if lengths else mean(src, n) for out, src in values.items()}
    known = (recent.select(DAY, "team", venue, "back", *[column.alias(out) for out, column in means.items()])
             .filter(F.col("back") == 1).drop("back"))
    return carried_forward(known, ["team", venue], days)


@dataclass
class Past:
    """One league's dated games with the ranks and strength-adjusted team-games that form rests on."""

    games: DataFrame
    days: DataFrame
    ranks: DataFrame
    team_games: DataFrame
    stats: dict[str, str]
    order: list[Column]
    venue: str
    at_home: Column

    def form(self, n: int, lengths: Sequence[int] = ()) -> dict[str, DataFrame]:
        """The home form and the away form of every team before each game day, as `form_before` gives them."""
        known = _kept(form_before(self.team_games, self.venue, self.order, self.stats, n, self.days, lengths), "form")
        return {"home": known.filter(self.at_home), "away": known.filter(~self.at_home)}


def side_values(known: DataFrame, side: str, names: dict[str, str]) -> DataFrame:
    return known.select(DAY, F.col("team").alias(f"{side}_team"), *[F.col(src).alias(out) for out, src in names.items()])


def _labelled(past: Past, n: int, upcoming: bool) -> DataFrame:
    """Attach both teams' ranks and venue form as known before the game's day; NULL where nothing was."""
    games = past.games if upcoming else cleaning.completed_games(past.games)
    for side, known in past.form(n).items():
        key = [DAY, f"{side}_team"]
        games = (games.join(side_values(past.ranks, side, {f"{side}_{r}": r for r in RANKS}), key, "left")
                 .join(side_values(known, side, {f"{side}_{s}_form": s for s in past.stats}), key, "left"))
    finished = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    return games.select(
        "game_id", "commence_time", "home_team", "away_team", *([finished.alias("finished")] if upcoming else []),
        *[f"{side}_{r}" for side in ("home", "away") for r in RANKS],
        *[f"{side}_{s}_form" for side in ("home", "away") for s in past.stats],
        home_won().alias("home_won"))


def home_won() -> Column:
    """Whether the home side scored more; NULL when level or a score is missing."""
    home, away = F.col("home_score"), F.col("away_score")
    return F.when(home > away, F.lit(True)).when(home < away, F.lit(False))


# --- Football -------------------------------------------------------------------------------------

def nfl_ranks(nfl_games: DataFrame) -> DataFrame:
    """Each football team's offensive and defensive rank before every game day."""
    games = dated(cleaning.resolve_nfl_games(nfl_games))
    return _nfl_ranks(games, game_days(games))


def _nfl_ranks(games: DataFrame, days: DataFrame) -> DataFrame:
    sides = matchups.team_game_scores(cleaning.completed_games(games), [DAY]).filter(F.col("team").isNotNull())
    daily = sides.groupBy(DAY, "team").agg(F.count(F.lit(1)).alias("games"), F.sum("points_scored").alias("scored"),
                                           F.sum("points_allowed").alias("allowed"))
    known = carried_forward(running_totals(daily, ["team"]), ["team"], days)
    return strength.combine_ranks(known.select(
        DAY, "team", (F.col("scored") / F.col("games")).alias("mean_points_scored"),
        (F.col("allowed") / F.col("games")).alias("mean_points_allowed")), [DAY])


def nfl_past(nfl_games: DataFrame) -> Past:
    games = dated(cleaning.resolve_nfl_games(nfl_games))
    days = game_days(games)
    ranks = _kept(_nfl_ranks(games, days), "nfl-ranks")
    sides = matchups.team_game_scores(cleaning.completed_games(games), [DAY]).filter(F.col("team").isNotNull())
    adjusted = (strength.adjust_points(sides, ranks, by=[DAY])
                .withColumn("is_home_game", matchups.is_home("team", "game_home_team")))
    return Past(games, days, ranks, adjusted, {"scored": "adj_points_scored", "allowed": "adj_points_allowed"},
                form.nfl_order(), "is_home_game", F.col("is_home_game"))


def nfl_labelled_games(nfl_games: DataFrame, n: int = football.ROLLING_GAMES, upcoming: bool = False) -> DataFrame:
    """Every completed, dated football game with its winner and both teams' earlier ranks and form.

    With `upcoming`, games without a result are included, and `finished` tells them apart.
    """
    return _labelled(nfl_past(nfl_games), n, upcoming)


# --- Baseball -------------------------------------------------------------------------------------

def mlb_ranks(games: DataFrame, batter_stats: DataFrame, game_results: DataFrame) -> DataFrame:
    """Each baseball club's batting (offensive) and pitching (defensive) rank before every game day.

    Pitching comes from the results, as pitching lines carry no date. A club with only one kind of record so
    far has NULL for the other rank.
    """
    return _mlb_ranks(games, cleaning.clean_batting_lines(batter_stats), game_results, game_days(dated(games)))


def _mlb_ranks(games: DataFrame, batting: DataFrame, game_results: DataFrame, days: DataFrame) -> DataFrame:
    day_of = dated(games).select("game_id", DAY)
    # Lines are summed per game first, so the join reads one row per club and game.
    per_game = batting.groupBy("game_id", "team").agg(
        *[F.sum(c).alias(c) for c in ("hits", "home_runs", "at_bats")])
    hitting = strength.hitting_totals(per_game.join(day_of, "game_id"), [DAY])
    lines = baseball.pitching_from_results(dated(games), game_results, [DAY])
    pitching = strength.pitching_totals(cleaning.clean_pitching_lines(lines, [DAY]), [DAY])
    offence, defence = (carried_forward(running_totals(daily, ["team"]), ["team"], days) for daily in (hitting, pitching))
    return (strength.hitting_rank(offence, [DAY]).select(DAY, "team", F.col("hitting_rank").alias("offensive_rank"))
            .join(strength.pitching_rank(defence, [DAY])
                  .select(DAY, "team", F.col("pitching_rank").alias("defensive_rank")), [DAY, "team"], "full"))


def mlb_past(games: DataFrame, batter_stats: DataFrame, game_results: DataFrame) -> Past:
    resolved = dated(cleaning.resolve_mlb_games(games))
    days = game_days(resolved)
    batting = cleaning.clean_batting_lines(batter_stats)
    ranks = _kept(_mlb_ranks(games, batting, game_results, days), "mlb-ranks")
    faced = ranks.select(DAY, F.col("team").alias("opponent"), F.col("defensive_rank").alias("pitching_rank"))
    sums = form.team_game_sums(batting, resolved).withColumn(DAY, utc_date("commence_time"))
    totals = form.adjusted_totals(sums.join(faced, [DAY, "opponent"], "left")).withColumn(DAY, utc_date("commence_time"))
    stats = {out.removeprefix("total_adj_"): out for out in form.BATTING_TOTALS}
    return Past(resolved.join(game_results, "game_id", "left"), days, ranks, totals, stats, form.mlb_order(), "location",
                F.col("location") == "Home")


def mlb_labelled_games(games: DataFrame, batter_stats: DataFrame, game_results: DataFrame,
                       n: int = baseball.ROLLING_GAMES, upcoming: bool = False) -> DataFrame:
    """Every finished, dated baseball game with its winner and both clubs' earlier ranks and form.

    With `upcoming`, games without a result are included, and `finished` tells them apart.
    """
    return _labelled(mlb_past(games, batter_stats, game_results), n, upcoming)


# --- Both leagues ---------------------------------------------------------------------------------

def win_probabilities(games: DataFrame) -> DataFrame:
    """The home side's chance to win each dated game of one league, learnt from earlier days only.

    `games` holds resolved team names and both scores, NULL where not known. A game's edge is the difference
    of both teams' mean scoring margins so far. The chance is a straight line in the edge, fitted for each day
    by least squares to all games before it; only running sums are needed, so a fit costs one row per day.
    """
    games = dated(games)
    days = game_days(games)
    sides = matchups.team_game_scores(cleaning.completed_games(games), [DAY]).filter(F.col("team").isNotNull())
    daily = sides.groupBy(DAY, "team").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("points_scored") - F.col("points_allowed")).alias("margin"))
    known = carried_forward(running_totals(daily, ["team"]), ["team"], days)
    margins = _kept(known.select(DAY, "team", (F.col("margin") / (F.col("games") + LEVEL_GAMES)).alias("mean")), "margins")
    for side in ("home", "away"):
        games = games.join(side_values(margins, side, {f"{side}_mean": "mean"}), [DAY, f"{side}_team"], "left")
    edge = F.coalesce("home_mean", F.lit(0.0)) - F.coalesce("away_mean", F.lit(0.0))
    games = _kept(games.select(DAY, "game_id", "commence_time", home_won().alias("home_won"), edge.alias("edge")), "edges")

    x, y = F.col("edge"), F.col("home_won").cast("double")
    fitted = games.filter(F.col("home_won").isNotNull()).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"),
        F.sum(x * y).alias("xy"))
    sums = carried_forward(running_totals(fitted, []), [], days)
    n, sx, sy = F.col("n"), F.col("x"), F.col("y")
    slope = F.coalesce(F.try_divide(F.col("xy") - sx * sy / n, F.col("xx") * (1 + PRIOR_GAMES / n) - sx * sx / n), F.lit(0.0))
    lines = sums.select(DAY, slope.alias("slope"), (sx / n).alias("centre"),
                        ((sy + PRIOR_GAMES / 2) / (n + PRIOR_GAMES)).alias("base"))
    chance = F.col("base") + F.col("slope") * (F.col("edge") - F.col("centre"))
    return games.join(lines, DAY, "left").select(
        "game_id", "commence_time", "home_won",
        F.coalesce(F.greatest(F.lit(0.01), F.least(F.lit(0.99), chance)), F.lit(0.5)).alias("home_win_probability"))
