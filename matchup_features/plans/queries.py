"""Named queries over a folder of source tables.

Each function takes a Spark session and a folder holding the source tables as Parquet
(`games.parquet`, `batter_stats.parquet`, `pitcher_stats.parquet`, `nfl_games.parquet`) and returns a
lazy DataFrame. Reports present DOUBLE columns rounded to six decimal places, so results do not depend
on the order in which Spark adds floating-point values; the underlying operators keep full precision.
Queries that write tables keep them under the session's warehouse folder, where each run replaces the last;
intermediate tables go to `spark.checkpoint.dir`. On a cluster every executor must reach both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup_features.operators import cleaning, form, matchups, quality, strength
from matchup_features.plans import baseball, football, history, ratings
from matchup_features.sources import snapshots
from matchup_features.sources.tables import GAME_RESULTS, read_parquet_table, read_table, table_path
from matchup_features.sources.workspace import scratch_folder as shared_folder

DECIMALS = 6


def report(df: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """Round every DOUBLE column to `decimals` places; other columns pass unchanged."""
    return df.select(*[
        F.round(F.col(f.name), decimals).alias(f.name) if isinstance(f.dataType, T.DoubleType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def _mlb(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables, "games"), read_table(spark, tables, "batter_stats"),
            read_table(spark, tables, "pitcher_stats"))


def _nfl(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "nfl_games")


# --- Scans ----------------------------------------------------------------------------------------

def scan_games(spark: SparkSession, tables: str) -> DataFrame:
    """The baseball games table with its declared schema, unchanged."""
    return read_table(spark, tables, "games")


def scan_batter_stats(spark: SparkSession, tables: str) -> DataFrame:
    """The baseball batting lines with their declared schema, unchanged."""
    return read_table(spark, tables, "batter_stats")


def scan_pitcher_stats(spark: SparkSession, tables: str) -> DataFrame:
    """The baseball pitching lines with their declared schema, unchanged."""
    return read_table(spark, tables, "pitcher_stats")


def scan_nfl_games(spark: SparkSession, tables: str) -> DataFrame:
    """The football games table with its declared schema, unchanged, unplayed games included."""
    return read_table(spark, tables, "nfl_games")


# --- Names and cleaning ---------------------------------------------------------------------------

def _all_name_columns(spark: SparkSession, tables: str) -> list[tuple[DataFrame, str]]:
    games, batting, pitching = _mlb(spark, tables)
    nfl = _nfl(spark, tables)
    return [(games, "home_team"), (games, "away_team"), (nfl, "home_team"), (nfl, "away_team"),
            (batting, "team"), (pitching, "team")]


def strip_names(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct raw team name of the four tables with its whitespace-stripped form."""
    return quality.stripped_names(_all_name_columns(spark, tables))


def canonicalize_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct raw baseball name, its club code or NULL, and how many cells hold it."""
    games, batting, pitching = _mlb(spark, tables)
    return quality.mlb_name_resolution(
        [(games, "home_team"), (games, "away_team"), (batting, "team"), (pitching, "team")])


def canonicalize_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct raw football name, the team name it resolves to, and how many cells hold it."""
    nfl = _nfl(spark, tables)
    return quality.nfl_name_resolution([(nfl, "home_team"), (nfl, "away_team")])


def fill_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Batting lines with club codes ('0' when unknown) and every missing number as 0."""
    return cleaning.clean_batting_lines(read_table(spark, tables, "batter_stats"))


def parse_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Football kickoff text as timestamps; empty text is missing and bad text fails."""
    from matchup_features.functions.time import parse_event_time as parse
    return _nfl(spark, tables).select("game_id", parse("commence_time").alias("commence_time"))


def completed_games(spark: SparkSession, tables: str) -> DataFrame:
    """Football games with both scores recorded, rows unchanged."""
    return cleaning.completed_games(_nfl(spark, tables))


def incomplete_nfl_games(spark: SparkSession, tables: str) -> DataFrame:
    """Football games the feature job drops for a missing score, unplayed or half-recorded."""
    return cleaning.incomplete_games(_nfl(spark, tables))


# --- Strength -------------------------------------------------------------------------------------

def pitching_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Each club's earned runs and innings over all pitching lines."""
    return report(strength.pitching_totals(cleaning.clean_pitching_lines(read_table(spark, tables, "pitcher_stats"))))


def pitching_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Clubs ranked by earned run average over all pitching lines, best first, without ties."""
    pitching = cleaning.clean_pitching_lines(read_table(spark, tables, "pitcher_stats"))
    return report(strength.pitching_rank(strength.pitching_totals(pitching)))


def hitting_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Each club's hits, home runs and at-bats over all batting lines."""
    return strength.hitting_totals(cleaning.clean_batting_lines(read_table(spark, tables, "batter_stats")))


def hitting_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Clubs ranked by batting production over all lines, best first, without ties."""
    batting = cleaning.clean_batting_lines(read_table(spark, tables, "batter_stats"))
    return report(strength.hitting_rank(strength.hitting_totals(batting)))


def scoring_means(spark: SparkSession, tables: str) -> DataFrame:
    """Each football team's games and mean points scored and allowed over completed games."""
    return report(strength.scoring_means(football.team_games(_nfl(spark, tables))))


def combine_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Each football team's offensive and defensive rank from its mean points."""
    return report(football.stages(_nfl(spark, tables)).ranks)


# --- Matchups and adjustment ----------------------------------------------------------------------

def opponent_map(spark: SparkSession, tables: str) -> DataFrame:
    """Two rows per baseball game pairing each side with its opponent."""
    return matchups.opponent_map(cleaning.resolve_mlb_games(read_table(spark, tables, "games")))


def team_game_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Two rows per completed football game with each side's points scored and allowed."""
    return football.team_games(_nfl(spark, tables)).select(
        "game_id", "commence_time", "team", "opponent", "points_scored", "points_allowed")


def home_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Each football team-game row marked home or away."""
    sides = football.team_games(_nfl(spark, tables))
    return sides.select("game_id", "team", matchups.is_home("team", "game_home_team").alias("is_home_game"))


def adjust_points(spark: SparkSession, tables: str) -> DataFrame:
    """Each football team-game's points scaled by the opponent's defensive and offensive ranks."""
    st = football.stages(_nfl(spark, tables))
    return report(st.adjusted.select(
        "game_id", "commence_time", "team", "opponent", "points_scored", "points_allowed",
        "offensive_rank", "defensive_rank", "adj_points_scored", "adj_points_allowed"))


def adjust_batting(spark: SparkSession, tables: str) -> DataFrame:
    """Each baseball batting line scaled by the opposing pitching staff's rank."""
    st = baseball.stages(*_mlb(spark, tables))
    return report(form.adjust_batting(st.batting, st.games, st.pitching_ranks))


def team_game_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Opponent-adjusted batting per baseball game and club, labelled home or away."""
    return report(baseball.stages(*_mlb(spark, tables)).totals)


# --- Form and snapshots ---------------------------------------------------------------------------

def rolling_batting_form(spark: SparkSession, tables: str) -> DataFrame:
    """Every baseball team-game with its mean adjusted batting over the ten previous games there."""
    rolling = baseball.stages(*_mlb(spark, tables), checkpoint=True).form
    return report(rolling.select(
        "game_id", "team", "home_team", "away_team", "commence_time", *form.BATTING_TOTALS, "location",
        "rolling_avg_adj_hits", "rolling_avg_adj_homers", "rolling_avg_adj_walks",
        "rolling_avg_adj_strikeouts"))


def rolling_scoring_form(spark: SparkSession, tables: str) -> DataFrame:
    """Every football team-game with its mean adjusted points over the four previous games there."""
    rolling = football.stages(_nfl(spark, tables)).form
    return report(rolling.select(
        "game_id", "team", "is_home_game", "commence_time", "adj_points_scored", "adj_points_allowed",
        "rolling_avg_adj_pts_scored", "rolling_avg_adj_pts_allowed"))


def previous_game(spark: SparkSession, tables: str) -> DataFrame:
    """Every football team-game with the adjusted points of the previous game at the same venue."""
    adjusted = football.stages(_nfl(spark, tables)).adjusted.filter(F.col("team").isNotNull())
    return report(form.previous_game(adjusted).select(
        "game_id", "team", "is_home_game", "prev_adj_points_scored", "prev_adj_points_allowed"))


def latest_per_team(spark: SparkSession, tables: str) -> DataFrame:
    """Each football team's latest known value of every feature column, at home and away."""
    rolling = football.stages(_nfl(spark, tables)).form
    return report(football.latest_per_team(rolling).select("team", "is_home_game", *football.LATEST_COLUMNS))


def mlb_latest_per_team(spark: SparkSession, tables: str) -> DataFrame:
    """Each baseball club's latest adjusted totals and rolling form, per club and venue."""
    latest = baseball.latest_per_club(baseball.stages(*_mlb(spark, tables), checkpoint=True).form)
    return report(latest.select(
        "team", "location", "game_id", "home_team", "away_team", "commence_time", *form.BATTING_TOTALS,
        "rolling_avg_adj_hits", "rolling_avg_adj_homers", "rolling_avg_adj_walks",
        "rolling_avg_adj_strikeouts"))


def published(spark: SparkSession, name: str) -> str:
    """Where the named table is kept: a fixed folder in the session's warehouse, so each run replaces the last."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/matchup-features/{name}"


def _written(spark: SparkSession, snapshot: DataFrame, purpose: str) -> DataFrame:
    destination = published(spark, purpose)
    snapshots.write_snapshot(snapshot, destination)
    return report(snapshots.read_snapshot(spark, destination))


def mlb_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build, validate and write the 27-column baseball snapshot; the written table."""
    return _written(spark, baseball.mlb_features(*_mlb(spark, tables)), "mlb-features")


def nfl_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build, validate and write the 25-column football snapshot; the written table."""
    return _written(spark, football.nfl_features(_nfl(spark, tables)), "nfl-features")


def nfl_matchup_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Every unplayed football game with the home team's home form and the away team's away form."""
    return report(football.matchup_preview(_nfl(spark, tables)))


def _results(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet_table(spark, table_path(tables, "game_results"), GAME_RESULTS)


def mlb_matchup_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Every baseball game still to be played with the home club's home form and the away club's away form."""
    games, batting, pitching = _mlb(spark, tables)
    return report(baseball.matchup_preview(games, _results(spark, tables),
                                           baseball.mlb_features(games, batting, pitching)))


def snapshot_as_of(spark: SparkSession, tables: str, as_of: str = "2023-11-15T00:00:00Z") -> DataFrame:
    """The football snapshot as it stood at a given time, for back-testing; nothing is written."""
    return report(football.snapshot_as_of(_nfl(spark, tables), as_of))


def mlb_snapshot_as_of(spark: SparkSession, tables: str, as_of: str = "2023-07-15T00:00:00Z") -> DataFrame:
    """The baseball snapshot as it stood at a given time, for back-testing; nothing is written."""
    games, batting, _ = _mlb(spark, tables)
    return report(baseball.snapshot_as_of(games, batting, _results(spark, tables), as_of))


def point_in_time_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Both leagues' teams ranked as of every game date, from games of earlier dates only."""
    games, batting, _ = _mlb(spark, tables)
    mlb = history.mlb_ranks(games, batting, _results(spark, tables))
    nfl = history.nfl_ranks(_nfl(spark, tables))
    columns = ["league", "game_date", "team", "offensive_rank", "defensive_rank"]
    return (mlb.withColumn("league", F.lit("mlb")).select(*columns)
            .unionByName(nfl.withColumn("league", F.lit("nfl")).select(*columns)))


def mlb_labelled_games(spark: SparkSession, tables: str) -> DataFrame:
    """Every finished baseball game with its winner and both clubs' ranks and form before that day."""
    games, batting, _ = _mlb(spark, tables)
    return report(history.mlb_labelled_games(games, batting, _results(spark, tables)))


def nfl_labelled_games(spark: SparkSession, tables: str) -> DataFrame:
    """Every completed football game with its winner and both teams' ranks and form before that day."""
    return report(history.nfl_labelled_games(_nfl(spark, tables)))


def game_win_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """The home side's chance in every dated game of both leagues, learnt from earlier days only."""
    mlb = (cleaning.resolve_mlb_games(read_table(spark, tables, "games"))
           .join(_results(spark, tables).select("game_id", "home_score", "away_score"), "game_id", "left"))
    nfl = cleaning.resolve_nfl_games(_nfl(spark, tables))
    return (history.win_probabilities(mlb).select(F.lit("mlb").alias("league"), "*")
            .unionByName(history.win_probabilities(nfl).select(F.lit("nfl").alias("league"), "*")))


def nfl_points_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of each football team's points scored and allowed."""
    return football.points_quantiles(_nfl(spark, tables))


def nfl_iterated_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Football ratings from scoring margins adjusted for every opponent's rating."""
    solved = ratings.iterated_ratings(_nfl(spark, tables))
    return solved.withColumn("rating", F.round("rating", DECIMALS + 2))


def win_probability_model(spark: SparkSession, tables: str) -> DataFrame:
    """Home-win probabilities for held-out finished games and for games to come, in both leagues."""
    from matchup_features.plans import prediction
    games, batting, _ = _mlb(spark, tables)
    leagues = {"mlb": history.mlb_labelled_games(games, batting, _results(spark, tables), upcoming=True),
               "nfl": history.nfl_labelled_games(_nfl(spark, tables), upcoming=True)}
    mlb, nfl = (prediction.win_probabilities(known).select(F.lit(league).alias("league"), "*")
                for league, known in leagues.items())
    return report(mlb.unionByName(nfl))


# --- Writes ---------------------------------------------------------------------------------------

def write_features(spark: SparkSession, tables: str) -> DataFrame:
    """Write the football snapshot as a table and read it back."""
    return _written(spark, football.nfl_features(_nfl(spark, tables)), "nfl-snapshot")


def refresh_features(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild and write both league snapshots; one row per league with the rows written."""
    from matchup_features.plans.refresh import refresh_from_tables
    root = published(spark, "snapshots")
    written = refresh_from_tables(spark, tables, {"mlb": f"{root}/mlb", "nfl": f"{root}/nfl"})
    return spark.createDataFrame([(league, rows) for league, rows in written.items()],
                                 "league string, feature_rows bigint")


def batter_stats_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every batting line with its quarantine reason (NULL when clean), written as two tables."""
    from matchup_features.plans.refresh import write_quarantine
    root = published(spark, "batting-quarantine")
    games, batting, _ = _mlb(spark, tables)
    clean, held = write_quarantine(quality.quarantine_reasons(batting, games), f"{root}/clean", f"{root}/held")
    return clean.unionByName(held)


# --- Building blocks ------------------------------------------------------------------------------

def scan_table(spark: SparkSession, tables: str) -> DataFrame:
    """Each source table read through its declared schema: rows and declared columns."""
    from matchup_features.sources.tables import SCHEMAS
    parts = [read_table(spark, tables, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "rows",
                     F.lit(",".join(schema.fieldNames())).alias("columns"))
             for name, schema in SCHEMAS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def project_rename(spark: SparkSession, tables: str) -> DataFrame:
    """The visiting side's view of every completed football game, by simultaneous renaming."""
    return matchups.project_rename(
        cleaning.completed_games(_nfl(spark, tables)),
        {"away_team": "team", "home_team": "opponent", "away_score": "points_scored",
         "home_score": "points_allowed"},
        keep=["game_id", "commence_time"])


def venue_label(spark: SparkSession, tables: str) -> DataFrame:
    """Each baseball team-game labelled 'Home' or 'Away'."""
    return baseball.stages(*_mlb(spark, tables)).totals.select("game_id", "team", "home_team", "location")


def venue_split(spark: SparkSession, tables: str) -> DataFrame:
    """Football team-game rows split into home and away sets; together they hold every row once."""
    sides = football.team_games(_nfl(spark, tables))
    home, away = matchups.venue_split(sides, F.col("team") == F.col("game_home_team"))
    return (home.select("game_id", "team", F.lit("home").alias("venue"))
            .unionByName(away.select("game_id", "team", F.lit("away").alias("venue"))))


def earned_run_average(spark: SparkSession, tables: str) -> DataFrame:
    """Each baseball club's earned run average over all pitching lines."""
    return pitching_rank(spark, tables).select("team", "season_era")


def production_score(spark: SparkSession, tables: str) -> DataFrame:
    """Each baseball club's production score over all batting lines."""
    return hitting_rank(spark, tables).select("team", "production_score")


def attach_opponent(spark: SparkSession, tables: str) -> DataFrame:
    """Each cleaned batting line with the opponent its club faced in that game."""
    st = baseball.stages(*_mlb(spark, tables))
    return form.attach_opponent(st.batting, st.games).select("game_id", "team", "opponent")


def attach_pitching_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Each cleaned batting line with its opponent's pitching rank."""
    st = baseball.stages(*_mlb(spark, tables))
    return report(form.attach_pitching_rank(form.attach_opponent(st.batting, st.games), st.pitching_ranks)
                  .select("game_id", "team", "opponent", "pitching_rank"))


def attach_game(spark: SparkSession, tables: str) -> DataFrame:
    """Each baseball team-game with its game's resolved sides and start time."""
    return baseball.stages(*_mlb(spark, tables)).totals.select(
        "game_id", "team", "home_team", "away_team", "commence_time")


def attach_opponent_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Each football team-game with its opponent's offensive and defensive ranks."""
    st = football.stages(_nfl(spark, tables))
    return strength.attach_opponent_ranks(st.team_games, st.stored_ranks).select(
        "game_id", "team", "opponent", "offensive_rank", "defensive_rank")


def merge_home_away(spark: SparkSession, tables: str) -> DataFrame:
    """The baseball snapshot built by joining each club's latest home and away rows."""
    games, batting, pitching = _mlb(spark, tables)
    cleaning.ensure_unique(games, "game_id", "games")
    latest = baseball.latest_per_club(baseball.stages(games, batting, pitching, checkpoint=True).form)
    return report(baseball.features_from_latest(latest))


def rank_ascending(spark: SparkSession, tables: str) -> DataFrame:
    """Football teams ranked by mean points allowed, fewest first, without ties."""
    st = football.stages(_nfl(spark, tables))
    return report(st.means.join(st.ranks, on="team").select("team", "mean_points_allowed", "defensive_rank"))


def rank_descending(spark: SparkSession, tables: str) -> DataFrame:
    """Football teams ranked by mean points scored, most first, without ties."""
    st = football.stages(_nfl(spark, tables))
    return report(st.means.join(st.ranks, on="team").select("team", "mean_points_scored", "offensive_rank"))


def chronological_order(spark: SparkSession, tables: str) -> DataFrame:
    """Each football team-game's position in its team's history at that venue."""
    rows = football.stages(_nfl(spark, tables)).adjusted.filter(F.col("team").isNotNull())
    keys = ["team", "is_home_game"]
    chunked = form.with_row_chunks(rows, keys, form.day_unit("commence_time", "game_id"))
    return form.history_position(chunked, keys, form.nfl_order(), F.col("_chunk")).select(
        "game_id", "team", "is_home_game", "position")


# --- Streams --------------------------------------------------------------------------------------

def _stream_source(tables: str, name: str):
    from matchup_features.streaming.snapshots import StreamSource
    path = os.path.join(tables, f"{name}.parquet")
    return StreamSource(path) if os.path.isdir(path) else StreamSource(tables, f"{name}.parquet")


def mlb_features_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Run the baseball snapshot stream over the tables until it has caught up; the published snapshot.

    `folder` keeps the stream's progress: a later call with the same folder and tables goes on from there. By
    default the stream starts afresh.
    """
    from matchup_features.streaming import snapshots as live
    work = live.WorkFolder(folder or shared_folder(spark, "mlb-stream"))
    query = live.start_baseball_stream(
        spark, _stream_source(tables, "games"), _stream_source(tables, "batter_stats"),
        _stream_source(tables, "pitcher_stats"), work, available_now=True)
    query.awaitTermination()
    return report(snapshots.read_snapshot(spark, work.snapshot))


def nfl_features_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Run the football snapshot stream over the table until it has caught up; the published snapshot.

    `folder` keeps the stream's progress, as in `mlb_features_stream`.
    """
    from matchup_features.streaming import snapshots as live
    work = live.WorkFolder(folder or shared_folder(spark, "nfl-stream"))
    query = live.start_football_stream(spark, _stream_source(tables, "nfl_games"), work, available_now=True)
    query.awaitTermination()
    return report(snapshots.read_snapshot(spark, work.snapshot))


# --- Data quality ---------------------------------------------------------------------------------

def unmapped_team_names(spark: SparkSession, tables: str) -> DataFrame:
    """Raw team spellings that resolve to no team, per table, with their number of cells."""
    games, batting, pitching = _mlb(spark, tables)
    nfl = _nfl(spark, tables)
    mlb, football_known = quality.mlb_name_known(), quality.nfl_known()
    return quality.unmapped_names([
        ("games", games, "home_team", mlb), ("games", games, "away_team", mlb),
        ("batter_stats", batting, "team", mlb), ("pitcher_stats", pitching, "team", mlb),
        ("nfl_games", nfl, "home_team", football_known), ("nfl_games", nfl, "away_team", football_known),
    ])


def suggest_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """The likely club behind every baseball spelling that the alias table lacks."""
    games, batting, _ = _mlb(spark, tables)
    return quality.suggest_aliases(games, batting)


def orphan_batter_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Batting lines that belong to no known game."""
    games, batting, _ = _mlb(spark, tables)
    return quality.orphan_lines(batting, games)


def games_without_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Baseball games with no batting lines at all."""
    games, batting, _ = _mlb(spark, tables)
    return quality.games_without_lines(games, batting)


def lines_wrong_team(spark: SparkSession, tables: str) -> DataFrame:
    """Batting lines whose club did not play in the game they name."""
    games, batting, _ = _mlb(spark, tables)
    return quality.lines_wrong_team(batting, games)


def same_team_games(spark: SparkSession, tables: str) -> DataFrame:
    """Games of either league whose two sides resolve to the same team."""
    return quality.same_team_games(read_table(spark, tables, "games"), _nfl(spark, tables))


def undated_games(spark: SparkSession, tables: str) -> DataFrame:
    """Games of either league with no usable start time."""
    return quality.undated_games(read_table(spark, tables, "games"), _nfl(spark, tables))


def repeated_batting_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Batting lines that occur more than once, identical in every column, with their copies."""
    return quality.repeated_rows(read_table(spark, tables, "batter_stats"), quality.LINES_PER_TASK)


def repeated_pitching_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Pitching lines that occur more than once, identical in every column, with their copies."""
    return quality.repeated_rows(read_table(spark, tables, "pitcher_stats"))


def duplicate_game_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Game ids that occur more than once in either league's games table."""
    return quality.duplicate_game_ids(read_table(spark, tables, "games"), _nfl(spark, tables))
