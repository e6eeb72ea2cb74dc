"""Keep the feature snapshots current as source rows arrive, with Structured Streaming.

Each league runs one streaming query over its source tables, read as file streams in arrival order.
Every micro-batch is handled by `foreachBatch`:

1. a batch that repeats a game id is rejected before anything is stored, so that corrected rows can take its place;
   the others are appended to the league's input store, each table committed under the batch id, so a batch replayed
   after a restart is recognised and never counted twice;
2. every `COMPACT_EVERY` batches the stores are compacted into one folder each, so reading them never
   has to open thousands of small batch folders;
3. the batch's team-games join the recent ones, of which a few per team and venue are kept;
4. the snapshot is computed from the recent team-games and published as a new snapshot version.

A batch reads the history only to look up its own game ids. Team strength, which covers the whole history,
comes from sums per team and is applied last, because a single new line can change every rank and so every
adjusted value. Nothing is dropped for lateness: a game loaded weeks after later games, or a box score
that arrives before its game, takes its place among the recent team-games if it belongs there.

The streaming checkpoint, the stores and the published snapshots live under one work folder, which on a
cluster must be shared by every executor, such as a folder inside `spark.checkpoint.dir`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchup_features.functions.measures import total_innings
from matchup_features.operators import cleaning, form
from matchup_features.plans import baseball, football
from matchup_features.sources import snapshots
from matchup_features.sources.tables import BATTER_STATS, GAMES, NFL_GAMES, PITCHER_STATS

SOURCE = "_source"

BATTING_SUMS = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("team", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in cleaning.BATTING_COUNTS],
])
PITCHING_SUMS = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("earned_runs", T.LongType()),
    T.StructField("innings_pitched", T.DoubleType()),
])


GAME_IDS = T.StructType([T.StructField("game_id", T.LongType())])
SCORING_SUMS = T.StructType([
    T.StructField("team", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("games", "points_scored", "points_allowed")],
])


@dataclass(frozen=True)
class StreamSource:
    """A folder of Parquet files fed over time; `glob` picks the table's files inside it."""

    folder: str
    glob: str | None = None


@dataclass(frozen=True)
class WorkFolder:
    """Where one league's stream keeps its progress, its input store and its snapshots."""

    root: str

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    def store(self, table: str) -> str:
        return f"{self.root}/store/{table}"

    @property
    def recent(self) -> str:
        return f"{self.root}/recent"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/snapshot"


# Files are never skipped for their age: by default the file source ignores files modified more than a
# week before the newest file it has seen, which would drop late deliveries that keep old timestamps.
MAX_FILE_AGE = "100000d"


def _read_stream(spark: SparkSession, source: StreamSource, schema: T.StructType,
                 max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source.folder)


def _tagged(df: DataFrame, name: str, fields: list[T.StructField]) -> DataFrame:
    present = set(df.columns)
    return df.select(F.lit(name).alias(SOURCE), *[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in fields])


def _union_fields(*schemas: T.StructType) -> list[T.StructField]:
    fields: dict[str, T.StructField] = {}
    for schema in schemas:
        for f in schema.fields:
            fields.setdefault(f.name, f)
    return list(fields.values())


def _spread(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _replace_recent(recent: DataFrame, work: WorkFolder) -> DataFrame:
    """Store the recent team-games, which are few, and return them as stored."""
    snapshots.write_snapshot(recent.coalesce(1), work.recent)
    return snapshots.read_snapshot(recent.sparkSession, work.recent)


def _earlier_recent(spark: SparkSession, work: WorkFolder) -> DataFrame | None:
    try:
        return snapshots.read_snapshot(spark, work.recent)
    except snapshots.SnapshotNotFound:
        return None


def _reject_repeats(games: DataFrame, work: WorkFolder, table: str, schema: T.StructType, batch_id: int) -> None:
    """Fail if the batch repeats a game id, its own or a stored one. A batch that is stored already has passed."""
    spark = games.sparkSession
    if not snapshots.has_batch(spark, work.store(table), batch_id):
        ids = games.select("game_id")
        known = snapshots.read_appended(spark, work.store(table), schema).select("game_id")
        cleaning.ensure_unique(ids.union(known.join(ids.distinct(), "game_id", "left_semi")), "game_id", table)


# Compact the input stores after every this many micro-batches.
COMPACT_EVERY = 100


def _sum_batting(df: DataFrame) -> DataFrame:
    return df.groupBy("game_id", "team").agg(*[F.sum(c).alias(c) for c in cleaning.BATTING_COUNTS])


def _sum_pitching(df: DataFrame) -> DataFrame:
    return df.groupBy("team").agg(F.sum("earned_runs").alias("earned_runs"),
                                  total_innings("innings_pitched").alias("innings_pitched"))


def _sum_scoring(df: DataFrame) -> DataFrame:
    return df.groupBy("team").agg(*[F.sum(c).alias(c) for c in ("games", "points_scored", "points_allowed")])


def _compact_stores(spark: SparkSession, work: WorkFolder, schemas: dict[str, T.StructType],
                    batch_id: int, every: int) -> None:
    """Compact each store; partial sums are summed again so each (game, club) or team keeps one row."""
    reducers = {"batting": _sum_batting, "pitching": _sum_pitching, "scoring": _sum_scoring}
    if every and batch_id > 0 and batch_id % every == 0:
        for table, schema in schemas.items():
            snapshots.compact(spark, work.store(table), schema, reducers.get(table))


# --- Baseball -------------------------------------------------------------------------------------

def _touched_team_games(spark: SparkSession, work: WorkFolder, ids: DataFrame) -> DataFrame:
    """Sums of the team-games of the given games over everything the store holds."""
    games = snapshots.read_appended(spark, work.store("games"), GAMES).join(ids, "game_id", "left_semi")
    batting = snapshots.read_appended(spark, work.store("batting"), BATTING_SUMS).join(ids, "game_id", "left_semi")
    return form.team_game_sums(batting, cleaning.resolve_mlb_games(games))


def baseball_batch(work: WorkFolder, compact_every: int = COMPACT_EVERY):
    """The `foreachBatch` function of the baseball stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            part = {name: rows.filter(F.col(SOURCE) == name)
                    for name in ("games", "batter_stats", "pitcher_stats")}
            games = part["games"].select(*GAMES.fieldNames())
            lines = cleaning.clean_batting_lines(part["batter_stats"].select(*BATTER_STATS.fieldNames()))
            pitching = cleaning.clean_pitching_lines(part["pitcher_stats"].select(*PITCHER_STATS.fieldNames()))
            _reject_repeats(games, work, "games", GAMES, batch_id)
            snapshots.append_batch(games, work.store("games"), batch_id)
            snapshots.append_batch(_sum_batting(lines), work.store("batting"), batch_id)
            snapshots.append_batch(_sum_pitching(pitching), work.store("pitching"), batch_id)
            _compact_stores(spark, work, {"games": GAMES, "batting": BATTING_SUMS, "pitching": PITCHING_SUMS},
                            batch_id, compact_every)
            ids = games.select("game_id").union(lines.select("game_id")).distinct()
            recent, earlier = _touched_team_games(spark, work, ids), _earlier_recent(spark, work)
            if earlier is not None:
                recent = recent.unionByName(earlier.join(ids, "game_id", "left_anti"))
            recent = _replace_recent(baseball.recent_team_games(recent, _spread(spark)), work)
        finally:
            rows.unpersist()
        totals = snapshots.read_appended(spark, work.store("pitching"), PITCHING_SUMS)
        snapshots.write_snapshot(baseball.features_from_recent(recent, totals), work.snapshot)

    return handle


def start_baseball_stream(spark: SparkSession, games: StreamSource, batter_stats: StreamSource,
                          pitcher_stats: StreamSource, work: WorkFolder, available_now: bool = False,
                          max_files_per_trigger: int | None = None,
                          processing_time: str | None = None,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the baseball snapshot stream. `available_now` processes what is there, then stops."""
    fields = _union_fields(GAMES, BATTER_STATS, PITCHER_STATS)
    stream = (_tagged(_read_stream(spark, games, GAMES, max_files_per_trigger), "games", fields)
              .unionByName(_tagged(_read_stream(spark, batter_stats, BATTER_STATS, max_files_per_trigger),
                                   "batter_stats", fields))
              .unionByName(_tagged(_read_stream(spark, pitcher_stats, PITCHER_STATS, max_files_per_trigger),
                                   "pitcher_stats", fields)))
    return _start(stream, baseball_batch(work, compact_every), work, available_now, processing_time,
                  "mlb-features")


# --- Football -------------------------------------------------------------------------------------

def football_batch(work: WorkFolder, compact_every: int = COMPACT_EVERY):
    """The `foreachBatch` function of the football stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*NFL_GAMES.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            cleaning.ensure_valid_times(cleaning.completed_games(rows))
            sides = football.team_games(rows)
            scored = sides.filter(F.col("team").isNotNull()).withColumn("games", F.lit(1))
            _reject_repeats(rows, work, "nfl_games", GAME_IDS, batch_id)
            snapshots.append_batch(rows.select("game_id"), work.store("nfl_games"), batch_id)
            snapshots.append_batch(_sum_scoring(scored), work.store("scoring"), batch_id)
            _compact_stores(spark, work, {"nfl_games": GAME_IDS, "scoring": SCORING_SUMS}, batch_id, compact_every)
            recent, earlier = sides.withColumn("batch", F.lit(batch_id)), _earlier_recent(spark, work)
            if earlier is not None:
                # A replayed batch takes the place of its own rows.
                recent = recent.unionByName(earlier.filter(F.col("batch") != batch_id))
            recent = _replace_recent(football.recent_team_games(recent, _spread(spark)), work).drop("batch")
        finally:
            rows.unpersist()
        sums = snapshots.read_appended(spark, work.store("scoring"), SCORING_SUMS)
        means = _sum_scoring(sums).select("team", *[
            (F.col(c) / F.col("games")).alias(f"mean_{c}") for c in ("points_scored", "points_allowed")])
        snapshots.write_snapshot(football.features_from_recent(recent, means), work.snapshot)

    return handle


def start_football_stream(spark: SparkSession, nfl_games: StreamSource, work: WorkFolder,
                          available_now: bool = False, max_files_per_trigger: int | None = None,
                          processing_time: str | None = None,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the football snapshot stream. `available_now` processes what is there, then stops."""
    stream = _read_stream(spark, nfl_games, NFL_GAMES, max_files_per_trigger)
    return _start(stream, football_batch(work, compact_every), work, available_now, processing_time,
                  "nfl-features")


def _start(stream: DataFrame, handle, work: WorkFolder, available_now: bool,
           processing_time: str | None, name: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(f"{name}-{abs(hash(work.root)) % 10**8}")
              .option("checkpointLocation", work.progress).foreachBatch(handle))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
