"""The snapshot streams end equal to the batch snapshots, across restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from fixtures import MLB_BATTING, MLB_GAMES, MLB_PITCHING, NFL, mlb_tables, nfl_table

from matchup_features.plans import baseball, football
from matchup_features.sources import snapshots
from matchup_features.streaming import snapshots as live

GAMES_ARROW = pa.schema([("game_id", pa.int64()), ("commence_time", pa.timestamp("us", tz="UTC")),
                         ("home_team", pa.string()), ("away_team", pa.string())])
BATTING_ARROW = pa.schema([("game_id", pa.int64()), ("team", pa.string())]
                          + [(c, pa.int64()) for c in ["at_bats", "hits", "home_runs", "walks", "strikeouts"]])
PITCHING_ARROW = pa.schema([("team", pa.string()), ("earned_runs", pa.int64()),
                            ("innings_pitched", pa.float64())])
NFL_ARROW = pa.schema([("game_id", pa.int64()), ("commence_time", pa.string()), ("home_team", pa.string()),
                       ("away_team", pa.string()), ("home_score", pa.int64()), ("away_score", pa.int64())])


def _drop(folder: str, name: str, rows: list[tuple], schema: pa.Schema) -> None:
    """Deliver one file of rows to a source folder, after every file delivered before it."""
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    pq.write_table(pa.table({f.name: list(c) for f, c in zip(schema, columns)}, schema=schema),
                   os.path.join(folder, name))
    time.sleep(0.02)


def _games(rows):
    return [(g, None if t is None else dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc), h, a)
            for g, t, h, a in rows]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_baseball_stream_survives_restart(spark, tmp_path):
    src = {k: str(tmp_path / k) for k in ("games", "batting", "pitching")}
    work = live.WorkFolder(str(tmp_path / "work"))
    # First wave: box scores arrive before their games, and the newest game arrives first.
    _drop(src["batting"], "b1.parquet", MLB_BATTING[:6], BATTING_ARROW)
    _drop(src["games"], "g1.parquet", _games(MLB_GAMES[4:]), GAMES_ARROW)
    _drop(src["pitching"], "p1.parquet", MLB_PITCHING[:2], PITCHING_ARROW)
    _drop(src["games"], "g2.parquet", _games(MLB_GAMES[:2]), GAMES_ARROW)

    def run():
        q = live.start_baseball_stream(
            spark, live.StreamSource(src["games"]), live.StreamSource(src["batting"]),
            live.StreamSource(src["pitching"]), work, available_now=True, max_files_per_trigger=1)
        q.awaitTermination()

    run()
    # Second wave after a restart from saved progress: late games and the remaining lines.
    _drop(src["games"], "g3.parquet", _games(MLB_GAMES[2:4]), GAMES_ARROW)
    _drop(src["batting"], "b2.parquet", MLB_BATTING[6:], BATTING_ARROW)
    _drop(src["pitching"], "p2.parquet", MLB_PITCHING[2:], PITCHING_ARROW)
    run()

    streamed = snapshots.read_snapshot(spark, work.snapshot)
    expected = baseball.mlb_features(*mlb_tables(spark))
    assert streamed.columns == expected.columns
    assert _sorted(streamed) == _sorted(expected)


def test_football_stream_survives_restart_and_replay(spark, tmp_path):
    src = str(tmp_path / "nfl")
    work = live.WorkFolder(str(tmp_path / "work"))
    _drop(src, "n1.parquet", [NFL[3], NFL[4]], NFL_ARROW)

    def run():
        q = live.start_football_stream(spark, live.StreamSource(src), work, available_now=True,
                                       max_files_per_trigger=1)
        q.awaitTermination()

    run()
    _drop(src, "n2.parquet", [NFL[0], NFL[5]], NFL_ARROW)  # older games arrive late
    _drop(src, "n3.parquet", [NFL[1], NFL[2]], NFL_ARROW)
    run()
    expected = football.nfl_features(nfl_table(spark))
    assert _sorted(snapshots.read_snapshot(spark, work.snapshot)) == _sorted(expected)

    # Replaying an already committed batch changes nothing.
    handle = live.football_batch(work)
    handle(nfl_table(spark, [NFL[3], NFL[4]]), 0)
    assert _sorted(snapshots.read_snapshot(spark, work.snapshot)) == _sorted(expected)


def test_compaction_keeps_every_row_once(spark, tmp_path):
    store = str(tmp_path / "store")
    for batch_id, rows in enumerate([[NFL[0], NFL[1]], [NFL[2]], [NFL[3], NFL[4]]]):
        snapshots.append_batch(nfl_table(spark, rows), store, batch_id)
    record = snapshots.compact(spark, store, nfl_table(spark).schema)
    assert record["version"] == 2 and record["rows"] == 5
    snapshots.append_batch(nfl_table(spark, [NFL[5]]), store, 3)
    # A replay of a compacted batch is recognised and skipped.
    assert snapshots.append_batch(nfl_table(spark, [NFL[0]]), store, 1) is False
    back = snapshots.read_appended(spark, store, nfl_table(spark).schema)
    assert _sorted(back) == _sorted(nfl_table(spark))


def test_stream_compacts_its_store(spark, tmp_path):
    src = str(tmp_path / "nfl")
    work = live.WorkFolder(str(tmp_path / "work"))
    for i, row in enumerate(NFL):
        _drop(src, f"n{i}.parquet", [row], NFL_ARROW)
    handle_every = 2
    q = (spark.readStream.schema(nfl_table(spark).schema).option("maxFilesPerTrigger", "1").parquet(src)
         .writeStream.option("checkpointLocation", work.progress)
         .foreachBatch(live.football_batch(work, compact_every=handle_every))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert os.path.isdir(os.path.join(work.store("nfl_games"), "_compactions"))
    expected = football.nfl_features(nfl_table(spark))
    assert _sorted(snapshots.read_snapshot(spark, work.snapshot)) == _sorted(expected)


def test_late_file_with_an_old_timestamp_is_read(spark, tmp_path):
    src = str(tmp_path / "nfl")
    work = live.WorkFolder(str(tmp_path / "work"))
    _drop(src, "n1.parquet", NFL[:3], NFL_ARROW)

    def run():
        q = live.start_football_stream(spark, live.StreamSource(src), work, available_now=True)
        q.awaitTermination()

    run()
    _drop(src, "n2.parquet", NFL[3:], NFL_ARROW)
    old = time.time() - 400 * 86400
    os.utime(os.path.join(src, "n2.parquet"), (old, old))  # delivered late, stamped a year ago
    run()
    expected = football.nfl_features(nfl_table(spark))
    assert _sorted(snapshots.read_snapshot(spark, work.snapshot)) == _sorted(expected)


def test_baseball_stream_with_compaction_matches_the_batch_snapshot(spark, tmp_path):
    src = {k: str(tmp_path / k) for k in ("games", "batting", "pitching")}
    work = live.WorkFolder(str(tmp_path / "work"))
    for i in range(0, len(MLB_BATTING), 2):
        _drop(src["batting"], f"b{i}.parquet", MLB_BATTING[i:i + 2], BATTING_ARROW)
    for i, p in enumerate(MLB_PITCHING):
        _drop(src["pitching"], f"p{i}.parquet", [p], PITCHING_ARROW)
    _drop(src["games"], "g.parquet", _games(MLB_GAMES), GAMES_ARROW)
    q = live.start_baseball_stream(
        spark, live.StreamSource(src["games"]), live.StreamSource(src["batting"]),
        live.StreamSource(src["pitching"]), work, available_now=True, max_files_per_trigger=1,
        compact_every=2)
    q.awaitTermination()
    assert os.path.isdir(os.path.join(work.store("batting"), "_compactions"))
    pitching = snapshots.read_appended(spark, work.store("pitching"), live.PITCHING_SUMS)
    assert pitching.count() <= 3 + 2  # compacted to one row per club, plus batches after it
    expected = baseball.mlb_features(*mlb_tables(spark))
    assert _sorted(snapshots.read_snapshot(spark, work.snapshot)) == _sorted(expected)


def test_stream_fails_on_a_repeated_game_id(spark, tmp_path):
    import pytest
    from pyspark.errors import StreamingQueryException
    src = str(tmp_path / "nfl")
    work = live.WorkFolder(str(tmp_path / "work"))
    _drop(src, "n1.parquet", NFL[:3], NFL_ARROW)
    _drop(src, "n2.parquet", [NFL[0]], NFL_ARROW)
    q = live.start_football_stream(spark, live.StreamSource(src), work, available_now=True,
                                   max_files_per_trigger=1)
    with pytest.raises(StreamingQueryException, match="occurs 2 times"):
        q.awaitTermination()
    # The snapshot published before the repeat arrived is still the latest one.
    assert snapshots.read_snapshot(spark, work.snapshot).count() > 0


def test_corrected_rows_take_the_place_of_a_rejected_batch(spark, tmp_path):
    import pytest

    from matchup_features.operators.cleaning import DuplicateKeyError
    work = live.WorkFolder(str(tmp_path / "nfl"))
    handle = live.football_batch(work)
    handle(nfl_table(spark, NFL[:2]), 0)
    with pytest.raises(DuplicateKeyError):
        handle(nfl_table(spark, [NFL[0], NFL[3]]), 1)
    handle(nfl_table(spark, NFL[2:]), 1)
    assert _sorted(snapshots.read_snapshot(spark, work.snapshot)) == _sorted(football.nfl_features(nfl_table(spark)))

    work = live.WorkFolder(str(tmp_path / "mlb"))
    handle = live.baseball_batch(work)

    def batch(games=(), batting=(), pitching=()):
        parts = dict(zip(("games", "batter_stats", "pitcher_stats"), mlb_tables(spark, games, batting, pitching)))
        fields = live._union_fields(*[t.schema for t in parts.values()])
        tagged = [live._tagged(t, name, fields) for name, t in parts.items()]
        return tagged[0].unionByName(tagged[1]).unionByName(tagged[2])

    handle(batch(MLB_GAMES[:3], MLB_BATTING[:5], MLB_PITCHING), 0)
    with pytest.raises(DuplicateKeyError):
        handle(batch([MLB_GAMES[1], MLB_GAMES[4]], MLB_BATTING[5:]), 1)
    handle(batch(MLB_GAMES[3:], MLB_BATTING[5:]), 1)
    assert _sorted(snapshots.read_snapshot(spark, work.snapshot)) == _sorted(baseball.mlb_features(*mlb_tables(spark)))
