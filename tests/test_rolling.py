"""The chunked rolling mean equals one window per group, whatever the chunking and row order."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from matchup_features.operators import form


def _rows(seed: int):
    rng = random.Random(seed)
    out = []
    base = dt.datetime(2020, 1, 1)
    for i in range(600):
        team = rng.choice(["A", "A", "A", "B", "C"])  # one hot group
        venue = rng.choice([True, False])
        ts = None if rng.random() < 0.05 else base + dt.timedelta(days=rng.randint(0, 900), minutes=rng.randint(0, 3))
        game = rng.randint(-2**62, 2**62)
        value = None if rng.random() < 0.1 else float(rng.randint(0, 40))
        out.append((game, team, venue, ts, rng.random() < 0.5, value))
    return out


SCHEMA = "game_id long, team string, is_home_game boolean, commence_time timestamp, home_side boolean, v double"


def _compare(spark, rows, n, chunk_days):
    df = spark.createDataFrame(rows, SCHEMA)
    keys = ["team", "is_home_game"]
    chunked = form.rolling_mean_before(df, keys, form.nfl_order(), {"m": "v"}, n,
                                       form.time_chunk("commence_time", "game_id", chunk_days))
    single = form.rolling_mean_single_window(df, keys, form.nfl_order(), {"m": "v"}, n)
    a = {(r.game_id, r.team, r.is_home_game, r.home_side): r.m for r in chunked.collect()}
    b = {(r.game_id, r.team, r.is_home_game, r.home_side): r.m for r in single.collect()}
    assert a.keys() == b.keys()
    for k in a:
        if b[k] is None:
            assert a[k] is None, k
        else:
            assert a[k] is not None and abs(a[k] - b[k]) < 1e-9, k


@pytest.mark.parametrize("n,chunk_days", [(1, 1), (4, 3), (10, 7), (10, 28), (4, 10000)])
def test_chunked_equals_single_window(spark, n, chunk_days):
    _compare(spark, _rows(n * 1000 + chunk_days), n, chunk_days)


def test_result_ignores_input_order_and_partitioning(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    shuffled = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(7)
    spec = (["team", "is_home_game"], form.nfl_order(), {"m": "v"}, 4)
    a = form.rolling_mean_before(df, *spec, form.time_chunk("commence_time", "game_id", 5))
    b = form.rolling_mean_before(shuffled, *spec, form.time_chunk("commence_time", "game_id", 5))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_means_exclude_current_and_later_rows(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, "A", True, base + dt.timedelta(days=i), True, float(i)) for i in range(1, 13)]
    df = spark.createDataFrame(rows, SCHEMA)
    for n, last in ((10, 6.5), (4, 9.5)):
        out = form.rolling_mean_before(df, ["team", "is_home_game"], form.nfl_order(), {"m": "v"}, n,
                                       form.time_chunk("commence_time", "game_id", 2))
        got = {r.game_id: r.m for r in out.collect()}
        assert got[1] is None
        assert got[12] == last


def test_missing_values_take_a_place(spark):
    base = dt.datetime(2024, 1, 1)
    values = [10.0, None, 30.0, 50.0, None]
    rows = [(i + 1, "A", True, base + dt.timedelta(days=i), True, v) for i, v in enumerate(values)]
    out = form.rolling_mean_before(spark.createDataFrame(rows, SCHEMA), ["team", "is_home_game"],
                                   form.nfl_order(), {"m": "v"}, 2,
                                   form.time_chunk("commence_time", "game_id", 1))
    got = [r.m for r in out.orderBy("game_id").collect()]
    assert got == [None, 10.0, 10.0, 30.0, 40.0]


def test_undated_rows_come_last(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(5, "A", True, None, True, 100.0), (1, "A", True, base, True, 1.0),
            (2, "A", True, base + dt.timedelta(days=1), True, 3.0)]
    out = form.rolling_mean_before(spark.createDataFrame(rows, SCHEMA), ["team", "is_home_game"],
                                   form.nfl_order(), {"m": "v"}, 4,
                                   form.time_chunk("commence_time", "game_id", 1))
    got = {r.game_id: r.m for r in out.collect()}
    assert got == {1: None, 2: 1.0, 5: 2.0}
    assert out.filter(F.col("m").isNull()).count() == 1


@pytest.mark.parametrize("rows_per_chunk", [1, 3, 17, 1000])
def test_row_chunks_equal_single_window(spark, rows_per_chunk):
    df = spark.createDataFrame(_rows(rows_per_chunk), SCHEMA)
    keys = ["team", "is_home_game"]
    chunked = form.with_row_chunks(df, keys, form.day_unit("commence_time", "game_id"), rows_per_chunk)
    sizes = chunked.groupBy(*keys, "_chunk").count().collect()
    if rows_per_chunk == 1000:
        assert len(sizes) == 6  # every history fits one chunk
    got = form.rolling_mean_before(chunked, keys, form.nfl_order(), {"m": "v"}, 4, F.col("_chunk"))
    single = form.rolling_mean_single_window(df, keys, form.nfl_order(), {"m": "v"}, 4)
    a = {(r.game_id, r.team, r.is_home_game, r.home_side): r.m for r in got.collect()}
    b = {(r.game_id, r.team, r.is_home_game, r.home_side): r.m for r in single.collect()}
    assert a.keys() == b.keys()
    for k, v in b.items():
        assert (v is None and a[k] is None) or abs(a[k] - v) < 1e-9, k


def test_history_position_counts_every_earlier_row(spark):
    df = spark.createDataFrame(_rows(5), SCHEMA)
    keys = ["team", "is_home_game"]
    chunked = form.with_row_chunks(df, keys, form.day_unit("commence_time", "game_id"), 7)
    got = form.history_position(chunked, keys, form.nfl_order(), F.col("_chunk"))
    from pyspark.sql import Window
    exact = df.withColumn("p", F.row_number().over(Window.partitionBy(*keys).orderBy(*form.nfl_order())))
    a = {(r.game_id, r.team, r.is_home_game, r.home_side): r.position for r in got.collect()}
    b = {(r.game_id, r.team, r.is_home_game, r.home_side): r.p for r in exact.collect()}
    assert a == b


def test_row_chunks_stay_bounded_for_a_hot_group(spark):
    """One made-up team holds a third of all rows; no chunk of it exceeds the target plus one day."""
    base = dt.datetime(2020, 1, 1)
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        team = "HOT" if i % 3 == 0 else rng.choice(["A", "B", "C", "D"])
        ts = base + dt.timedelta(days=rng.randint(0, 400), hours=rng.randint(0, 23))
        rows.append((i, team, True, ts, True, 1.0))
    df = spark.createDataFrame(rows, SCHEMA)
    keys = ["team", "is_home_game"]
    target = 50
    chunked = form.with_row_chunks(df, keys, form.day_unit("commence_time", "game_id"), target)
    per_day = df.groupBy("team", F.to_date("commence_time").alias("d")).count().agg(F.max("count")).first()[0]
    sizes = chunked.groupBy(*keys, "_chunk").count()
    largest = sizes.agg(F.max("count")).first()[0]
    assert largest <= target + per_day
    hot_chunks = sizes.filter(F.col("team") == "HOT").count()
    assert hot_chunks >= 1000 // (target + per_day)


def test_day_unit_never_decreases_along_history_order(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 1, 1)))
    ids = st.integers(min_value=-(2**63), max_value=2**63 - 1)

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(times, ids), min_size=1, max_size=40))
    def check(rows):
        df = spark.createDataFrame(rows, "commence_time timestamp, game_id long")
        got = df.select("commence_time", "game_id", form.day_unit("commence_time", "game_id").alias("u")) \
            .orderBy(F.col("commence_time").isNull(), "commence_time", "game_id").collect()
        units = [r["u"] for r in got]
        assert units == sorted(units)

    check()
