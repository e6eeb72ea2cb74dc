"""Small hand-built input tables with hand-worked expected results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchup_features.sources.tables import BATTER_STATS, GAMES, NFL_GAMES, PITCHER_STATS


def day(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


MLB_GAMES = [
    (1, "2024-04-01", "Boston Red Sox", "Yankees"),
    (2, "2024-04-02", " BOS ", "TBR"),
    (3, "2024-04-03", "NYY", "Red Sox"),
    (4, "2024-04-04", "Red Sox", "YANKEES"),
    (5, "2024-04-05", "New York Yankees", "Rays"),
    (6, "2024-04-06", "BOS", "WSH"),
]

MLB_BATTING = [
    (1, "BOS", 4, 2, 1, 0, 1),
    (1, "Red Sox", 4, 1, 0, None, 2),
    (1, "NYY", 4, 1, 0, 1, 1),
    (2, "BOS", 5, 2, 0, 1, 0),
    (2, "TB", 4, 1, 1, 0, 2),
    (3, "NYY", 4, 3, 1, 0, 0),
    (3, "BOS", 3, 0, 0, 2, 1),
    (4, "BOS", 4, 4, 2, 0, 0),
    (4, "NYY", 4, 2, 0, 0, 1),
    (5, "NYY", 4, 1, 0, 1, 3),
    (5, "TB", 4, 2, 0, 1, 1),
    (6, "BOS", 5, 5, 3, 0, 0),
]

MLB_PITCHING = [
    ("NYY", 2, 9.0),
    ("Yankees", None, 9.0),
    ("TBR", 3, 9.0),
    ("BOS", 3, 9.0),
]

NFL = [
    (1, "2024-09-08T00:00:00Z", "KC", "BUF", 27, 20),
    (2, "2024-09-15T00:00:00Z", " KC ", "OAK", 30, 10),
    (3, "2024-09-22T00:00:00Z", "BUF", "Kansas City Chiefs", 24, 21),
    (4, "2024-09-29T00:00:00Z", "KC", "LV", 17, 20),
    (5, "2024-10-06T00:00:00Z", "BUF", "LAR", 31, 14),
    (6, "2024-10-13T00:00:00Z", "KC", "BUF", 7, None),
]


def mlb_tables(spark: SparkSession, games=None, batting=None, pitching=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    g = [(i, day(t), h, a) for i, t, h, a in (MLB_GAMES if games is None else games)]
    return (spark.createDataFrame(g, GAMES),
            spark.createDataFrame(MLB_BATTING if batting is None else batting, BATTER_STATS),
            spark.createDataFrame(MLB_PITCHING if pitching is None else pitching, PITCHER_STATS))


def nfl_table(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(NFL if rows is None else rows, NFL_GAMES)


def rows_by(df: DataFrame, *keys: str) -> dict:
    out = {}
    for row in df.collect():
        d = row.asDict()
        out[tuple(d[k] for k in keys) if len(keys) > 1 else d[keys[0]]] = d
    return out


def close(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol
