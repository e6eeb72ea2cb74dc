"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os

import duckdb

TABLES = ["games", "batter_stats", "pitcher_stats", "nfl_games", "game_results"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return ("ts", round(v.timestamp() * 1e6))
        return ("ts", calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond)
    if isinstance(v, float):
        return None if math.isnan(v) else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 4)) if isinstance(v, float) else
                 (2, str(v)) for v in row)


def same_rows(a: list[tuple], b: list[tuple], tol: float = 2e-6) -> tuple[bool, str]:
    """Multiset equality of rows, with floats equal within `tol`."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for i, (x, y) in enumerate(zip(na, nb)):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
                if abs(u - w) > tol:
                    return False, f"row {i}: {x} vs {y}"
            elif isinstance(w, float) and isinstance(u, int) and not isinstance(u, bool):
                if abs(u - w) > tol:
                    return False, f"row {i}: {x} vs {y}"
            elif u != w:
                return False, f"row {i}: {x} vs {y}"
    return True, ""
