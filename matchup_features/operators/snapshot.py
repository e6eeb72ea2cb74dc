"""Feature snapshots: each team's latest known value of every column.

"Latest" is decided per column: a column takes its value from the newest row in which it is non-null,
so one snapshot row can mix games. Columns that are always NULL in the same rows share one `max_by` over an
ordering struct that is NULL in those rows, which skips them. `max_by` aggregates partially on the map side, so
a team with a large share of all rows is reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _latest_aggregates(columns: dict[str, str], together: Sequence[Sequence[str]], ordering: Column,
                       where: Column, prefix: str) -> tuple[list[Column], dict[str, Column]]:
    """One aggregate per group of source columns, and how to read each output column from them."""
    sources = set(columns.values())
    groups = [[c for c in group if c in sources] for group in together]
    grouped = {c for group in groups for c in group}
    groups = [g for g in groups if g] + [[c] for c in dict.fromkeys(columns.values()) if c not in grouped]
    aggregates, read = [], {}
    for i, group in enumerate(groups):
        name = f"{prefix}{i}"
        known = where & F.col(group[0]).isNotNull()
        aggregates.append(F.max_by(F.struct(*group), F.when(known, ordering)).alias(name))
        read.update({c: F.col(name)[c] for c in group})
    return aggregates, {out: read[src] for out, src in columns.items()}


def latest_values(df: DataFrame, keys: list[str], order: list[Column], columns: list[str],
                  together: Sequence[Sequence[str]] = ()) -> DataFrame:
    """One row per key group with each column's latest non-null value along `order` (ascending).

    Each entry of `together` lists columns that are NULL in exactly the same rows.
    """
    aggregates, read = _latest_aggregates({c: c for c in columns}, together, F.struct(*order), F.lit(True), "_latest")
    return df.groupBy(*keys).agg(*aggregates).select(*keys, *[value.alias(out) for out, value in read.items()])


def side_by_side(df: DataFrame, key: str, first: Column, order: list[Column],
                 first_columns: dict[str, str], second_columns: dict[str, str],
                 together: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Latest values of two row subsets placed next to each other, one row per key.

    Rows where `first` (which must be non-null) is true feed `first_columns`, the others feed
    `second_columns`; both map an output name to a source column. A key seen in only one subset has
    NULLs on the other side. This is the full outer join of the two per-subset snapshots, done as one
    aggregation instead of two aggregations and a join. `together` is as in `latest_values`.
    """
    ordering = F.struct(*order)
    left, read_left = _latest_aggregates(first_columns, together, ordering, first, "_first")
    right, read_right = _latest_aggregates(second_columns, together, ordering, ~first, "_second")
    return df.groupBy(key).agg(*left, *right).select(
        key, *[value.alias(out) for out, value in {**read_left, **read_right}.items()])


def merge_sides(latest: DataFrame, key: str, side: str, first_value: object,
                first_columns: dict[str, str], second_columns: dict[str, str]) -> DataFrame:
    """Full outer join of the per-side latest rows on `key`, renaming each side's columns.

    `latest` has one row per (key, side). The rows whose `side` equals `first_value` supply
    `first_columns`, the others `second_columns` (output name to source column). A key present on
    one side only keeps NULLs on the other. `side_by_side` computes the same result in one
    aggregation; this join form suits inputs that are already one row per key and side.
    """
    first = latest.filter(F.col(side) == F.lit(first_value)).select(
        key, *[F.col(src).alias(out) for out, src in first_columns.items()])
    second = latest.filter(F.col(side) != F.lit(first_value)).select(
        key, *[F.col(src).alias(out) for out, src in second_columns.items()])
    return first.join(second, on=key, how="full")
