"""Refresh jobs: rebuild the league snapshots and write them as tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_features.plans import baseball, football
from matchup_features.sources import snapshots
from matchup_features.sources.tables import read_table
from matchup_features.sources.workspace import scratch_folder, stored

log = logging.getLogger(__name__)


class RefreshFailed(RuntimeError):
    """At least one league's snapshot could not be rebuilt; the others were still written."""

    def __init__(self, failures: dict[str, BaseException], written: dict[str, int]):
        names = ", ".join(sorted(failures))
        super().__init__(f"feature refresh failed for: {names}")
        self.failures = failures
        self.written = written


def refresh(spark: SparkSession, builders: dict[str, callable], destinations: dict[str, str]) -> dict[str, int]:
    """Build and write each league's snapshot in order; return the rows written per league.

    A league that fails to build or write keeps its previous snapshot, the remaining leagues are still
    attempted, and `RefreshFailed` is raised at the end naming every league that failed.
    """
    written: dict[str, int] = {}
    failures: dict[str, BaseException] = {}
    for league, build in builders.items():
        try:
            record = snapshots.write_snapshot(build(), destinations[league])
            written[league] = record["rows"]
        except Exception as exc:
            log.exception("refresh of %s failed", league)
            failures[league] = exc
    if failures:
        raise RefreshFailed(failures, written)
    return written


def refresh_from_tables(spark: SparkSession, tables: str, destinations: dict[str, str]) -> dict[str, int]:
    """Rebuild the baseball then the football snapshot from a folder of source tables."""
    builders = {
        "mlb": lambda: baseball.mlb_features(read_table(spark, tables, "games"),
                                             read_table(spark, tables, "batter_stats"),
                                             read_table(spark, tables, "pitcher_stats")),
        "nfl": lambda: football.nfl_features(read_table(spark, tables, "nfl_games")),
    }
    return refresh(spark, builders, destinations)


def write_quarantine(lines: DataFrame, clean_destination: str,
                     quarantine_destination: str) -> tuple[DataFrame, DataFrame]:
    """Write clean lines and quarantined lines (with their reason) as two snapshot tables.

    The tagged lines are computed once and stored; each table then gets its own copy of its rows, so either
    can be moved or retired without the other. Together they hold exactly the input lines. Returns both
    tables as read back.
    """
    spark = lines.sparkSession
    tagged = stored(lines, scratch_folder(spark, "tagged-lines"))
    snapshots.write_snapshot(tagged.filter(F.col("reason").isNull()), clean_destination)
    snapshots.write_snapshot(tagged.filter(F.col("reason").isNotNull()), quarantine_destination)
    return (snapshots.read_snapshot(spark, clean_destination),
            snapshots.read_snapshot(spark, quarantine_destination))
