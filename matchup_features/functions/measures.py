"""Derived measures: rate statistics and the opponent-strength adjustment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchup_features.functions._columns import as_column

# Guard added to every denominator so a team with no innings or no at-bats still gets a finite rate.
EPSILON = 1e-6

# Midpoints of the adjustment factor: the middle of a 30-club and a 32-team ranking.
MLB_MIDPOINT = 15.5
NFL_MIDPOINT = 16.5


def total_innings(innings: Column | str) -> Column:
    """Sum of innings, added as decimals so that the total doesn't depend on the order of the lines."""
    return F.sum(as_column(innings).cast("decimal(18,6)")).cast("double")


def earned_run_average(earned_runs: Column | str, innings: Column | str, scale: float = 9.0,
                       eps: float = EPSILON) -> Column:
    """Earned runs per `scale` innings. Innings are taken as plain numbers (5.2 counts as 5.2)."""
    return (as_column(earned_runs) * F.lit(scale)) / (as_column(innings) + F.lit(eps))


def production_score(hits: Column | str, homers: Column | str, at_bats: Column | str,
                     eps: float = EPSILON) -> Column:
    """Hits plus twice the home runs, per at-bat."""
    return (as_column(hits) + F.lit(2) * as_column(homers)) / (as_column(at_bats) + F.lit(eps))


def adjustment_factor(rank: Column | str, midpoint: float) -> Column:
    """1 + (midpoint - rank) / midpoint: above 1 against a strong opponent (low rank), unclamped.

    The factor is 0 at rank 2 * midpoint and negative past it. NULL rank gives NULL.
    """
    m = F.lit(float(midpoint))
    return F.lit(1.0) + (m - as_column(rank).cast("double")) / m
