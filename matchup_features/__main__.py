"""Command line: rebuild the feature snapshots from a folder of source tables.

    python -m matchup_features refresh \
        --tables /data/sports --mlb /warehouse/features/mlb --nfl /warehouse/features/nfl

On a cluster, submit this file with the package shipped alongside it, for example
`spark-submit --py-files matchup_features.zip matchup_features/__main__.py refresh ...`. The command exits
with a non-zero status when either league fails; the other league's snapshot is still written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from matchup_features.plans.refresh import RefreshFailed, refresh_from_tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="matchup_features")
    sub = parser.add_subparsers(dest="command", required=True)
    rebuild = sub.add_parser("refresh", help="rebuild and write both league snapshots")
    rebuild.add_argument("--tables", required=True, help="folder with the source tables as Parquet")
    rebuild.add_argument("--mlb", required=True, help="destination of the baseball snapshot")
    rebuild.add_argument("--nfl", required=True, help="destination of the football snapshot")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("matchup-features-refresh").getOrCreate()
    try:
        written = refresh_from_tables(spark, args.tables, {"mlb": args.mlb, "nfl": args.nfl})
    except RefreshFailed as failed:
        for league, rows in failed.written.items():
            print(f"{league}: {rows} rows written")
        print(str(failed), file=sys.stderr)
        return 1
    for league, rows in written.items():
        print(f"{league}: {rows} rows written")
    return 0


if __name__ == "__main__":
    sys.exit(main())
