"""Declared schemas of the four source tables and readers that enforce them.

A reader selects exactly the declared columns and casts them to the declared types, so every later
step can rely on names and types. A source that lacks a declared column fails immediately rather than
producing a column of NULLs. Only declared columns are selected, so Parquet scans read nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("commence_time", T.TimestampType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
])

BATTER_STATS = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("at_bats", T.LongType()),
    T.StructField("hits", T.LongType()),
    T.StructField("home_runs", T.LongType()),
    T.StructField("walks", T.LongType()),
    T.StructField("strikeouts", T.LongType()),
])

PITCHER_STATS = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("earned_runs", T.LongType()),
    T.StructField("innings_pitched", T.DoubleType()),
])

# Kickoff times arrive as ISO-8601 text and are parsed by the football jobs.
NFL_GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("commence_time", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_score", T.LongType()),
    T.StructField("away_score", T.LongType()),
])

# Final scores and pitching totals of played baseball games.
GAME_RESULTS = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("home_score", T.LongType()),
    T.StructField("away_score", T.LongType()),
    T.StructField("home_earned_runs", T.LongType()),
    T.StructField("home_innings_pitched", T.DoubleType()),
    T.StructField("away_earned_runs", T.LongType()),
    T.StructField("away_innings_pitched", T.DoubleType()),
])

SCHEMAS = {
    "games": GAMES,
    "batter_stats": BATTER_STATS,
    "pitcher_stats": PITCHER_STATS,
    "nfl_games": NFL_GAMES,
}


class MissingColumnError(ValueError):
    """A source table lacks a column its declared schema requires."""


def _typed(df: DataFrame, field: T.StructField, source: str) -> Column:
    """The column cast to its declared type; NaN counts as missing where whole numbers are declared."""
    value, found = F.col(field.name), df.schema[field.name].dataType
    if not isinstance(field.dataType, T.LongType) or not isinstance(found, T.FractionalType):
        return value.cast(field.dataType)
    if not isinstance(found, T.DecimalType):
        value = F.when(~F.isnan(value), value)
    return F.when(value.isNull() | (value == F.floor(value)), value.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"{source}: {field.name} is not a whole number: "), value.cast("string"))))


def conform(df: DataFrame, schema: T.StructType, source: str = "source") -> DataFrame:
    """Select the declared columns in declared order and cast them to the declared types.

    A fraction in a column declared as whole numbers fails the query instead of being cut off.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks declared column(s): {', '.join(missing)}")
    return df.select(*[_typed(df, f, source).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to its declared schema."""
    return conform(spark.read.parquet(path), schema, path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the four source tables from a folder of Parquet tables."""
    return read_parquet_table(spark, table_path(tables_dir, name), SCHEMAS[name])


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    properties: dict[str, str] | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read a database table over JDBC and conform it to its declared schema.

    Without a partition column the whole table is read by one task, so large tables should name a
    numeric column with its bounds and a partition count; Spark then issues one range query per task.
    Filters and the column list of later steps are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return conform(reader.load(), schema, table)
