"""Working folders for intermediate tables, inside the cluster's shared checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the session's checkpoint directory.

    On a cluster the checkpoint directory must be a folder every executor can reach, so tables written
    here survive the loss of any executor.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return f"{base.rstrip('/')}/matchup-features/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet at `path` and return the table read back.

    Unlike a checkpoint, the stored table's size estimate comes from its files, so iterative plans
    built on it keep realistic statistics.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
