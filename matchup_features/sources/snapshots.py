"""Feature-snapshot sink: replace a snapshot without ever exposing a partial one.

A destination is a folder holding immutable snapshot versions and a commit log::

    <destination>/data-<uuid>/...       Parquet files of one written snapshot
    <destination>/_commits/<version>/   one small JSON record per committed snapshot

A write first stores the complete snapshot in a fresh data folder, then records a commit naming it.
Readers open the data folder of the highest committed version, so they see either the complete previous
snapshot or the complete new one. A write that stops midway leaves an uncommitted folder that no reader
opens, and the previous snapshot stays readable. Nothing is ever deleted here: retiring old versions is
left to the table's owner. One job writes a destination at a time; two concurrent writers could pick
the same version number.

The same layout also serves append-only tables fed by a stream: each micro-batch is one data folder,
committed under its batch id, and readers take every committed folder. A compaction rewrites the
committed batches into one folder recorded under `_compactions/`, so readers open one folder plus the
batches that came after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("rows", T.LongType()),
])


class SnapshotNotFound(FileNotFoundError):
    """The destination holds no committed snapshot."""


def _log(spark: SparkSession, destination: str, name: str) -> DataFrame | None:
    """The records of one log, or None when there is none yet. A log that can't be read fails the job."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{destination}/{name}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _commits(spark: SparkSession, destination: str) -> DataFrame | None:
    return _log(spark, destination, "_commits")


def latest_commit(spark: SparkSession, destination: str) -> dict | None:
    """The commit record of the newest snapshot, or None when nothing was committed yet."""
    commits = _commits(spark, destination)
    if commits is None:
        return None
    row = commits.orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def write_snapshot(df: DataFrame, destination: str) -> dict:
    """Write `df` as the new snapshot at `destination` and return its commit record."""
    spark = df.sparkSession
    data = f"data-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{destination}/{data}")
    # Counting the written files reads Parquet footers only.
    rows = spark.read.parquet(f"{destination}/{data}").count()
    return _commit(spark, destination, data, rows)


def _commit(spark: SparkSession, destination: str, data: str, rows: int) -> dict:
    previous = latest_commit(spark, destination)
    version = 1 if previous is None else previous["version"] + 1
    record = {"version": version, "data": data, "rows": rows}
    (spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1)
     .write.mode("errorifexists").json(f"{destination}/_commits/{version:020d}-{uuid.uuid4().hex}"))
    return record


def _data_path(destination: str, data: str) -> str:
    return data if "/" in data else f"{destination}/{data}"


def _latest_compaction(spark: SparkSession, destination: str) -> dict | None:
    found = _log(spark, destination, "_compactions")
    if found is None:
        return None
    row = found.orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def has_batch(spark: SparkSession, destination: str, batch_id: int) -> bool:
    """Whether an append-only table holds batch `batch_id`."""
    compacted = _latest_compaction(spark, destination)
    if compacted is not None and batch_id <= compacted["version"]:
        return True
    commits = _commits(spark, destination)
    return commits is not None and commits.filter(F.col("version") == batch_id).limit(1).count() > 0


def append_batch(df: DataFrame, destination: str, batch_id: int) -> bool:
    """Append `df` to an append-only table as batch `batch_id`, at most once.

    The rows are written to a fresh data folder and then recorded in the commit log under the batch id.
    A batch whose commit already exists is skipped, so replaying a batch after a restart never counts
    its rows twice, and a batch that stopped before its commit is simply written again. Returns whether
    the batch was written.
    """
    spark = df.sparkSession
    marker = f"{destination}/_commits/{batch_id:020d}-{uuid.uuid4().hex}"
    if has_batch(spark, destination, batch_id):
        return False
    data = f"data-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{destination}/{data}")
    record = {"version": batch_id, "data": data, "rows": None}
    spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(marker)
    return True


def read_appended(spark: SparkSession, destination: str, schema: T.StructType) -> DataFrame:
    """Every committed batch of an append-only table; an empty table of `schema` before the first.

    Reads the newest compacted folder, if any, plus the batches committed after it.
    """
    compacted = _latest_compaction(spark, destination)
    through = -1 if compacted is None else compacted["version"]
    commits = _commits(spark, destination)
    # One folder per committed batch, however many attempts recorded it.
    folders = [] if commits is None else [
        r["data"] for r in commits.filter(F.col("version") > through)
        .groupBy("version").agg(F.min("data").alias("data")).collect()]
    if compacted is not None:
        folders.append(compacted["data"])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{destination}/{d}" for d in folders])


def compact(spark: SparkSession, destination: str, schema: T.StructType,
            reduce=None) -> dict | None:
    """Rewrite every committed batch of an append-only table into one folder.

    The new folder is recorded as covering batches up to the highest committed batch id; readers then
    open it instead of the many batch folders, and later batches are read alongside it. `reduce`, when
    given, maps the table to an equivalent smaller one (for example re-summing partial sums) before it
    is written. Batch folders are left in place. Returns the compaction record, or None when there is
    nothing to compact.
    """
    commits = _commits(spark, destination)
    if commits is None:
        return None
    through = commits.agg(F.max("version")).first()[0]
    if through is None:
        return None
    current = read_appended(spark, destination, schema)
    if reduce is not None:
        current = reduce(current).select(*schema.fieldNames())
    data = f"compacted-{uuid.uuid4().hex}"
    current.write.mode("errorifexists").parquet(f"{destination}/{data}")
    rows = spark.read.parquet(f"{destination}/{data}").count()
    record = {"version": through, "data": data, "rows": rows}
    (spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists")
     .json(f"{destination}/_compactions/{through:020d}-{uuid.uuid4().hex}"))
    return record


def read_snapshot(spark: SparkSession, destination: str) -> DataFrame:
    """The newest committed snapshot at `destination`."""
    record = latest_commit(spark, destination)
    if record is None:
        raise SnapshotNotFound(f"no committed snapshot at {destination}")
    return spark.read.parquet(_data_path(destination, record["data"]))
