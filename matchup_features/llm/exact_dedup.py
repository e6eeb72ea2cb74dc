"""Exact deduplication that stays balanced when one text makes up a large share of all rows.

Equal texts are combined in three steps, each of which groups by the whole text, not by its digest alone:

1. every scan task combines the copies it reads (Spark's map-side aggregation);
2. the tasks' results meet per text and salt, so that a text read by every task is spread over `salts` tasks;
3. the winners of the salts, at most `salts` rows per text, meet per text.

Documents then find their group by SHA-256 digest; two different texts under one digest fail the job
instead of being merged. NULL texts count as empty. Of equal texts the row with the largest id stays; rows
without an id stay only if no copy has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchup_features.sources.workspace import scratch_folder, stored

SALTS = 32


def _hashed(docs: DataFrame, text: Column, *columns: Column) -> DataFrame:
    content = F.coalesce(text, F.lit(""))
    return docs.select(*columns, content.alias("content"), F.sha2(content.cast("binary"), 256).alias("digest"))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     salts: int = SALTS) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (largest id among its copies) and group_size."""
    rows = _hashed(docs, F.col(text_column), F.col(id_column).alias("id"),
                   (F.spark_partition_id() % salts).alias("salt"))
    salted = rows.groupBy("digest", "content", "salt").agg(F.max("id").alias("id"), F.count("*").alias("copies"))
    texts = salted.groupBy("digest", "content").agg(F.max("id").alias("id"), F.sum("copies").alias("copies"))
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest")))
    return (texts.groupBy("digest")
            .agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"), F.count("*").alias("texts"))
            .select(F.col("digest").alias("text_sha256"), "keep_id",
                    F.when(F.col("texts") > 1, clash.cast("bigint")).otherwise(F.col("group_size"))
                    .alias("group_size")))


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    salts: int = SALTS) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    A row repeated with the same id and text is marked `kept` each time; `drop_duplicates` keeps one of them. The
    groups are stored before documents look up theirs: Spark then splits the join where one text has very many copies.
    """
    groups = stored(duplicate_groups(docs, id_column, text_column, salts), scratch_folder(docs.sparkSession, "text-groups"))
    members = _hashed(docs, F.col(text_column), F.col(id_column).alias("doc_id")).select(
        "doc_id", F.col("digest").alias("text_sha256"))
    return (members.join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    salts: int = SALTS) -> DataFrame:
    """One whole input row per distinct text, with all columns of `docs`.

    NULL and empty texts are one text. Rows travel as one struct, so column names cannot clash.
    """
    others = [c for c in docs.columns if c != text_column]
    rows = _hashed(docs, F.col(text_column), F.struct(F.col(id_column), F.col(text_column).isNotNull()).alias("rank"),
                   F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                   (F.spark_partition_id() % salts).alias("salt"))
    best = F.max_by(F.struct("row", "rank"), "rank").alias("best")
    again = F.max_by("best", F.col("best.rank")).alias("best")
    texts = rows.groupBy("digest", "content", "salt").agg(best).groupBy("digest", "content").agg(again)
    text = F.when(F.col("best.rank").getField("col2"), F.col("content"))
    return texts.select(*[text.alias(c) if c == text_column else F.col("best.row").getField(c).alias(c)
                          for c in docs.columns])
