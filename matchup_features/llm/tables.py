"""Reading the document tables and naming their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_features.sources.tables import table_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(tables, "documents"))


def read_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The labels table: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(tables, "labels"))


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document, 0 to `folds` - 1, from the CRC-32 of its id written as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds
