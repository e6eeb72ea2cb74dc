"""From raw documents to packed training sequences, one stored stage after another.

NULL texts count as empty: deduplication leaves one of them at most, and mixing takes no document without words. An
empty documents table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchup_features.llm import exact_dedup, mixing, packing, simhash, toxicity
from matchup_features.llm.tables import read_documents, read_labels
from matchup_features.sources.workspace import scratch_folder, stored


def civil(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop toxic documents, by a network trained on the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_labels(spark, tables)))


def unique(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all tokens in training sequences of at most 2,048 tokens; the result holds the token ids."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", civil),
    ("exact dedup", unique),
    ("near-duplicate removal", distinct),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the one before it wrote."""
    docs = read_documents(spark, tables)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), scratch_folder(spark, "corpus"))
    return docs
