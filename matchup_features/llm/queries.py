"""Named queries: each applies one operator, with its production settings, to a folder of tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_features.llm import (
    brown,
    divergence,
    exact_dedup,
    language,
    mixing,
    packing,
    personal,
    secrets,
    simhash,
    substrings,
    toxicity,
)
from matchup_features.llm.tables import fold, read_documents, read_labels

# What `source_vocabularies` returns, for DuckDB over the same tables.
SOURCE_VOCABULARIES_SQL = files("matchup_features.llm").joinpath("sql/source_vocabularies.sql").read_text()


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes, repeats counted."""
    return mixing.plan_copies(read_documents(spark, tables)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read_documents(spark, tables))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity, by a network that never saw the labels of the held-out fifth."""
    docs, held_out = read_documents(spark, tables), fold("doc_id", 5) == 0
    network = toxicity.train(docs, read_labels(spark, tables), ~held_out)
    return toxicity.score(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, by a model that never saw the held-out quarter."""
    docs, held_out = read_documents(spark, tables), fold("doc_id", 4) == 2
    model = language.train(docs, ~held_out)
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with the copy that stays, the number of copies and the text's digest."""
    return exact_dedup.mark_duplicates(read_documents(spark, tables))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_documents(spark, tables))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's credentials: counts and a digest of the certain kinds, and the places of all."""
    found = secrets.find_secrets(read_documents(spark, tables))
    certain = F.filter("spans", lambda s: s["kind"].isin(secrets.BASE))
    counts = [secrets.count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in secrets.BASE]
    return found.select("doc_id", *counts, F.sha2(secrets.written(certain).cast("binary"), 256).alias("base_sha256"),
                        secrets.written(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document keeps once passages of 13 words from earlier documents are removed."""
    return substrings.remove_repeats(read_documents(spark, tables)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's log probability, by a model that never saw the held-out tenth."""
    docs, held_out = read_documents(spark, tables), fold("doc_id", 10) == 0
    return brown.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the plain kinds, and the places of all."""
    found = personal.find_personal_data(read_documents(spark, tables))
    counts = [secrets.count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal.BASE]
    plain = F.filter("spans", lambda s: s["kind"].isin(personal.BASE))
    return found.select("doc_id", *counts, F.sha2(secrets.written(plain).cast("binary"), 256).alias("base_sha256"),
                        secrets.written(F.col("spans")).alias("spans"))


def source_vocabularies(spark: SparkSession, tables: str) -> DataFrame:
    """How the vocabulary of each source differs from the other sources of its language, and by which terms."""
    return divergence.audit_sources(read_documents(spark, tables))
