"""Compare the vocabularies of all sources of a language, term by term.

Each (language, source) group is a column of term counts over the language's vocabulary. The vocabulary is ordered so
that equal counts lie side by side: terms with the same counts in all sources are one run, and runs that differ least
are neighbours. Each column is then run-length encoded. Two columns are compared run by run: their run boundaries are
merged, and the divergence of one term is multiplied by the length of the common run. Words that few documents share
are most of a vocabulary but only few runs.

With count c of a term in a group, N the sum of the group's counts and V the size of the vocabulary, a share is the
whole number p = 1 + floor(SCALE * (c + 1) / (N + V)), and one term adds floor((p - q)^2 / q) to the divergence of p
from q. All arithmetic is exact while N + V stays below 9 * 10^15.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.llm.blocks import group_starts
from matchup_features.sources.workspace import scratch_folder, stored

LEAST_DOCUMENTS = 3
TERMS_LISTED = 200
# Runs of letters in UTF-8: A-Z, a-z and everything outside ASCII.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
# SCALE = 1000 ** 3: a share is found by dividing in three steps of 1000, so that no product overflows.
STEPS, STEP = 3, 1000
# Counted terms that a task holds before it passes them on, and counts that one comparison task reads.
HELD, CHUNK_COUNTS = 300_000, 1_000_000
# How many columns, the fullest ones, order the vocabulary.
ORDERED_BY = 16


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, n (occurrences), docs (documents): sums over the texts that a task reads."""
    held: dict[tuple[str, str], dict[bytes, int]] = {}
    document = 1 << 32  # both counts of a term are one number: documents above, occurrences below

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in held.items():
            both = np.fromiter(counts.values(), np.int64, len(counts))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(both)), pa.repeat(source, len(both)), pa.array(counts, pa.binary()).cast(pa.string()),
                 pa.array(both % document), pa.array(both // document)], names=["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            counts = held.setdefault((lang, source), {})
            for term, n in Counter(TERM.findall(text.lower())).items():
                counts[term] = counts.get(term, 0) + document + n
        if sum(map(len, held.values())) >= HELD:
            yield from passed_on()
    yield from passed_on()


def term_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                source_column: str = "source", least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The vocabulary of every language: lang, term, and counts, an array of (source, n) in order of source.

    A term needs `least_documents` documents of its language. NULL texts, languages and sources are empty strings.
    """
    lang, source, text = (F.coalesce(F.col(c), F.lit("")) for c in (lang_column, source_column, text_column))
    texts = docs.select(lang.alias("lang"), source.alias("source"), text.cast("binary").alias("text"))
    return (texts.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"),
                                        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(F.col("docs") >= least_documents).select("lang", "term", "counts"))


def _group_totals(docs: DataFrame, terms: DataFrame, lang_column: str, source_column: str) -> DataFrame:
    """lang, source, n and lang_n (sum of counts), terms (V) and runs (counts in the vocabulary), for every group."""
    groups = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in (
        (lang_column, "lang"), (source_column, "source"))]).distinct()
    found = (terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source")
             .agg(F.sum("c.n").alias("n"), F.count("*").alias("runs")))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    each = Window.partitionBy("lang")
    return (groups.join(found, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
            .select("lang", "source", "n", "terms", F.sum("n").over(each).alias("lang_n"), F.sum("runs").over(each).alias("runs")))


def share(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * count / total)."""
    found, rest = F.lit(0).cast("bigint"), count
    for _ in range(STEPS):
        rest = rest * STEP
        found, rest = found * STEP + F.call_function("div", rest, total), rest % total
    return found + 1


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * count / total), for each of `counts`."""
    found, rest = np.zeros(len(counts), np.int64), counts
    for _ in range(STEPS if len(counts) else 0):
        digit, rest = np.divmod(rest * STEP, total)
        found = found * STEP + digit
    return found + 1


def encoded(columns: list[tuple[np.ndarray, np.ndarray]], size: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The order in which equal counts lie side by side, and per column where its runs begin and what each run holds.

    A column gives the places of its counts above 0 and these counts. The fullest columns decide on the order.
    """
    def filled(column: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        dense = np.zeros(size, np.int64)
        dense[column[0]] = column[1]
        return dense

    fullest = sorted(columns, key=lambda c: len(c[0]))[-ORDERED_BY:]
    order = np.lexsort([filled(c) for c in fullest]) if fullest else np.arange(size)
    runs = []
    for column in columns:
        dense = filled(column)[order]
        starts = group_starts(dense)
        runs.append((starts, dense[starts]))
    return order, runs


def compared(runs: list[tuple[np.ndarray, np.ndarray]], places: np.ndarray) -> np.ndarray:
    """Divergence of each column (row) from each other one (column). `places` tells how many terms precede each place."""
    found = np.zeros((len(runs), len(runs)), np.int64)
    for a, (starts, p) in enumerate(runs):
        for b, (others, q) in enumerate(runs[:a]):
            cuts = np.concatenate([starts, others])
            cuts.sort(kind="stable")
            cuts = cuts[group_starts(cuts)]
            here, there = p[np.searchsorted(starts, cuts, "right") - 1], q[np.searchsorted(others, cuts, "right") - 1]
            lengths = np.diff(np.r_[places[cuts], places[-1]])
            square = (here - there) ** 2
            found[a, b], found[b, a] = (square // there * lengths).sum(), (square // here * lengths).sum()
    return found


def _compare(runs: pa.Table, groups: pa.Table) -> pa.Table:
    """lang, source, item, value: what the runs of one chunk add to the divergence of each pair of groups."""
    names, counts = groups["source"].combine_chunks(), runs["counts"].combine_chunks()
    entries = pc.list_flatten(counts)
    source = pc.index_in(entries.field("source"), value_set=names).to_numpy(zero_copy_only=False)
    place, n = pc.list_parent_indices(counts).to_numpy(), entries.field("n").to_numpy()
    by_source = np.argsort(source, kind="stable")
    cuts = np.searchsorted(source[by_source], np.arange(1, len(names)))
    order, columns = encoded(list(zip(np.split(place[by_source], cuts), np.split(n[by_source], cuts))), len(counts))
    terms = groups["terms"][0].as_py()
    columns = [(starts, shares(held + 1, total + terms))
               for (starts, held), total in zip(columns, groups["n"].to_pylist())]
    values = compared(columns, np.r_[0, np.cumsum(runs["terms"].to_numpy()[order])])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(a), pa.string()),
                     "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": values[a, b]})


def source_pairs(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, source, item (each other source of the language) and value, the divergence of the source from it."""
    chunks = F.greatest(F.ceil(F.col("runs") / CHUNK_COUNTS), F.lit(1)).cast("int")
    per_language = totals.select("lang", chunks.alias("chunks")).distinct()
    runs = (terms.groupBy("lang", "counts").agg(F.count("*").alias("terms")).join(per_language, "lang")
            .select("lang", "counts", "terms", F.expr("pmod(xxhash64(counts), chunks)").cast("int").alias("chunk")))
    groups = totals.select("lang", "source", "n", "terms", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"))
    return (runs.groupBy("lang", "chunk").cogroup(groups.groupBy("lang", "chunk"))
            .applyInArrow(_compare, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def telling_terms(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, source, item (a term more frequent there than in the whole language) and value, its divergence."""
    in_language = F.aggregate("counts", F.lit(0).cast("bigint"), lambda sum_, c: sum_ + c["n"])
    p, q = F.col("p"), F.col("q")
    return (terms.select("lang", F.col("term").alias("item"), in_language.alias("total"), F.explode("counts").alias("c"))
            .select("lang", "item", "total", "c.source", F.col("c.n").alias("count"))
            .join(totals, ["lang", "source"])
            .select("lang", "source", "item", share(F.col("count") + 1, F.col("n") + F.col("terms")).alias("p"),
                    share(F.col("total") + 1, F.col("lang_n") + F.col("terms")).alias("q"))
            .where(p > q).select("lang", "source", "item", F.call_function("div", (p - q) * (p - q), q).alias("value")))


def audit_sources(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                  terms_listed: int = TERMS_LISTED) -> DataFrame:
    """lang, source, part, item, value, rank: how each source's vocabulary differs from others of its language.

    Part `pair` ranks all other sources by the divergence from them. Part `term` lists the `terms_listed` terms that
    tell the source most from its language as a whole. Equal values rank by item. A source without any term is
    compared like the others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    terms = stored(term_counts(docs, text_column, lang_column, source_column), scratch_folder(spark, "vocabulary"))
    totals = stored(_group_totals(docs, terms, lang_column, source_column), scratch_folder(spark, "vocabulary-totals"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    pairs = source_pairs(terms, totals).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
    telling = telling_terms(terms, totals).select("lang", "source", F.lit("term").alias("part"), "item", "value", rank)
    return pairs.union(telling.where(F.col("rank") <= terms_listed))
