"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words. A document's expected number of copies is proportional to its preference,
up to the largest number allowed, and at a rate at which the source expects to meet its target. Without a
preference column, preference grows with the logarithm of a document's length, as very short texts teach a
model least. The whole part of the expected number is certain. For the rest, every document draws a random
number u and ranks by

    (u / (1 - u)) / (p / (1 - p))        p: the fractional part, its chance of one more copy

and each source takes documents in that order until its target is met. The sample's size is therefore
fixed, and documents with a higher p come earlier.

Ranking never sorts a source in one task. A histogram of rank values per source locates the bin in which
the target is reached; only that bin's documents are ordered, which gives the exact cut. Each document then
compares its own rank value with its source's cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.llm.tables import WORD
from matchup_features.sources.workspace import scratch_folder, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
BINS = 4096
SEED = 7
# Preferences are rounded to so many steps for each doubling, so that a source has few different ones.
STEPS = 8


def _words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def _draw(identity: Sequence[Column], seed: int) -> Column:
    """A number strictly between 0 and 1 that depends only on the row's id, text and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 12) + F.lit(0.5)) / F.lit(float(2**52))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Targets per source from rows of (source, size): source, source_size, target.

    Sources in code-point order, NULL last, take `weights` in turn and share the total size by them. No
    target exceeds `max_copies` times its source's size; what is cut off is shared among the others by
    weight. With sources ordered by size over weight, those at their limit come first, so running sums
    find them all at once. The window runs over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * float(max_copies))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    marked = (sources.withColumn("total", F.sum("source_size").over(total))
              .withColumn("full", before + F.col("full_at") * open_weight <= F.col("total")))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(total), F.lit(0.0))
    share = F.try_divide(left, F.sum(F.when(~F.col("full"), F.col("weight"))).over(total))
    return marked.select("source", "source_size",
                         F.when(F.col("full"), F.col("limit")).otherwise(share * F.col("weight")).alias("target"))


def _ranked(rows: DataFrame, max_copies: int) -> DataFrame:
    """Adds certain copies and the Pareto rank value; `rank` is NULL where no further copy is possible."""
    expected = F.least(F.lit(float(max_copies)), F.coalesce(F.col("rate") * F.col("preference"), F.lit(0.0)))
    chance = expected - F.floor(expected)
    odds = F.try_divide(F.col("draw") * (1 - chance), (1 - F.col("draw")) * chance)
    return (rows.withColumn("certain", F.floor(expected))
            .withColumn("rank", F.when((chance > 0) & (F.col("size") > 0), odds / (1 + odds))))


def _cuts(ranked: DataFrame, bins: int) -> DataFrame:
    """Per source, the largest rank value that still gets a copy (no row: none does)."""
    spare = F.col("target") - F.col("certain_words")
    certain = ranked.groupBy("source", "target").agg(F.sum(F.col("certain") * F.col("size")).alias("certain_words"))
    binned = ranked.where(F.col("rank").isNotNull()).withColumn("bin", F.floor(F.col("rank") * bins))
    in_order = Window.partitionBy("source").orderBy("bin")
    histogram = (binned.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.max("rank").alias("last"))
                 .withColumn("upto", F.sum("words").over(in_order))
                 .join(certain.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                 .withColumn("spare", spare).drop("of", "target", "certain_words"))
    whole = (histogram.where(F.col("upto") <= F.col("spare")).groupBy("source").agg(F.max("last").alias("cut")))
    crossing = (histogram.where((F.col("upto") > F.col("spare")) & (F.col("upto") - F.col("words") <= F.col("spare")))
                .select(F.col("source").alias("of"), F.col("bin").alias("at"),
                        (F.col("spare") - F.col("upto") + F.col("words")).alias("room")))
    exact = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    inside = (binned.join(crossing, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("at")))
              .withColumn("upto", F.sum("size").over(exact))
              .where(F.col("upto") - F.col("size") / 2 <= F.col("room"))
              .groupBy("source").agg(F.max("rank").alias("cut")))
    return whole.unionByName(inside).groupBy("source").agg(F.max("cut").alias("cut"))


def _measured(docs: DataFrame, id_column: str, text_column: str, source_column: str,
              preference_column: str | None, seed: int, *more: Column) -> DataFrame:
    size = _words(F.col(text_column))
    given = (F.log2(size + F.lit(2.0)) if preference_column is None
             else F.coalesce(F.col(preference_column).cast("double"), F.lit(1.0)))
    bounded = F.greatest(F.lit(2.0**-30), F.least(F.lit(2.0**30), given))
    preference = F.when(given > 0, F.pow(F.lit(2.0), F.round(F.log2(bounded) * STEPS) / STEPS)).otherwise(0.0)
    return docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                       size.alias("size"), preference.alias("preference"),
                       _draw([F.col(id_column), F.col(text_column)], seed).alias("draw"), *more)


def _rates(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Per source (`of`) its size, target and rate: the expected copies of a document with preference 1.

    Documents with the highest preferences reach `max_copies` first. For each preference of a source, the rate is
    worked out as if all higher ones had reached it. That is never above the true rate, and equal to it for the
    right preference, so the largest is the answer. The window runs over a source's few different preferences.
    """
    falling = Window.partitionBy("source").orderBy(F.col("preference").desc())
    full = F.coalesce(F.sum("words").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("preference")).over(falling.rowsBetween(0, Window.unboundedFollowing))
    levels = (sizes.groupBy("source", "preference").agg(F.sum("size").alias("words"))
              .select("source", (full * max_copies).alias("full"), rest.alias("rest")))
    return (levels.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of", "source_size", "target")
            .agg(F.max(F.try_divide(F.col("target") - F.col("full"), F.col("rest"))).alias("rate")))


def _source_plan(sizes: DataFrame, weights: Sequence[float], max_copies: int, bins: int) -> DataFrame:
    """One row per source: its size, target, copies per document at preference 1 and rank cut."""
    spark = sizes.sparkSession
    rates = stored(_rates(sizes, source_targets(sizes, weights, max_copies), max_copies), scratch_folder(spark, "mix-rates"))
    ranked = _ranked(sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of"), max_copies)
    cuts = _cuts(ranked, bins)
    return stored(rates.join(cuts, F.col("of").eqNullSafe(F.col("source")), "left").drop("source"),
                  scratch_folder(spark, "mix-plan"))


def _with_copies(rows: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    extra = F.coalesce((F.col("rank") <= F.col("cut")).cast("bigint"), F.lit(0))
    return (_ranked(rows.join(plan, F.col("source").eqNullSafe(F.col("of"))), max_copies)
            .withColumn("copies", F.col("certain") + extra))


def plan_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                preference_column: str | None = None, bins: int = BINS, seed: int = SEED) -> DataFrame:
    """One row per input row: doc_id, source, size, source_size, target, copies.

    A NULL text has size 0 and, like every document without words, gets no copy beyond the certain ones. A
    NULL source is a source of its own. A NULL preference counts as 1, and a document whose preference is 0 or less is
    never taken, even if its source then misses its target. Exactly repeated rows draw the same number and are taken together.
    The same input and seed give the same copies.
    """
    sizes = stored(_measured(docs, id_column, text_column, source_column, preference_column, seed),
                   scratch_folder(docs.sparkSession, "mix-sizes"))
    return (_with_copies(sizes, _source_plan(sizes, weights, max_copies, bins), max_copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        preference_column: str | None = None, bins: int = BINS, seed: int = SEED) -> DataFrame:
    """The mixed documents: every input row as often as `plan_copies` takes it, with all its columns.

    Only the per-source plan is joined to the documents, so their texts are not shuffled while that plan is
    small enough for Spark to broadcast.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    measured = (docs, id_column, text_column, source_column, preference_column, seed)
    sizes = stored(_measured(*measured), scratch_folder(docs.sparkSession, "mix-sizes"))
    plan = _source_plan(sizes, weights, max_copies, bins)
    return (_with_copies(_measured(*measured, whole), plan, max_copies).where(F.col("copies") > 0)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))
