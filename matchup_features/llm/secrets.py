"""Find credentials in text, including parts that only matter together.

Three kinds are reported wherever they occur: values assigned to names such as `password`, access key
identifiers, and long hexadecimal strings. Three weaker kinds are common in harmless text too: bare
40-character tokens, account identifiers and endpoints. They are reported only where the other parts of a
credential lie within `SCOPE` characters. That interval join is a running maximum over the parts of a text in
order, so its cost grows with the number of parts, not with the number of pairs.

Equal texts are searched together: parts are kept per SHA-256 digest and joined back to every copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.sources.workspace import scratch_folder, stored

SCOPE = 200
ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kinds in the order in which spans at one place are listed.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "bare": r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{39}[A-Za-z0-9/+=](?![A-Za-z0-9/+=])",
    "account": r"(?i)\b(?:client|account|user|access_key)_?id[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.-]{4,}",
    "endpoint": r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?[^\x20\x09-\x0D\"'<>]*",
}
BASE = ["assign", "access", "hex"]
SHORTEST_ASSIGNED = 8
# What a weak kind needs nearby: an identifier for a bare token, a secret for an identifier or endpoint.
COMPLEMENTS = {"bare": ["access", "account"], "account": ["assign", "bare"], "endpoint": ["assign", "access"]}


def _parts(texts: DataFrame) -> DataFrame:
    """One row per match: digest, kind, start, end (code points, end exclusive).

    Splitting at a pattern gives what lies between its matches, so running lengths give their places.
    """
    def matches(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all("content", F.lit(pattern), F.lit(0))
        gaps = F.transform(F.split("content", pattern, -1), lambda gap: F.length(gap))
        each = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match")), lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("place"), x["gap"].alias("gap"), F.length(x["match"]).alias("length"),
            (F.length(F.regexp_extract(x["match"], ASSIGNED, 2)) if kind == "assign" else F.length(x["match"]))
            .alias("value")))
        nothing = F.array().cast("array<struct<kind:string,place:int,gap:int,length:int,value:int>>")
        return F.when(F.col("content").rlike(pattern), each).otherwise(nothing)

    each = F.explode(F.concat(*[matches(k, p) for k, p in PATTERNS.items()])).alias("part")
    in_order = Window.partitionBy("digest", "kind").orderBy("place")
    return (texts.select("digest", each).select("digest", "part.*").where(F.col("length").isNotNull()).distinct()
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_order))
            .where((F.col("kind") != "assign") | (F.col("value") >= SHORTEST_ASSIGNED))
            .select("digest", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Drop weak parts without a complement within `scope` characters before or after.

    A weak part that overlaps a certain one is the same text again: it is dropped and completes no other.
    """
    ordered = Window.partitionBy("digest").orderBy("start", "end", "kind")
    certain = F.col("kind").isin(BASE)
    covered = (F.coalesce(F.max(F.when(certain, F.col("end"))).over(ordered) > F.col("start"), F.lit(False))
               | F.coalesce(F.min(F.when(certain, F.col("start"))).over(ordered.rowsBetween(0, Window.unboundedFollowing))
                            < F.col("end"), F.lit(False)))
    parts = parts.withColumn("covered", covered).where(certain | ~F.col("covered")).drop("covered")
    earlier, later = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(1, Window.unboundedFollowing)
    near = F.lit(False)
    for weak, others in COMPLEMENTS.items():
        other = F.col("kind").isin(others)
        near = near | ((F.col("kind") == weak) & (
            F.coalesce(F.col("start") - F.max(F.when(other, F.col("end"))).over(earlier) <= scope, F.lit(False))
            | F.coalesce(F.min(F.when(other, F.col("start"))).over(later) - F.col("end") <= scope, F.lit(False))))
    return parts.withColumn("reported", F.col("kind").isin(BASE) | near).where("reported").drop("reported")


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 scope: int = SCOPE) -> DataFrame:
    """One row per input row: doc_id and spans, an array of (start, rank, end, kind) in that order.

    `rank` is the kind's place in `PATTERNS`. A NULL text is empty and has no spans, nor has any text without
    a match. Rows with repeated or NULL ids are searched like any other.
    """
    content = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("doc_id"), content.alias("content"),
                        F.sha2(content.cast("binary"), 256).alias("digest"))
    rank = F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), F.col("kind")).cast("int")
    spans = stored(_linked(_parts(texts), scope).groupBy("digest").agg(F.sort_array(F.collect_list(
        F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans")),
        scratch_folder(docs.sparkSession, "secret-spans")).withColumnRenamed("digest", "of")
    return (texts.join(spans, F.col("digest") == F.col("of"), "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
