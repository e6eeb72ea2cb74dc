"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; each is set if it is set in more than half of the document's shingle hashes.
Documents link if their fingerprints differ in at most `max_distance` bits. The search works on distinct
fingerprints, so any number of copies costs one row:

1. The 64 bits are cut into `max_distance` + 2 segments. Two linked fingerprints agree on at least two of
   them, so they meet in the group of some pair of segments.
2. Every group keeps a table of Hamming distances from its fingerprints to fixed reference fingerprints
   (pivots). By the triangle inequality, a pair whose distances to any one pivot differ by more than
   `max_distance` cannot be linked and is discarded. Rows are sorted by the first pivot's distance, so most
   pairs are never looked at.
3. Pairs that remain are verified bit by bit. A group reports one edge per fingerprint joined to a cluster,
   not every pair.

Connected components of these edges are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.components import components
from matchup_features.sources.workspace import scratch_folder, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
PIVOTS = 16
# Shingles whose bits are counted at once, and fingerprints compared at once.
COUNTED = 1 << 16
COMPARED = 1 << 10


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of UTF-8 text: A-Z lower-cased, words between ASCII white space, repeats counted.

    Text with fewer words than a shingle is one shingle; text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    ones = np.zeros(64, dtype=np.int64)
    n = max(1, len(words) - shingle_words + 1)
    for at in range(0, n, COUNTED):
        part = words[at:at + COUNTED + shingle_words - 1]
        shingles = zip(*[part[i:] for i in range(shingle_words)], strict=False) if n > 1 else [part]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: doc_id and its fingerprint as a signed 64-bit number. NULL text has none: 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    schema = f"doc_id {rows.schema[0].dataType.simpleString()}, fingerprint bigint"
    return rows.mapInArrow(hashed, schema)


def _segments(count: int) -> list[int]:
    edges = [64 * i // count for i in range(count + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def pivot_table(prints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distance from every fingerprint to every pivot, one row each."""
    return np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)


def cluster_edges(prints: np.ndarray, max_distance: int, pivots: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect all of the distinct `prints` linked within this group, as positions.

    Blocks of rows are compared with the rows that follow in the first pivot's order, as far as its distance
    allows. Memory is bounded by the block, whatever the group's size.
    """
    table = pivot_table(prints, pivots)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    edges = []
    reach = np.searchsorted(table[:, 0], table[:, 0].astype(np.int16) + max_distance, side="right")
    for start in range(0, len(prints), COMPARED):
        stop = min(start + COMPARED, len(prints))
        for other in range(start, int(reach[stop - 1]), COMPARED):
            end = min(other + COMPARED, int(reach[stop - 1]))
            near = np.ones((stop - start, end - other), dtype=bool)
            for k in range(len(pivots)):
                near &= np.abs(table[start:stop, k, None] - table[None, other:end, k]) <= max_distance
            left, right = np.nonzero(near)
            left, right = left + start, right + other
            keep = left < right
            left, right = left[keep], right[keep]
            linked = np.bitwise_count(prints[left] ^ prints[right]) <= max_distance
            for i, j in zip(left[linked].tolist(), right[linked].tolist(), strict=True):
                a, b = root(i), root(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    edges.append((int(order[i]), int(order[j])))
    return edges


def near_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE, pivots: int = PIVOTS) -> DataFrame:
    """Edges between distinct fingerprints that connect everything within `max_distance` bits: a, b.

    `prints` has one column of distinct fingerprints. Every linked pair is connected by the edges, directly or
    through other linked fingerprints.
    """
    masks = [_signed(a | b) for a, b in combinations(_segments(max_distance + 2), 2)]
    reference = np.random.default_rng(1).integers(0, 1 << 64, pivots, dtype=np.uint64)
    keyed = prints.toDF("fingerprint").select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                            for i, m in enumerate(masks)])).alias("key"),
    ).select("key.pair", "key.bits", "fingerprint")

    def edges_of(groups: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, int]]:
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        stops = np.r_[starts[1:], len(found)]
        for a, b in zip(starts[stops - starts > 1], stops[stops - starts > 1], strict=True):
            for i, j in cluster_edges(found[a:b], max_distance, reference):
                yield int(found[a + i]), int(found[a + j])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def output(groups: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            pairs = np.array(list(edges_of(groups, found)), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last group may go on in the next batch
        for batch in batches:
            key = np.empty(batch.num_rows, dtype=[("pair", np.int32), ("bits", np.int64)])
            key["pair"], key["bits"] = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            held.append((key, batch.column(2).to_numpy().view(np.uint64)))
            if key[-1] == held[0][0][0]:
                continue
            keys, found = (np.concatenate(x) for x in zip(*held, strict=True))
            last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield output(keys[:last], found[:last])
            held = [(keys[last:], found[last:])]
        if held:
            yield output(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return (keyed.repartition("pair", "bits").sortWithinPartitions("pair", "bits")
            .mapInArrow(search, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id among all documents reachable over links, the document itself included.
    Documents without words share fingerprint 0 and link like any other. A row without an id takes part in
    links, but component_id names only existing ids.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), scratch_folder(spark, "simhash"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      scratch_folder(spark, "simhash-distinct"))
    linked = components(near_pairs(distinct.select("fingerprint"), max_distance))
    placed = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select(F.col("fingerprint").alias("of"), "component_id")
    return (prints.join(named, F.col("fingerprint") == F.col("of"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """`docs` without documents that link to one with a smaller id; all columns are kept.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    dropped = (near_duplicates(docs, id_column, text_column, shingle_words, max_distance)
               .where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("dropped")).distinct())
    return docs.join(dropped, docs[id_column] == dropped["dropped"], "left_anti")
