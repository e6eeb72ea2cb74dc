"""Texts grouped into blocks, so that corpus-wide facts about words reach them without one row per word.

A block holds the texts whose id hashes to it: about BLOCK_BYTES of text, unless a single one is longer. Its
task reports each distinct word or passage once, however often it occurs; facts about them come back per block.
A passage found in every document of the corpus thus costs one row per block, and no table has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED = 400_000
BLOCKS_PER_PARTITION = 4
BLOCK_BYTES = 16_000_000


class WordHashes(dict):
    """64-bit hash per word, computed once for each distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def block_counts(docs: DataFrame, text_column: str) -> tuple[int, int]:
    """How many blocks hold the texts, and how many buckets their facts: more for a larger corpus. Reads all texts once."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    needed = -(-size // BLOCK_BYTES)
    return max(needed, partitions(docs) * BLOCKS_PER_PARTITION), max(needed, partitions(docs))


def in_blocks(docs: DataFrame, id_column: str, text_column: str, blocks: int) -> DataFrame:
    """doc_id, content (UTF-8; NULL is empty) and block."""
    content = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), content.alias("content"),
                       F.pmod(F.xxhash64(id_column, F.length(text_column)), F.lit(blocks)).cast("int").alias("block"))


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def unpacked(column: pa.ChunkedArray, kind: np.dtype | type) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=kind) for x in column.to_pylist()]


def packed_by_byte(values: np.ndarray) -> bytes:
    """Like `packed`, with bytes of equal rank side by side: small or sorted numbers then compress well in a shuffle."""
    return packed(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T)


def unpacked_by_byte(column: pa.ChunkedArray, kind: np.dtype | type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(x.reshape(size, -1).T).view(kind).ravel() for x in unpacked(column, np.uint8)]


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, np.int64)
