"""Score text with a class-based bigram model (Brown clustering).

Classes are found by exchange clustering: words move to the class in which the corpus becomes most likely. The most
frequent words start it, one moving at a time. Passes over the whole vocabulary follow: in each, every learned word,
frequent or rare, picks its best class given the classes of all others, until the corpus gets no likelier. A word's
probability is

    (1 - SMOOTHING) * P(class | class of the word before) * P(word | class) + SMOOTHING * P(word)

Words that the training corpus lacks have no class: they count by P(word), and the class after them is drawn
regardless of what stands before.

Word and class-pair counts cover the whole training corpus. The vocabulary stays distributed: texts are stored in
blocks, each with a list of its own words, and words are dealt to buckets by their hashes. The buckets first number their
words. In a pass, every block reports which classes stand next to its words, words pick their class in buckets, and the
choices return to the blocks. The buckets remember what stood next to their words, so that later passes report only what
changed. Tables are stored by block or by bucket, so that joining them moves nothing, and dropped once no pass needs them.
Only the pair counts of the words that start and of the classes, tables of fixed size, reach the Spark driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_features.llm.blocks import WordHashes, packed, partitions
from matchup_features.sources.workspace import scratch_folder, stored

CLASSES = 20
# Words that start the clustering, and how often they may take turns.
FIRST_WORDS = 800
PASSES = 10
# Passes over all words end once one raises the log likelihood by less than this much a token.
LEAST_GAIN = 0.002
SMOOTHING = 0.1
ADDED = 0.1
# A block is closed once it holds so many tokens; texts are split into words so many at a time.
BLOCK_TOKENS = 1 << 20
# Words choose their classes in buckets that stand for about so many tokens of the corpus.
BUCKET_TOKENS = 1 << 21
TEXTS = 200
# Closes every text; no word contains white space, so none is equal to it.
END = xxhash.xxh64_intdigest(b"\n")
# Spark then deletes the shuffle files of a query when it ends, so that they don't pile up from pass to pass.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BLOCK = "block bigint, doc_id array<bigint>, train_tokens bigint, sizes binary, learned binary, tokens binary, words binary"


def _tokens(contents: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, ends included, and the number of tokens per text. A-Z are lower-cased."""
    lists = [hashes.of(c.lower().split()) for c in contents]
    end = np.array([END], np.uint64)
    return (np.concatenate([x for words in lists for x in (words, end)] or [end[:0]]),
            np.array([len(x) + 1 for x in lists], np.int64))


def _term(x: np.ndarray) -> np.ndarray:
    return np.where(x > 0, x * np.log(np.maximum(x, 1e-300)), 0.0)


def exchange_clustering(pairs: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """Class of each word from the counts of word pairs (row: first word, column: second).

    Words start in classes by turns. Moving one word changes one row and one column of the class-pair counts,
    so the likelihood of every possible move is found from those alone.
    """
    words = len(pairs)
    classes = max(1, min(classes, words))
    place = np.arange(words) % classes
    member = np.eye(classes)[place]
    counts = member.T @ pairs @ member
    after, before = pairs @ member, pairs.T @ member

    for _ in range(passes):
        moved = False
        for w in range(words):
            old, own = place[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            counts[old] -= right
            counts[:, old] -= left
            counts[old, old] -= own
            # Wherever w goes, its neighbours' classes gain the pairs they form with it.
            rows, columns = counts.sum(axis=1) + left, counts.sum(axis=0) + right
            # Gain of adding w to each class: its row, its column, the cell where they meet, and both totals.
            corner = counts.diagonal()
            gain = (_term(counts + right).sum(axis=1) - _term(counts).sum(axis=1)
                    + _term(counts + left[:, None]).sum(axis=0) - _term(counts).sum(axis=0)
                    - _term(corner + right) - _term(corner + left) + _term(corner)
                    + _term(corner + right + left + own)
                    - _term(rows + right.sum() + own) + _term(rows) - _term(columns + left.sum() + own) + _term(columns))
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            counts[new] += right
            counts[:, new] += left
            counts[new, new] += own
            if new != old:
                moved, place[w] = True, new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return place


def best_classes(pairs: np.ndarray, word: np.ndarray, context: np.ndarray, n: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The class in which each word makes the corpus most likely while all other words stay where they are.

    `pairs` counts class pairs; its last row and column stand for all words without a class. `own` is each word's
    present class. `word`, `context` and `n` tell how often a class stands before a word (context: the class) or after
    it (context: the class plus the length of `pairs`). Pairs between a word's old and new class change on both sides at once, which is left out here:
    it hardly matters unless a word makes up most of a class.
    """
    classes = len(pairs) - 1
    cells = np.concatenate([pairs[:, :classes], pairs[:classes].T])
    gain = np.zeros((len(own), classes))
    # Most words are rare, so that few different counts occur: each is worked out once.
    width = int(n.max(initial=0)) + 1
    different, which = np.unique(context * width + n.astype(np.int64), return_inverse=True)
    near, times = different // width, (different % width).astype(float)
    present = own[word]
    for kind, counts in enumerate(cells.T):
        others = counts[near]
        added = (_term(others + times) - _term(others))[which]
        # The pairs of a word's present class hold its own, which are taken out before it is tried there.
        here = np.flatnonzero(present == kind)
        others = np.maximum(counts[context[here]] - n[here], 0)
        added[here] = _term(others + n[here]) - _term(others)
        gain[:, kind] = np.bincount(word, added, len(own))
    present = own[:, None] == np.arange(classes)
    for side, totals in ((context <= classes, pairs.sum(axis=0)), (context > classes, pairs.sum(axis=1))):
        added = np.bincount(word[side], n[side], len(own))[:, None]
        others = np.maximum(totals[:classes] - np.where(present, added, 0), 0)
        gain -= _term(others + added) - _term(others)
    best = gain.argmax(axis=1)
    stay = np.minimum(own, classes - 1)
    rows = np.arange(len(own))
    return np.where((own < classes) & (gain[rows, best] <= gain[rows, stay] + 1e-9), own, best)


def log_likelihood(pairs: np.ndarray) -> float:
    """Of the corpus under the class model, less a part that no change of classes alters."""
    return float(_term(pairs).sum() - _term(pairs.sum(axis=0)).sum() - _term(pairs.sum(axis=1)).sum())


def _squeezed(numbers: np.ndarray) -> bytes:
    """32-bit or 64-bit integers, compressed with bytes of equal rank side by side."""
    return pa.compress(packed(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T), codec="zstd", asbytes=True)


def _restored(data: bytes, count: int, kind: type = np.int32) -> np.ndarray:
    size = np.dtype(kind).itemsize
    flat = pa.decompress(data, decompressed_size=size * count, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(flat, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _block(number: int, parts: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row: the texts' ids, sizes and tokens, as places in the list of the block's words (frequent ones first)."""
    ids = pa.concat_arrays([p[0] for p in parts])
    learned, sizes, tokens = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))
    words, place, n = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty(len(words), np.int32)
    rank[order] = np.arange(len(words))
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
         pa.array([int(sizes[learned].sum())]),
         *(pa.array([x], pa.binary()) for x in (packed(sizes), packed(learned), _squeezed(rank[place]), packed(words[order])))],
        names=["block", "doc_id", "train_tokens", "sizes", "learned", "tokens", "words"])


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, parts, held, number = WordHashes(), [], 0, TaskContext.get().partitionId() << 32
    for part in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
        tokens, sizes = _tokens(part.column(1).to_pylist(), hashes)
        parts.append((part.column(0), part.column(2).to_numpy(zero_copy_only=False).astype(bool), sizes, tokens))
        held += len(tokens)
        if held >= BLOCK_TOKENS:
            yield _block(number, parts)
            parts, held, number = [], 0, number + 1
    if parts:
        yield _block(number, parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _learned_tokens(row: dict) -> np.ndarray:
    sizes = np.frombuffer(row["sizes"], np.int64)
    return _restored(row["tokens"], int(sizes.sum()))[np.repeat(np.frombuffer(row["learned"], bool), sizes)]


def _pair_counts(blocks: DataFrame, kinds: Callable[[dict], np.ndarray], size: int, end: int) -> np.ndarray:
    """How often each kind of word follows each other. `kinds` gives the kind of each word of a block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for row in _rows(batches):
            kind = kinds(row)[_learned_tokens(row)].astype(np.int64)
            # The end of the text before stands before a text's first word.
            total += np.bincount(np.r_[end, kind[:-1]] * size + kind, minlength=size * size) if len(kind) else 0
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["pair", "n"])

    rows = (blocks.drop("doc_id").mapInArrow(count, "pair bigint, n bigint")
            .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    pairs = np.zeros(size * size)
    pairs[rows["pair"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return pairs.reshape(size, size)


def _by_bucket(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts a block's words by hash, the buckets they fall into, and where each bucket's words end.

    A bucket takes a range of hashes, so that this order is also by bucket.
    """
    order = np.argsort(words)
    bucket = (words[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    found, starts = np.unique(bucket.astype(np.int64), return_index=True)
    return order, found, np.r_[starts[1:], len(words)]


def _fact(row: dict, facts: str, name: str, kind: type = np.int32) -> np.ndarray:
    """What the buckets found about each word of a block, in the order of its words."""
    order = np.argsort(np.frombuffer(row["words"], np.uint64))
    found = np.empty(len(order), kind)
    found[order] = np.concatenate([_restored(f[name], f["size"], kind) for f in row[facts]])
    return found


def _joined(rows: pa.Table, name: str, sizes: list[int], kind: type = np.int32) -> np.ndarray:
    return np.concatenate([_restored(x, size, kind) for x, size in zip(rows[name].to_pylist(), sizes)])


def _stored_by(key: str, rows: DataFrame, purpose: str, tables: list[str]) -> DataFrame:
    """Store `rows` by `key`, so that joins by it leave them in place. The table's name joins `tables`."""
    table = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex}"
    tables.append(table)
    rows.write.bucketBy(partitions(rows), key).format("parquet").saveAsTable(table)
    return rows.sparkSession.table(table)


def _drop(spark: SparkSession, tables: list[str], first: int, last: int | None = None) -> None:
    """Drop some of the tables that `_stored_by` made, with their files."""
    for table in tables[first:last]:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    del tables[first:last]


def _returned(found: DataFrame, name: str, *columns: str) -> DataFrame:
    """What all buckets found about the words of a block, in one row."""
    return found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "size", *columns))).alias(name))


def _vocabulary(blocks: DataFrame, buckets: int) -> DataFrame:
    """One row per block: by bucket, the number and the corpus-wide count of each of its words.

    Words are numbered within their bucket, by hash. `fresh` counts the learned words that no earlier row of the bucket has.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = np.frombuffer(row["words"], np.uint64)
            n = np.bincount(_learned_tokens(row), minlength=len(words))
            order, found, ends = _by_bucket(words, buckets)
            parts = np.split(order, ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.full(len(found), row["block"])), pa.array([len(p) for p in parts], pa.int32()),
                 pa.array([_squeezed(words[p]) for p in parts], pa.binary()),
                 pa.array([_squeezed(n[p].astype(np.int32)) for p in parts], pa.binary())],
                names=["bucket", "block", "size", "words", "n"])

    def number(rows: pa.Table) -> pa.Table:
        sizes = rows["size"].to_pylist()
        words, first, place = np.unique(_joined(rows, "words", sizes, np.uint64), return_index=True, return_inverse=True)
        total = np.bincount(place, _joined(rows, "n", sizes), len(words)).astype(np.int64)
        ends = np.cumsum(sizes)
        fresh = np.bincount(np.searchsorted(ends, first[total > 0], side="right"), minlength=len(sizes))
        places = np.split(place, ends[:-1])
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "size": rows["size"], "fresh": pa.array(fresh),
                         "steps": pa.array([_squeezed(np.diff(p, prepend=0).astype(np.int32)) for p in places], pa.binary()),
                         "totals": pa.array([_squeezed(total[p]) for p in places], pa.binary())})

    found = (blocks.mapInArrow(listed, "bucket bigint, block bigint, size int, words binary, n binary").groupBy("bucket")
             .applyInArrow(number, "block bigint, bucket bigint, size int, fresh bigint, steps binary, totals binary"))
    return _returned(found, "known", "fresh", "steps", "totals")


def _most_frequent(texts: DataFrame, count: int) -> list[int]:
    """The `count` most frequent learned words besides the end of a text. Each is among the most frequent of its blocks."""
    end = np.array([END], np.uint64).view(np.int64)[0]

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, total = np.frombuffer(row["words"], np.int64), _fact(row, "known", "totals", np.int64)
            able = np.flatnonzero((total > 0) & (words != end))
            best = able[np.lexsort((words[able], -total[able]))[:count]]
            yield pa.RecordBatch.from_arrays([pa.array(words[best]), pa.array(total[best])], names=["word", "total"])

    return [r.word for r in texts.mapInArrow(leading, "word bigint, total bigint").distinct()
            .orderBy(F.desc("total"), "word").limit(count).collect()]


def _places(known: DataFrame) -> DataFrame:
    """One row per bucket: by block, the numbers of the words that it shares with the bucket."""
    return (known.select("block", F.inline("known")).groupBy("bucket")
            .agg(F.sort_array(F.collect_list(F.struct("block", "size", "steps"))).alias("places")))


def _neighbours(texts: DataFrame, kinds: Callable[[dict], np.ndarray], former: Callable[[dict], np.ndarray] | None,
                size: int, buckets: int) -> DataFrame:
    """One row per bucket: by block, how often each class stands next to each word, less how often it did before.

    `kinds` gives the present class of a block's words and `former` the one before. Without it, everything is new, and
    the present classes (`own`) are sent too. `size` counts the classes, with one more for words that have none.
    """
    contexts = 2 * size

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, tokens = np.frombuffer(row["words"], np.uint64), _learned_tokens(row)
            order, found, ends = _by_bucket(words, buckets)
            small = np.int32 if len(words) * contexts < 1 << 31 else np.int64
            own, base = kinds(row).astype(small), np.empty(len(words), small)
            base[order] = np.arange(len(words), dtype=small) * contexts
            at = base[tokens]

            def cells(kind: np.ndarray, moved: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
                # Every text ends with the same token, so the block's last one serves as the one before its first.
                near = kind[tokens]
                left, right = (moved, moved) if isinstance(moved, slice) else (np.roll(moved, 1), np.roll(moved, -1))
                return np.unique(np.concatenate([at[left] + np.roll(near, 1)[left],
                                                 at[right] + np.roll(near, -1)[right] + small(size)]), return_counts=True)

            if former is None:
                cell, n = cells(own, slice(None))
            else:
                was = former(row).astype(small)
                moved = (was != own)[tokens]
                (new, more), (old, less) = cells(own, moved), cells(was, moved)
                cell, place = np.unique(np.concatenate([new, old]), return_inverse=True)
                n = np.bincount(place, np.concatenate([more, -less]), len(cell))
                cell, n = cell[n != 0], n[n != 0]
            of_word, context = np.divmod(cell, small(contexts))
            per_word = np.bincount(of_word, minlength=len(words)).astype(np.int32)
            edges = np.r_[0, np.cumsum(per_word)][np.r_[0, ends]]
            own, context, n = own[order].astype(np.int32), context.astype(np.int32), n.astype(np.int32)
            parts = [(None if former else _squeezed(own[a:b]), _squeezed(per_word[a:b]), _squeezed(context[c:d]), _squeezed(n[c:d]))
                     for a, b, c, d in zip(np.r_[0, ends[:-1]], ends, edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.full(len(found), row["block"])), pa.array(np.diff(edges)),
                 *(pa.array(column, pa.binary()) for column in zip(*parts))],
                names=["bucket", "block", "cells", "own", "per_word", "context", "n"])

    return (texts.mapInArrow(changes, "bucket bigint, block bigint, cells bigint, own binary, per_word binary, context binary, "
                                      "n binary").groupBy("bucket")
            .agg(F.sort_array(F.collect_list(F.struct("block", "cells", "own", "per_word", "context", "n"))).alias("changes")))


def _choices(words: DataFrame, pairs: np.ndarray) -> DataFrame:
    """One row per bucket: the newly chosen class of each word, also by block, and what stands next to the words.

    `words` has the places of the words and the changes next to them, which add to this function's last result if that is there.
    `pairs` are the class-pair counts, with a last row and column for words without a class. Words that were not
    learned get the number of classes as their class.
    """
    classes = len(pairs) - 1
    contexts = 2 * len(pairs)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            blocks, sizes = [p["block"] for p in row["places"]], [p["size"] for p in row["places"]]
            places = [np.cumsum(_restored(p["steps"], p["size"])) for p in row["places"]]
            place, sent = np.concatenate(places), row["changes"]
            count = int(place.max()) + 1

            def joined(name: str, lengths: list[int]) -> np.ndarray:
                return np.concatenate([_restored(x[name], length) for x, length in zip(sent, lengths, strict=True)])

            cells = [x["cells"] for x in sent]
            n = np.bincount(np.repeat(place, joined("per_word", sizes)) * contexts + joined("context", cells),
                            joined("n", cells), count * contexts)
            if "near" in row:
                own = _restored(row["own"], count).astype(np.int64)
                n[np.cumsum(_restored(row["near"], row["cells"], np.int64))] += _restored(row["n"], row["cells"], np.int64)
            else:
                own = np.empty(count, np.int64)
                own[place] = joined("own", sizes)
            total = n.reshape(count, contexts)[:, :len(pairs)].sum(axis=1)
            at = np.flatnonzero(n)
            kind = best_classes(pairs, at // contexts, at % contexts, n[at], own)
            kind = np.where(total == 0, classes, kind).astype(np.int32)
            yield pa.RecordBatch.from_pylist([{
                "bucket": row["bucket"], "own": _squeezed(kind), "cells": len(at), "near": _squeezed(np.diff(at, prepend=0)),
                "n": _squeezed(n[at].astype(np.int64)),
                "chosen": [{"block": b, "size": size, "classes": _squeezed(kind[p])} for b, size, p in zip(blocks, sizes, places)],
            }], schema)

    schema = pa.schema([("bucket", pa.int64()), ("own", pa.binary()), ("cells", pa.int64()), ("near", pa.binary()), ("n", pa.binary()),
                        ("chosen", pa.list_(pa.struct([("block", pa.int64()), ("size", pa.int32()), ("classes", pa.binary())])))])
    return words.mapInArrow(choose, "bucket bigint, own binary, cells bigint, near binary, n binary, "
                                    "chosen array<struct<block: bigint, size: int, classes: binary>>")


def score_texts(docs: DataFrame, learned_from: Column, id_column: str = "doc_id", text_column: str = "text",
                classes: int = CLASSES, first_words: int = FIRST_WORDS) -> DataFrame:
    """One row per input row: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words of a text and its end. The model learns from rows where `learned_from` holds. `score`
    is the log10 probability of the text under the class model, and `base_score` under single-word frequencies;
    10 ** (-score / n_tokens) is the perplexity. A NULL text is empty: its end alone. With nothing to learn from,
    every token is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("content"),
                        F.coalesce(learned_from, F.lit(False)).alias("learned"))
    tables: list[str] = []
    freed = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        blocks = _stored_by("block", texts.mapInArrow(_in_blocks, BLOCK), "word-blocks", tables)
        return stored(_scored(blocks, classes, first_words, tables), scratch_folder(spark, "text-scores"))
    finally:
        spark.conf.set(FREE_SHUFFLES, freed)
        _drop(spark, tables, 0)


def _scored(blocks: DataFrame, classes: int, first_words: int, tables: list[str]) -> DataFrame:
    """Find classes over `blocks` and score the same blocks. What they need is stored in `tables`."""
    spark = blocks.sparkSession
    train_tokens = blocks.agg(F.sum("train_tokens")).first()[0] or 0
    buckets = 1 + train_tokens // BUCKET_TOKENS
    known = _stored_by("block", _vocabulary(blocks.drop("doc_id"), buckets), "word-counts", tables)
    distinct = known.agg(F.sum(F.aggregate("known", F.lit(0).cast("bigint"), lambda n, k: n + k["fresh"]))).first()[0] or 0
    whole = blocks.join(known, "block")
    texts = whole.drop("doc_id")
    top = [int(np.array([END], np.uint64).view(np.int64)[0]), *_most_frequent(texts, first_words)]
    order = np.argsort(np.array(top, np.int64).view(np.uint64))
    clustered = np.array(top, np.int64).view(np.uint64)[order]

    def slots(row: dict) -> np.ndarray:
        found = np.frombuffer(row["words"], np.uint64)
        at = np.minimum(np.searchsorted(clustered, found), len(clustered) - 1)
        return np.where(clustered[at] == found, order[at], len(top))

    pairs = _pair_counts(blocks.drop("doc_id"), slots, len(top) + 1, 0)
    place = exchange_clustering(pairs[:-1, :-1], classes)
    classes, first = int(place.max()) + 1, int(place[0])
    member = np.eye(classes + 1)[np.r_[place, classes]]

    def at_first(row: dict) -> np.ndarray:
        return np.r_[place, classes][slots(row)]

    def chosen(row: dict, name: str = "chosen") -> np.ndarray:
        # The end of a text keeps its class.
        return np.where(np.frombuffer(row["words"], np.uint64) == END, first, _fact(row, name, "classes"))

    def choose(present: DataFrame, words: DataFrame, kinds: Callable[[dict], np.ndarray],
               former: Callable[[dict], np.ndarray] | None, pairs: np.ndarray) -> tuple[DataFrame, DataFrame, np.ndarray]:
        near = _neighbours(present, kinds, former, classes + 1, buckets)
        found = _stored_by("bucket", _choices(words.join(near, "bucket"), pairs), "word-neighbours", tables)
        facts = _stored_by("block", _returned(found.select("bucket", F.inline("chosen")), "chosen", "classes"), "word-classes", tables)
        return found.drop("chosen"), facts, _pair_counts(blocks.drop("doc_id").join(facts, "block"), chosen, classes + 1, first)

    places = _stored_by("bucket", _places(known), "word-places", tables)
    lasting = len(tables)
    _, facts, pairs = choose(texts, places, at_first, None, member.T @ pairs @ member)
    # The first pass gives most words a class, so the second counts afresh. Later ones report changes.
    before, words, former = texts, places, None
    while True:
        found, changed, moved = choose(before.join(facts, "block"), words, chosen, former, pairs)
        gain = log_likelihood(moved) - log_likelihood(pairs)
        if gain > 0:
            before, former = texts.join(facts.withColumnRenamed("chosen", "former"), "block"), partial(chosen, name="former")
            words, facts, pairs = places.join(found, "bucket"), changed, moved
        if gain <= LEAST_GAIN * train_tokens:
            break
        # A pass stores two tables, and the next one reads those of the last two passes.
        _drop(spark, tables, lasting, -4)
    moves = pairs[:-1, :-1]
    sizes = np.r_[np.maximum(moves.sum(axis=0), 1), 1]
    # The last row serves words after an unknown one.
    moves = np.concatenate([moves, moves.sum(axis=0, keepdims=True)]) + 0.5
    moves = np.c_[moves / moves.sum(axis=1, keepdims=True), np.zeros(classes + 1)]
    unknown = ADDED / (train_tokens + ADDED * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            counts = np.frombuffer(row["sizes"], np.int64)
            tokens = _restored(row["tokens"], int(counts.sum()))
            total, kind = _fact(row, "known", "totals", np.int64), chosen(row)
            single = (total + ADDED) / (train_tokens + ADDED * (distinct + 1))
            within = (1 - SMOOTHING) * (1 - unknown) * total / sizes[kind]
            rest = np.where(total > 0, SMOOTHING, 1) * single
            after = kind[tokens]
            both = moves[np.r_[first, after[:-1]], after] * within[tokens] + rest[tokens]
            starts = np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_id"], pa.int64()), pa.array(counts),
                 pa.array(np.add.reduceat((total > 0).astype(np.int64)[tokens], starts)),
                 pa.array(np.add.reduceat(np.log10(single)[tokens], starts)),
                 pa.array(np.add.reduceat(np.log10(both), starts))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return (whole.join(facts, "block")
            .mapInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumn("train_tokens", F.lit(train_tokens).cast("bigint")))
