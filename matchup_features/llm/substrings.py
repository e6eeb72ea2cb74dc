"""Remove passages that already occur in an earlier document, found by fixed-block anchors.

A passage is `window` consecutive words. Every document is cut into reference blocks of (window + 1) / 2 words
that don't overlap. Wherever a repeated passage lies, it covers at least one whole reference block of the
earlier document, so a rolling probe of the later one hits that block.

1. Anchors: all rolling probes and reference blocks are compared by hash. Only hashes with a reference block that
   another document repeats come back.
2. Extension: around every hit, all windows that contain it are compared at full length, by two independent
   64-bit hashes. Overlapping windows join up to the maximal repeat.
3. Words covered by a window that also starts in a document with a smaller id are removed.

Texts stay in blocks (see `blocks`), which exchange packed arrays of distinct hashes. A passage shared by any
number of documents costs one entry per block, and no pairs of documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchup_features.llm.blocks import WordHashes, block_counts, group_starts, in_blocks, packed_by_byte, unpacked_by_byte

WINDOW = 13
# Anchor hashes keep 30 bits besides their bucket; a chance match only adds windows to compare in full.
KEY_BITS = 30
NO_ID = np.iinfo(np.int64).max


class _Texts:
    """All words of a block's texts in one array."""

    def __init__(self, table: pa.Table, window: int):
        self.window, self.anchor = window, (window + 1) // 2
        hashes = WordHashes()
        self.words = [content.split() for content in table.column("content").to_pylist()]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.hashes = np.concatenate([hashes.of(w) for w in self.words] or [np.empty(0, np.uint64)])
        ids = np.array([NO_ID if i is None else i for i in table.column("doc_id").to_pylist()], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids, self.row = np.repeat(ids, self.sizes), np.repeat(np.arange(len(ids)), self.sizes)
        self.place = np.arange(len(self.hashes)) - np.repeat(self.starts, self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.place

    def rolling(self, words: int, which: int = 0) -> np.ndarray:
        """Hash of the `words` words from each place on; meaningless where fewer are left. `which` picks the hash."""
        random = np.random.default_rng([words, which])
        factors = random.integers(0, 1 << 63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        total = np.zeros(len(self.hashes), np.uint64)
        for i in range(min(words, len(total))):
            total[:len(total) - i] += self.hashes[i:] * factors[i]
        return total ^ (total >> np.uint64(32))

    def anchor_keys(self, buckets: int) -> np.ndarray:
        hashes = self.rolling(self.anchor)
        bucket = (hashes >> np.uint64(KEY_BITS)) % np.uint64(buckets)
        return ((bucket << np.uint64(KEY_BITS)) | (hashes & np.uint64((1 << KEY_BITS) - 1))).astype(np.int64)


def changes(*ordered: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns begins."""
    if not len(ordered[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in ordered], axis=0)])


def smallest_ids(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window the smallest id among the windows that equal it in both hashes."""
    order = np.argsort(hashes, kind="stable")
    same = np.r_[False, hashes[order][1:] == hashes[order][:-1], False]
    shared = order[same[1:] | same[:-1]]
    shared = shared[np.lexsort((checks[shared], hashes[shared]))]
    least, starts = ids.copy(), changes(hashes[shared], checks[shared])
    if len(starts):
        least[shared] = np.repeat(np.minimum.reduceat(ids[shared], starts), np.diff(np.r_[starts, len(shared)]))
    return least


def _by_bucket(keys: np.ndarray, buckets: int, key_to_bucket) -> Iterator[tuple[int, slice]]:
    """Slices of ascending bucket numbers."""
    bucket = key_to_bucket(keys)
    starts = group_starts(bucket)
    for a, b in zip(starts, np.r_[starts[1:], len(keys)], strict=True):
        yield int(bucket[a]), slice(a, b)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


_KEYS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary())])
_OWNERS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("checks", pa.binary()),
                     ("ids", pa.binary())])
_CLEAN = "doc_id bigint, kept string, n_words bigint, n_removed bigint"


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row per input row: doc_id, kept (the remaining words, joined by one space), n_words, n_removed.

    Words lie between ASCII white space and are compared unchanged. Windows are judged on the input. Ids are
    whole numbers; rows with one id don't remove each other's words, and rows without an id come after all
    others. NULL and empty texts have no words.
    """
    blocks, buckets = block_counts(docs, text_column)
    texts = in_blocks(docs, id_column, text_column, blocks)

    def probe(block: pa.Table) -> pa.Table:
        """Distinct probe hashes, with bit 0 set for reference blocks and bit 1 if several rows hold them."""
        t = _Texts(block, window)
        real = (t.left >= t.anchor) & (np.repeat(t.sizes, t.sizes) >= window)
        keys, row, place = t.anchor_keys(buckets)[real], t.row[real], t.place[real]
        order = np.argsort(keys, kind="stable")
        keys, row, reference = keys[order], row[order], (place[order] % t.anchor == 0)
        starts = group_starts(keys)
        if not len(starts):
            return _table([], _KEYS)
        several = np.maximum.reduceat(row, starts) > np.minimum.reduceat(row, starts)
        flags = np.logical_or.reduceat(reference, starts) + 2 * several.astype(np.int64)
        keys, number = keys[starts], block.column("block")[0].as_py()
        values = ((keys & ((1 << KEY_BITS) - 1)) << 2 | flags).astype(np.uint32)
        return _table([(b, number, packed_by_byte(values[s]))
                       for b, s in _by_bucket(keys, buckets, lambda k: k >> KEY_BITS)], _KEYS)

    def anchors(bucket: pa.Table) -> pa.Table:
        """For each block, those of its hashes that are anchors of a repeat."""
        lists = unpacked_by_byte(bucket.column("keys"), np.uint32)
        every = np.concatenate(lists)
        order = np.argsort(every >> 2, kind="stable")
        values, flags = (every >> 2)[order], (every & 3)[order]
        starts = group_starts(values)
        held = np.diff(np.r_[starts, len(values)]) > 1
        hit = (held | (np.bitwise_or.reduceat(flags, starts) > 1)) & (np.bitwise_or.reduceat(flags, starts) & 1 > 0)
        found = np.zeros(len(every), bool)
        found[order] = np.repeat(hit, np.diff(np.r_[starts, len(values)]))
        number, rows, at = bucket.column("bucket")[0].as_py(), [], 0
        for block, keys in zip(bucket.column("block").to_pylist(), lists, strict=True):
            mine = found[at:at + len(keys)]
            at += len(keys)
            if mine.any():
                rows.append((number, block, packed_by_byte(keys[mine] >> 2)))
        return _table(rows, _KEYS)

    def candidates(t: _Texts, hits: pa.Table) -> np.ndarray:
        """Starts of the windows that contain an anchor."""
        known = [np.int64(b) << KEY_BITS | k.astype(np.int64) for b, k in
                 zip(hits.column("bucket").to_pylist(), unpacked_by_byte(hits.column("keys"), np.uint32), strict=True)]
        if not known or not len(t.hashes):
            return np.empty(0, np.int64)
        hit = np.isin(t.anchor_keys(buckets), np.concatenate(known)) & (t.left >= t.anchor)
        upto = np.r_[0, np.cumsum(hit)]
        ends = np.minimum(np.arange(len(hit)) + window - t.anchor + 1, len(hit))
        return np.flatnonzero((upto[ends] > upto[:-1]) & (t.left >= window))

    def extend(block: pa.Table, hits: pa.Table) -> pa.Table:
        """Distinct windows around anchors, each with the smallest id that holds it in this block."""
        if not block.num_rows:
            return _table([], _OWNERS)
        t = _Texts(block, window)
        at = candidates(t, hits)
        hashes, checks, ids = t.rolling(window)[at], t.rolling(window, 1)[at], t.ids[at]
        order = np.lexsort((checks, hashes, hashes % np.uint64(buckets)))
        hashes, checks, ids = hashes[order], checks[order], ids[order]
        starts = changes(hashes, checks)
        if not len(starts):
            return _table([], _OWNERS)
        hashes, checks, ids = hashes[starts], checks[starts], np.minimum.reduceat(ids, starts)
        number = block.column("block")[0].as_py()
        return _table([(b, number, *map(packed_by_byte, (hashes[s], checks[s], ids[s]))) for b, s in
                       _by_bucket(hashes, buckets, lambda h: (h % np.uint64(buckets)).astype(np.int64))], _OWNERS)

    def first_owners(bucket: pa.Table) -> pa.Table:
        """For each block, the windows that a document of another block with a smaller id holds, and that id."""
        lists = unpacked_by_byte(bucket.column("hashes"), np.uint64)
        hashes, checks, ids = (np.concatenate(x) for x in (lists, unpacked_by_byte(bucket.column("checks"), np.uint64),
                                                           unpacked_by_byte(bucket.column("ids"), np.int64)))
        least = smallest_ids(hashes, checks, ids)
        number, rows, at = bucket.column("bucket")[0].as_py(), [], 0
        for block, mine in zip(bucket.column("block").to_pylist(), lists, strict=True):
            part = slice(at, at + len(mine))
            at += len(mine)
            earlier = least[part] < ids[part]
            if earlier.any():
                rows.append((number, block, *map(packed_by_byte, (mine[earlier], checks[part][earlier], least[part][earlier]))))
        return _table(rows, _OWNERS)

    def clean(block: pa.Table, owners: pa.Table) -> pa.Table:
        if not block.num_rows:
            return _table([], pa.schema([("doc_id", pa.int64()), ("kept", pa.string()), ("n_words", pa.int64()),
                                         ("n_removed", pa.int64())]))
        t = _Texts(block, window)
        at = np.flatnonzero(t.left >= window)
        hashes = np.concatenate([t.rolling(window)[at], *unpacked_by_byte(owners.column("hashes"), np.uint64)])
        checks = np.concatenate([t.rolling(window, 1)[at], *unpacked_by_byte(owners.column("checks"), np.uint64)])
        ids = np.concatenate([t.ids[at], *unpacked_by_byte(owners.column("ids"), np.int64)])
        change = np.zeros(len(t.hashes) + 1, np.int64)
        if len(at):
            least = smallest_ids(hashes, checks, ids)
            repeated = at[least[:len(at)] < t.ids[at]]
            np.add.at(change, repeated, 1)
            np.add.at(change, repeated + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept, removed = [], []
        for words, start in zip(t.words, t.starts, strict=True):
            mine = gone[start:start + len(words)]
            removed.append(int(mine.sum()))
            left = [w for w, g in zip(words, mine.tolist(), strict=True) if not g] if removed[-1] else words
            kept.append(b" ".join(left))
        return pa.table({"doc_id": block.column("doc_id"), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(t.sizes), "n_removed": pa.array(removed, pa.int64())})

    keys, owned = "bucket int, block int, keys binary", "bucket int, block int, hashes binary, checks binary, ids binary"
    by_block = texts.groupBy("block")
    hits = by_block.applyInArrow(probe, keys).groupBy("bucket").applyInArrow(anchors, keys)
    owners = (by_block.cogroup(hits.groupBy("block")).applyInArrow(extend, owned)
              .groupBy("bucket").applyInArrow(first_owners, owned))
    return by_block.cogroup(owners.groupBy("block")).applyInArrow(clean, _CLEAN)
