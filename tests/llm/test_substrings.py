from __future__ import annotations

import random

import numpy as np

from matchup_features.llm import blocks, substrings

SCHEMA = "doc_id bigint, text string, kept string"


def direct(rows, window):
    """Kept words per row, by listing every window of every document."""
    first = {}
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, float("inf")), float("inf") if doc_id is None else doc_id)
    found = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (float("inf") if doc_id is None else doc_id):
                gone.update(range(i, i + window))
        found.append((-1 if doc_id is None else doc_id, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words),
                      len(gone)))
    return sorted(found)


def made_up_documents(seed):
    rng = random.Random(seed)
    passages = [[f"{c}{rng.randrange(9)}" for _ in range(n)] for c, n in zip("pqrstu", (12, 13, 14, 25, 40, 80), strict=True)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [rng.choice(["é", "A", "b", "c."]) for _ in range(rng.randint(0, 9))]
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            words += passage[start:]
        rows.append((i, " \t\n".join(words), "clash"))
    return rows + [(3, rows[50][1], None), (None, rows[7][1], None), (500, None, None), (501, "", None),
                   (502, "again and " * 20000, None), (503, "again and " * 20000, None)]


def test_repeats_match_listing_every_window(spark):
    for seed in (1, 2):
        rows = made_up_documents(seed)
        docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
        found = sorted((-1 if r.doc_id is None else r.doc_id, r.kept, r.n_words, r.n_removed)
                       for r in substrings.remove_repeats(docs).collect())
        assert found == direct(rows, substrings.WINDOW)


def test_other_window_lengths_and_empty_tables(spark):
    rows = made_up_documents(3)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.kept, r.n_words, r.n_removed)
                   for r in substrings.remove_repeats(docs, window=6).collect())
    assert found == direct(rows, 6)
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_that_share_one_of_two_hashes_stay_apart():
    hashes, checks = np.array([7, 7, 5, 7, 7, 9], np.uint64), np.array([1, 2, 1, 1, 2, 2], np.uint64)
    assert substrings.smallest_ids(hashes, checks, np.array([4, 3, 1, 2, 8, 0])).tolist() == [2, 3, 1, 2, 3, 0]


def test_more_text_makes_more_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a" * 500, None), (2, None, None)], SCHEMA)
    few = blocks.block_counts(docs, "text")
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 7)
    assert few == (32, 8) and blocks.block_counts(docs, "text") == (72, 72)


def test_repeats_across_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    rows = made_up_documents(4)
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.kept, r.n_words, r.n_removed)
                   for r in substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == direct(rows, substrings.WINDOW)
