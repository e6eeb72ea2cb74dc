from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_features.llm import brown
from matchup_features.sources.workspace import scratch_folder

SCHEMA = "doc_id bigint, text string, score string"


def likelihood(pairs, place):
    member = np.eye(place.max() + 1)[place]
    counts = member.T @ pairs @ member
    logs = lambda x: float((x[x > 0] * np.log(x[x > 0])).sum())
    return logs(counts) - logs(counts.sum(axis=0)) - logs(counts.sum(axis=1))


def test_no_single_move_improves_the_classes():
    rng = np.random.default_rng(1)
    pairs = rng.poisson(1.5, (14, 14)).astype(float)
    place = brown.exchange_clustering(pairs, classes=4, passes=100)
    best = likelihood(pairs, place)
    for word in range(14):
        for other in range(4):
            moved = place.copy()
            moved[word] = other
            assert likelihood(pairs, moved) <= best + 1e-6


def sentences(rows, seed=0):
    """Made-up text in which adjectives, nouns and verbs take turns."""
    rng = random.Random(seed)
    kinds = [[f"{k}{i}" for i in range(30)] for k in ("adj", "noun", "verb")]
    return [(i, " ".join(rng.choice(kinds[j % 3]) for j in range(rng.randint(6, 40))), None) for i in range(rows)]


def test_classes_predict_held_out_text_better_than_single_words(spark):
    docs = spark.createDataFrame(sentences(600), SCHEMA)
    found = brown.score_texts(docs, F.col("doc_id") % 5 != 0, classes=6).where("doc_id % 5 = 0").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.8 * found[1]


def test_words_that_do_not_start_the_clustering_find_their_classes(spark):
    docs = spark.createDataFrame(sentences(600), SCHEMA)
    found = brown.score_texts(docs, F.col("doc_id") % 5 != 0, classes=6, first_words=30).where("doc_id % 5 = 0").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.85 * found[1]


@pytest.mark.parametrize("own", [4, 1])
def test_a_word_picks_the_class_that_gains_most(own):
    rng = np.random.default_rng(2)
    pairs = rng.poisson(30, (5, 5)) * 50.0
    before, after = np.array([9, 0, 2, 0, 1.0]), np.array([0, 7, 0, 4, 1.0])
    gains = []
    for kind in range(4):
        moved = pairs.copy()
        moved[:, own] -= before
        moved[own] -= after
        moved[:, kind] += before
        moved[kind] += after
        gains.append(likelihood(moved, np.arange(5)))
    near = np.r_[before, after]
    at = np.flatnonzero(near)
    assert brown.best_classes(pairs, np.zeros(len(at), int), at, near[at], np.array([own])).tolist() == [np.argmax(gains)]


def test_blocks_name_words_by_the_same_short_numbers(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(400)).encode(), i % 5 != 0) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, content binary, learned boolean").repartition(3)
    blocks = docs.mapInArrow(brown._in_blocks, brown.BLOCK).localCheckpoint()
    names, totals, size, fresh = {}, {}, 0, 0
    for row in blocks.join(brown._vocabulary(blocks, 4), "block").collect():
        words = np.sort(np.frombuffer(row.words, np.uint64))
        numbers = [(k.bucket, int(n)) for k in row.known for n in np.cumsum(brown._restored(k.steps, k.size))]
        counts = np.concatenate([brown._restored(k.totals, k.size, np.int64) for k in row.known])
        for word, number, total in zip(words.tolist(), numbers, counts.tolist(), strict=True):
            assert names.setdefault(word, number) == number
            assert totals.setdefault(word, total) == total
        size += sum(len(k.steps) for k in row.known) / len(words) / 3
        fresh += sum(k.fresh for k in row.known)
    learned = Counter(t for _, text, used in rows if used for t in [*text.split(), b"\n"])
    assert len(set(names.values())) == len(names)
    assert sorted(n for n in totals.values() if n) == sorted(learned.values())
    assert fresh == len(learned)
    assert size < 2  # bytes a word; a hash takes 8


def test_later_passes_send_only_what_changed(spark):
    rows = [(i, text.encode(), i % 5 != 0) for i, text, _ in sentences(90, 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, content binary, learned boolean").repartition(3)
    blocks = docs.mapInArrow(brown._in_blocks, brown.BLOCK).localCheckpoint()
    known = brown._vocabulary(blocks, 4).localCheckpoint()
    texts, places = blocks.join(known, "block"), brown._places(known)
    pairs = np.random.default_rng(3).poisson(30, (5, 5)) * 5.0

    def start(row):
        return (np.frombuffer(row["words"], np.uint64) % np.uint64(5)).astype(np.int64)

    def chosen(row):
        return brown._fact(row, "chosen", "classes")

    def classes(found):
        return {(r.bucket, c.block): brown._restored(c.classes, c.size).tolist() for r in found.collect() for c in r.chosen}

    first = brown._choices(places.join(brown._neighbours(texts, start, None, 5, 4), "bucket"), pairs).localCheckpoint()
    present = texts.join(brown._returned(first.select("bucket", F.inline("chosen")), "chosen", "classes"), "block").localCheckpoint()
    afresh = brown._choices(places.join(brown._neighbours(present, chosen, None, 5, 4), "bucket"), pairs)
    changes = brown._neighbours(present, chosen, start, 5, 4)
    assert classes(brown._choices(places.join(first.drop("chosen"), "bucket").join(changes, "bucket"), pairs)) == classes(afresh)
    assert classes(afresh) != classes(first)
    unchanged = brown._neighbours(present, chosen, chosen, 5, 4).collect()
    assert {c.cells for r in unchanged for c in r.changes} == {0}


def test_only_the_scores_stay_on_disk(spark):
    folders = [Path(x.removeprefix("file:")) for x in (
        spark.conf.get("spark.sql.warehouse.dir"), scratch_folder(spark, "scores").rpartition("/")[0])]
    before = {p for f in folders for p in f.glob("word*")}
    docs = spark.createDataFrame(sentences(200), SCHEMA)
    assert brown.score_texts(docs, F.col("doc_id") % 5 != 0, classes=6, first_words=30).count() == 200
    assert {p for f in folders for p in f.glob("word*")} == before
    assert spark.conf.get(brown.FREE_SHUFFLES) == "false"


def test_single_word_scores_match_a_direct_computation(spark):
    rows = sentences(80, 3) + [(100, None, None), (101, "", None), (102, "NEW Word é É", None), (None, "adj1", None),
                               (103, "adj1 " * 30000, None), (0, "adj2", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    counts = Counter(t for i, text, _ in rows if i is not None and i % 4 for t in [*(text or "").encode().lower().split(), 0])
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (i if i is not None else -1, len(t), sum(counts[x] > 0 for x in t),
         round(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in t), 4))
        for i, t in ((i, [*(text or "").encode().lower().split(), 0]) for i, text, _ in rows))
    found = brown.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, round(r.base_score, 4))
                  for r in found) == expected
    assert {r.train_tokens for r in found} == {total}


def test_unseen_words_have_a_finite_and_lower_score(spark):
    rows = sentences(50, 4) + [(998, "adj1 unseen", None), (999, "adj1 noun1", None)]
    scores = {r.doc_id: r.score for r in brown.score_texts(
        spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 900, first_words=20).collect()}
    assert all(math.isfinite(s) and s < 0 for s in scores.values())
    assert scores[998] < scores[999]


def test_empty_tables(spark):
    assert brown.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    alone = brown.score_texts(spark.createDataFrame([(1, "a b", None)], SCHEMA), F.lit(False)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in alone] == [(3, 0, 0)]
    assert alone[0].base_score == pytest.approx(0.0)
