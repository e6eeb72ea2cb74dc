from __future__ import annotations

import random
from collections import Counter

import pytest

from matchup_features.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, rank int"


def filled(sizes, weights, limit):
    """Targets by repeated resharing of what exceeds `limit` times a source's size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, target, free = sum(sizes.values()), {}, set(order)
    while free:
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > limit * sizes[s]}
        if not over:
            return target | share
        target |= {s: limit * sizes[s] for s in over}
        free -= over
    return target


def documents(seed=3, rows=3000):
    rng = random.Random(seed)
    names = ["b", "a", "é", "Z", None, "tiny"]
    return [(i, "w " * rng.choice([0, 1, 5, 20, 60]), rng.choices(names, [30, 8, 5, 5, 5, 0.3])[0], i)
            for i in range(rows)] + [(rows, None, "a", 0), (rows + 1, "w " * 5000, "b", 0)]


def test_sources_come_near_their_targets(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_copies(docs, bins=16).collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    expected = filled(sizes, mixing.WEIGHTS, mixing.MAX_COPIES)
    taken, longest = Counter(), Counter()
    for r in plan:
        assert 0 <= r.copies <= mixing.MAX_COPIES
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.copies * r.size
        longest[r.source] = max(longest[r.source], r.size)
    assert len(plan) == len(rows)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= longest[source] / 2 + 1


def test_the_mix_repeats_whole_rows_as_planned(spark):
    docs = spark.createDataFrame(documents(5, 400), SCHEMA)
    planned = {r.doc_id: r.copies for r in mixing.plan_copies(docs).collect() if r.copies}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == planned


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "w w w", "one" if i % 2 else "two", 2 if i % 4 < 2 else 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = Counter()
    for r in mixing.plan_copies(docs, weights=(1.0, 3.0), preference_column="rank").collect():
        copies[r.source, r.doc_id % 4 < 2] += r.copies
    assert copies["one", True] > 1.7 * copies["one", False]


def test_the_draw_takes_the_documents_that_rank_first(spark):
    """Copies by a direct computation: solve the rate by bisection, then walk down the ranks of one source."""
    docs = spark.createDataFrame(documents(9, 1500), SCHEMA)
    sizes = mixing._measured(docs, "doc_id", "text", "source", None, mixing.SEED).collect()
    plan = {r.doc_id: r for r in mixing.plan_copies(docs, bins=8).collect()}
    for source in {r.source for r in sizes}:
        rows = [r for r in sizes if r.source == source and r["size"]]
        target, low, high = plan[rows[0].doc_id].target, 0.0, 100.0
        for _ in range(200):
            rate = (low + high) / 2
            enough = sum(r["size"] * min(3, rate * r.preference) for r in rows) >= target * (1 - 1e-12)
            low, high = (low, rate) if enough else (rate, high)
        expected = {r.doc_id: min(3, high * r.preference) for r in rows}
        if target > 2.999 * sum(r["size"] for r in rows):
            assert all(plan[r.doc_id].copies == 3 for r in rows)
            continue
        assert len({round(e, 6) for e in expected.values()}) > 1
        copies = {i: int(e + 1e-9) for i, e in expected.items()}
        room = target - sum(copies[r.doc_id] * r["size"] for r in rows)
        chance = {i: e - copies[i] for i, e in expected.items()}
        odds = lambda r: r.draw / (1 - r.draw) * (1 - chance[r.doc_id]) / chance[r.doc_id]
        for r in sorted((r for r in rows if chance[r.doc_id] > 1e-9), key=odds):
            if r["size"] / 2 > room:
                break
            copies[r.doc_id] += 1
            room -= r["size"]
        assert {r.doc_id: plan[r.doc_id].copies for r in rows} == copies


def test_tables_without_words(spark):
    assert mixing.plan_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    empty = spark.createDataFrame([(1, None, None, 0), (2, " \t", "a", 0), (None, "", "a", 0)], SCHEMA)
    assert {r.copies for r in mixing.plan_copies(empty).collect()} <= {0, 1, 2, 3}
    assert mixing.mix(empty).count() >= 0
