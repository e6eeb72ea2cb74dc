from __future__ import annotations

import random

import numpy as np
import xxhash

from matchup_features.llm import simhash
from matchup_features.llm.components import components


def direct(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, distance):
    """Smallest position reachable over links, by comparing every pair."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def test_fingerprints_and_groups_match_comparing_all_pairs(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(n)) for n in (3, 4, 40, 200, 300)]
    texts = [None, "", " \n", "Ärger A", "ärger a", *base]
    for text in base:
        for _ in range(5):
            words = text.split()
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words).upper())
    texts.append("w " * 70000)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string").repartition(4)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [direct(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == grouped(prints, 4)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(grouped(prints, 4))


def test_edges_connect_all_linked_fingerprints(spark):
    rng = random.Random(4)
    prints = []
    for _ in range(60):
        print_ = rng.getrandbits(64)
        for _ in range(6):
            prints.append(print_)
            for _ in range(rng.randint(1, 5)):
                print_ ^= 1 << rng.randrange(64)
    prints = sorted(set(prints))
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    edges = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "f bigint").repartition(6))
    label = {r.node: r.component for r in components(edges).collect()}
    groups = {}
    for value, group in zip(signed, grouped(prints, 4), strict=True):
        groups.setdefault(group, set()).add(label.get(value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_large_groups_are_compared_in_blocks():
    rng = np.random.default_rng(0)
    centre = int(rng.integers(0, 1 << 63))
    prints = np.array(sorted({centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (2500, 2))}),
                      dtype=np.uint64)
    pivots = rng.integers(0, 1 << 64, 4, dtype=np.uint64)
    edges = simhash.cluster_edges(prints, 4, pivots)
    assert len(edges) == len(prints) - 1


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "x bigint, y bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    odd = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b c")], schema)
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(odd).collect())
    assert found == [(0, 0), (0, 1), (1, 1), (1, 1)]


def test_dropping_works_with_any_column_names(spark):
    rows = [(i, "one two three four five six", "x", 1) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, dropped string, component_id int")
    assert [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()] == rows[:1]
