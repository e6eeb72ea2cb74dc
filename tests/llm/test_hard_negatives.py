from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_features.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector int"


def brute_force(rows, step):
    """Every anchor against every row, one pair at a time."""
    size = max(len(v) for _, v, _ in rows)
    known = {(i, tuple(int(np.floor(256 * float(np.float32(x)))) for x in v) + (0,) * (size - len(v)), label) for i, v, label in rows}
    found = []
    for i, vector, label in known:
        if i % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other == label) for j, v, other in known if j != i)
        for positive, p, _ in [s for s in scored if s[2]][:5]:
            near = [(j, -s) for s, j, same in scored if not same and -80 * positive <= -100 * s <= -100 * positive]
            found += [(i, p, rank, j, -positive, s) for rank, (j, s) in enumerate(near[:5], 1)]
    return sorted(found)


def mined(spark, rows, step):
    table = spark.createDataFrame([(i, v, label, "clash", 0) for i, v, label in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % step == 0).collect()))


def clustered(count, size=6, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    return [(i, (centres[i % 12] + rng.normal(size=size) * 0.2).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(count)]


@pytest.fixture
def small_leaves(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "CELLS", 500)


@pytest.mark.parametrize("sample", [8192, 150])
def test_results_match_brute_force(spark, small_leaves, monkeypatch, sample):
    monkeypatch.setattr(hard_negatives, "SAMPLE", sample)
    rows = clustered(700)
    rows += [(1000 + i, rows[5][1], i % 2) for i in range(120)]  # many copies of one vector
    found = mined(spark, rows, 10)
    assert found == brute_force(rows, 10) and len(found) > 300


def test_subtrees_outside_the_rings_are_left_out(small_leaves):
    rows = np.zeros(2000, hard_negatives.row_type(6))
    for at, (i, vector, label) in enumerate(clustered(2000)):
        rows[at] = i, label, np.floor(256 * np.array(vector))
    index = hard_negatives.Index(rows, float((rows["vector"].astype(float)**2).sum(axis=1).max()), len(rows))
    for node, who, far in index.walk(rows["vector"]):
        if node >= 0:
            near = far.argmin(axis=0)
            for kid in range(len(far)):
                index.nearest[node, :len(far), kid] = far[:, near == kid].min(axis=1)
                index.farthest[node, :len(far), kid] = far[:, near == kid].max(axis=1)
    anchors = np.zeros(100, hard_negatives.anchor_type(6, 1))
    for name in ("id", "label", "vector"):
        anchors[name] = rows[name][:100]
    anchors["low"], anchors["high"] = -hard_negatives.ANY_SCORE, hard_negatives.ANY_SCORE
    visits = sum(len(who) for _, who in index.needed(hard_negatives.tighten(anchors, index, True, 5)))
    assert index.leaves > 20 and visits < 0.5 * 100 * index.leaves


def test_copied_anchors_are_not_broadcast(spark, capsys):
    # Tables this small are otherwise broadcast, and copies of anchors grow faster than any estimate of their size.
    table = spark.createDataFrame([(i, v, label, None, None) for i, v, label in clustered(60)], SCHEMA)
    hard_negatives.mine(table, F.col("vec_id") % 5 == 0).explain()
    assert "SortMergeJoin [leaf" in capsys.readouterr().out


def test_odd_rows(spark):
    rows = [(i, [float(i % 5), 1.0, -2.0][:1 + i % 3], i % 2) for i in range(40)]
    expected = brute_force(rows, 5)
    table = [(i, v, label, None, None) for i, v, label in rows + rows[:9]]
    table += [(None, [1.0], 1, None, None), (900, None, 1, None, None), (905, [1.0], None, None, None), (910, [1.0, None], 1, None, None),
              (915, [float("nan")], 1, None, None), (920, [float("inf")], 0, None, None), (925, [1e30], 0, None, None)]
    found = hard_negatives.mine(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == expected and expected
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
