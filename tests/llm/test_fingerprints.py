from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchup_features.llm import fingerprints as fp


def sketches(spark, texts, size=fp.SKETCH_SIZE):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return df.select("i", fp.sketch(F.col("text"), size=size).alias("s"))


def numbered(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_estimates_come_near_the_true_shares(spark):
    texts = [numbered(0, 3004), numbered(1000, 4004), numbered(0, 1004), numbered(5000, 9000)]
    s = {r.i: r.s for r in sketches(spark, texts, 512).collect()}
    pair = spark.createDataFrame([(s[0], s[1], s[2], s[3])], "a array<bigint>, b array<bigint>, c array<bigint>, d array<bigint>")
    a, b, c, d = (F.col(x) for x in "abcd")
    row = pair.select(fp.resemblance(a, b, 512), fp.resemblance(a, d, 512), fp.containment(c, a, 512),
                      fp.containment(a, c, 512), fp.distinct_shingles(a, 512)).first()
    assert row[0] == pytest.approx(0.5, abs=0.08)
    assert row[1] == 0
    assert row[2] == pytest.approx(1.0, abs=0.15)
    assert row[3] == pytest.approx(1 / 3, abs=0.08)
    assert row[4] == pytest.approx(3000, rel=0.15)


def test_parts_merge_into_the_whole(spark):
    # The parts overlap by four words, so together they hold every shingle of the whole.
    s = {r.i: r.s for r in sketches(spark, [numbered(0, 300), numbered(0, 104), numbered(100, 300)]).collect()}
    parts = spark.createDataFrame([(s[1], s[2])], "a array<bigint>, b array<bigint>")
    assert parts.select(fp.merged(F.col("a"), F.col("b"))).first()[0] == s[0]
    assert s[0] == sorted(set(s[0])) and len(s[0]) == fp.SKETCH_SIZE


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a", "a b c d e", " a  b\nc d e ", "same " * 50000, "é ü"]
    rows = sketches(spark, texts).select("i", "s", fp.as_text(F.col("s")).alias("t"), fp.resemblance(F.col("s"), F.col("s")),
                                         fp.distinct_shingles(F.col("s"))).collect()
    assert [len(r.s) for r in rows] == [0, 0, 0, 1, 1, 1, 1, 1]
    assert rows[4].s == rows[5].s
    assert all(r[3] == 1.0 and r[4] == len(r.s) and len(r.t) == 16 * len(r.s) for r in rows)
