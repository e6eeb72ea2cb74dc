from __future__ import annotations

import os

import duckdb
import numpy as np

from matchup_features.llm import divergence, queries

SCHEMA = "doc_id bigint, text string, lang string, source string, value string, n int"


def by_sql(table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{table}'")
    return sorted(con.execute(queries.SOURCE_VOCABULARIES_SQL).fetchall())


def test_all_tables_match_the_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = sorted(map(tuple, queries.source_vocabularies(spark, folder).collect()))
    assert found == by_sql(os.path.join(folder, "documents.parquet")) and len(found) > 1000


def test_odd_rows_match_the_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK_COUNTS", 3)  # several chunks for each language
    texts = [None, "", "The the THE Ünter", "the ünter Über über", "a b c d e f 12 a_b", "a b c a b c", "é É é d e f the", "a"]
    rows = [(i, texts[i % 8], [None, "", "xx", "yy"][i // 8 % 4], [None, "s1", "s2", "S3"][i % 5 % 4], "clash", i)
            for i in range(120)]
    rows += [(1000 + i, text, "zz", f"s{i}", None, None) for i, text in enumerate(["once", None, "1 2 3"])] + rows[:7]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    docs.write.parquet(str(tmp_path / "docs"))
    found = sorted(map(tuple, divergence.audit_sources(docs).collect()))
    assert found == by_sql(f"{tmp_path}/docs/*.parquet")
    assert {r[4] for r in found if r[0] == "zz"} == {0}  # no term of this language is in three documents


def test_an_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 1, 10**12, 8 * 10**15]), 8 * 10**15 + 7
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * c // total for c in counts.tolist()]


def test_equal_counts_become_one_run():
    rng = np.random.default_rng(0)
    dense = rng.integers(0, 2, (3, 1000))
    order, runs = divergence.encoded([(np.flatnonzero(c), c[c > 0]) for c in dense], 1000)
    assert max(len(starts) for starts, _ in runs) <= 8
    for column, (starts, held) in zip(dense, runs):
        assert np.repeat(held, np.diff(np.r_[starts, 1000])).tolist() == column[order].tolist()
