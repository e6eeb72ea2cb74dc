from __future__ import annotations

import hashlib

from matchup_features.llm import exact_dedup

ROWS = [(1, "a b", "x"), (2, "a b", "y"), (3, "a b ", "x"), (4, None, "x"), (5, "", None), (6, "long " * 30000, "z"),
        (7, "a b", "x"), (8, "long " * 30000, "z"), (8, "long " * 30000, "z"), (None, "alone", "x"), (None, "a b", "x")]
SCHEMA = "doc_id bigint, text string, digest string"


def test_groups_match_a_direct_computation(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    found = {(r.doc_id, r.text_sha256): r for r in exact_dedup.mark_duplicates(docs, salts=3).collect()}
    for doc_id, text, _ in ROWS:
        same = [i for i, t, _ in ROWS if (t or "") == (text or "")]
        row = found[doc_id, hashlib.sha256((text or "").encode()).hexdigest()]
        keep = max((i for i in same if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), doc_id == keep)
    assert exact_dedup.mark_duplicates(docs).count() == len(ROWS)


def test_one_whole_row_stays_per_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    kept = exact_dedup.drop_duplicates(docs, salts=2)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "", r.digest or "") for r in kept.collect()) == sorted(
        [(7, "a b", "x"), (3, "a b ", "x"), (5, "", ""), (8, "long " * 30000, "z"), (0, "alone", "x")])


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_duplicates(docs).count() == 0
    assert exact_dedup.drop_duplicates(docs).count() == 0
