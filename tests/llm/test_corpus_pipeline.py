from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int"


def written(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_rejected_and_repeated_documents_go_and_the_others_become_sequences(spark, tmp_path):
    rng = random.Random(0)
    word = lambda: "".join(rng.choice(["ba", "do", "li", "mu", "re"]) for _ in range(rng.randint(1, 4)))
    docs, labels = [], []
    for i in range(240):
        toxic = i % 3 == 0  # toxic texts hold a made-up insult
        words = [("zork" if toxic and at % 15 == 0 else "") + word() for at in range(rng.randint(30, 90))]
        docs.append((i, " ".join(words), None, f"s{i % 2}", None))
        labels.append((i, None, int(toxic)))
    docs += [(1000 + i, docs[i][1], None, "s1", 3) for i in range(1, 60, 3)] + [(2000, None, None, None, None), (2001, "", None, None, None)]
    packed = corpus_pipeline.run(spark, written(spark, tmp_path / "full", docs + docs[:9], labels)).collect()
    kept = {r.doc_id for r in packed}
    assert not kept & set(range(0, 240, 3)) and not kept & {2000, 2001}
    assert not kept & {i for i in range(1, 60, 3)}  # of equal texts, the one with the largest id stays
    assert len(kept) >= 100  # mixing takes less of the source with the smaller weight
    sequences = defaultdict(list)
    for r in packed:
        assert r.length == len(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(sum(n for _, n in s) <= 2048 for s in sequences.values())
    assert len({(r.row, r.piece) for r in packed}) == len(packed)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path / "none", [], [])).count() == 0
