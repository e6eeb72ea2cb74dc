from __future__ import annotations

import random

from pyspark.sql import functions as F

from matchup_features.llm import language

SCHEMA = "doc_id bigint, text string, lang string, score string"
PARTS = {"xx": ["ka", "to", "mi", "ra"], "yy": ["ün", "scha", "ber", "keit"]}


def made_up_documents(rows, seed=0):
    """Invented words, so that most held-out words were never seen."""
    rng = random.Random(seed)
    found = []
    for i in range(rows):
        name = rng.choice(list(PARTS))
        words = ["".join(rng.choice(PARTS[name]) for _ in range(rng.randint(2, 5))) for _ in range(rng.randint(1, 30))]
        found.append((i, " ".join(words).title(), name, None))
    return found


def test_held_out_languages(spark):
    docs = spark.createDataFrame(made_up_documents(400), SCHEMA)
    model = language.train(docs, F.col("doc_id") % 4 != 0, docs_per_language=60)
    wrong = language.predict(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("lang != lang_pred")
    assert wrong.count() == 0


def test_unseen_words_fall_back_to_shorter_parts():
    model = language.LanguageModel.from_counts([("a", "hello", 3), ("b", "world", 3)])
    assert model.word("hello")[0] > model.word("hello")[1]
    assert model.word("helped")[0] > model.word("helped")[1]
    assert model.word("xw")[1] > model.word("xw")[0]
    assert not model.word("zzz").any()


def test_odd_rows(spark):
    odd = [(1, None, "a", None), (2, "", "a", None), (3, "12 -- \n", None, None), (None, "abc", "a", None),
           (4, "abc " * 40000, "a", None), (4, "def", None, None)]
    docs = spark.createDataFrame(odd, SCHEMA)
    found = language.predict(docs, language.train(docs, F.lit(True))).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [
        (0, "a"), (1, "und"), (2, "und"), (3, "und"), (4, "a"), (4, "a")]
    assert all(0 <= r.score <= 1 for r in found)
    untrained = language.train(docs, F.lit(False))
    assert {r.lang_pred for r in language.predict(docs, untrained).collect()} == {"und"}
    assert language.predict(spark.createDataFrame([], SCHEMA), untrained).count() == 0
