from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_features.llm import toxicity

SCHEMA = "doc_id bigint, text string, score string"


def made_up_texts(rows, seed=0):
    """Invented words; a text is toxic if some of them begin with a made-up insult's stem."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "do", "li", "mu", "re"]) for _ in range(rng.randint(1, 4)))
    texts, labels = [], []
    for i in range(rows):
        words = [word() for _ in range(rng.randint(10, 150))]
        if i % 3 == 0:
            for at in range(rng.randint(0, 9), len(words), 20):
                words[at] = "zork" + word()
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    return texts, labels


@pytest.fixture(scope="module")
def network():
    network = toxicity.fit(*made_up_texts(300))
    toxicity.set_limits(network, [t for t, label in zip(*made_up_texts(300, seed=2)) if not label])
    return network


def test_held_out_texts(spark, network):
    texts, labels = made_up_texts(300, seed=9)
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.score for r in toxicity.score(docs, network).collect()}
    right = [(found[i] >= 0.5) == label for i, label in enumerate(labels)]
    assert sum(right) >= 0.97 * len(right)
    kept = toxicity.drop_toxic(docs, network)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in found if found[i] < 0.5}


@pytest.mark.parametrize("length", [60, 120, 500])
def test_a_toxic_passage_counts_in_a_text_of_any_length(spark, network, length):
    # Made-up words, as in the training texts.
    texts, labels = made_up_texts(900, seed=5)
    clean = " ".join(t for t, label in zip(texts, labels) if not label).split()
    passage = " ".join(t for t, label in zip(texts, labels) if label).split()[:length]
    rows = [(size + n, " ".join(clean[:size // 2] + passage * n + clean[size // 2:size]), None) for size in (2000, 16000) for n in (0, 1)]
    kept = toxicity.drop_toxic(spark.createDataFrame(rows, SCHEMA), network).collect()
    assert sorted(r.doc_id for r in kept) == [2000, 16000]


def test_words_of_every_labelled_text_are_counted(spark):
    texts, labels = made_up_texts(300, seed=4)
    docs = spark.createDataFrame([(i, t + " flim" * y, None) for i, (t, y) in enumerate(zip(texts, labels))], SCHEMA)
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int")
    # The first network sees about 8 texts of each label, too few to tell that the word is common.
    assert "flim" in toxicity.train(docs, marks, docs_per_label=8).vocabulary


def test_further_texts_improve_the_first_network(spark):
    first = toxicity.fit(*made_up_texts(60, seed=6))
    rows = spark.createDataFrame(list(zip(*made_up_texts(1200, seed=7))), "text string, label int").repartition(3)
    refined = toxicity._refined(first, rows, {0: 800, 1: 400})
    texts, labels = made_up_texts(300, seed=8)

    def distance(network):
        return np.abs(network.text_scores(*toxicity._cut(network, texts)) - labels).mean()

    assert distance(refined) < 0.8 * distance(first)


def test_limits_of_a_table_are_those_of_its_texts(spark, network):
    texts = [t for t, label in zip(*made_up_texts(300, seed=2)) if not label]
    found = toxicity._limits(network, spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert found == pytest.approx(network.limits, abs=2e-4)


def test_densest_stretch_of_each_text():
    rng = np.random.default_rng(0)
    counts = np.array([0, 3, 1, 0, 7, 2, 0])
    scores = rng.random(counts.sum())
    parts = np.split(scores, np.cumsum(counts)[:-1])
    for stretch in (1, 2, 3, 8):
        expected = [max([p[i:i + stretch].mean() for i in range(len(p) - stretch + 1)], default=0) for p in parts]
        assert toxicity.densest(scores, counts, stretch) == pytest.approx(expected)


def test_gradients_match_differences():
    network = toxicity.Network(["a"], seed=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    rng = np.random.default_rng(0)
    vectors, labels = rng.standard_normal((5, toxicity.WIDTH)), np.array([0.0, 1.0])
    ids = np.array([[0, 1], [2, 3], [4, -1]])

    def loss():
        gates = np.concatenate([vectors[ids] @ network.weights[f"in_{s}"] + network.weights[f"bias_{s}"] for s in "fb"], 2)
        p = network._forward(gates, (ids >= 0)[:, :, None], None)[0]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found, by_vectors = network.gradients(vectors, ids, labels)
    for name in ("in_f", "in_b", "state_f", "state_b", "bias_f", "attend", "out", "bias"):
        weight = network.weights[name]
        at = tuple(rng.integers(0, n) for n in weight.shape)
        change = []
        for step in (1e-4, -2e-4):
            weight[at] += step
            change.append(loss())
        weight[at] += 1e-4
        assert found[name][at] == pytest.approx((change[0] - change[1]) / 2e-4, abs=1e-4)


def test_windows_cover_every_word():
    for n in (0, 1, 32, 33, 48, 49, 500):
        cut = toxicity.windows(np.arange(n))
        assert set(cut[cut >= 0].tolist()) == set(range(n))
        assert len(cut) == (0 if not n else 1 + max(0, -(-(n - 32) // 16)))


def test_odd_rows(spark, network):
    rows = [(1, None, "x"), (2, "", None), (3, "?! \n", None), (None, "ba", None), (4, "ba do " * 30000, None), (4, "ba", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = toxicity.score(docs, network).collect()
    assert len(found) == 6 and all(0 <= r.score < 0.5 for r in found)
    assert toxicity.drop_toxic(docs, network).count() == 6
    assert toxicity.score(spark.createDataFrame([], SCHEMA), network).count() == 0
    labels = spark.createDataFrame([(4, None)], "doc_id bigint, toxic int")
    assert all(r.score < 0.5 for r in toxicity.score(docs, toxicity.train(docs, labels)).collect())
