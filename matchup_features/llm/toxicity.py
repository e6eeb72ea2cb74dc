"""Toxicity scores from a small bidirectional gated recurrent network.

Each word enters as the sum of a word vector and the mean of its character n-gram vectors, so misspelt and
unseen words still carry their parts. Two gated recurrent layers read a window of words in both directions,
attention pools their states, and a logistic output gives the window's score. All windows of a text are scored;
they overlap by half. The text's score is the one that a tenth of its windows reach, so a single odd word in a
long clean text does not condemn it. A toxic passage counts whatever the length of the text around it: a text is
also toxic if neighbouring windows score higher on average than in any clean text set aside for comparison. Stretches
of several lengths are judged, each with a limit of its own, so that short passages count too.

Labels belong to whole texts, but most windows of a toxic text are harmless. Training therefore runs in rounds:
the first takes every window of a toxic text as toxic, later ones only those ranked near that text's highest.
Of the clean windows, later rounds show the ones with the highest scores more often. These rounds take a bounded
number of texts and give a first network. Every labelled text then trains it further: each task takes its share of the
texts, learns from the windows that decide their scores, and the mean of all tasks' networks is the result.
"""

from __future__ import annotations

import copy
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.vocabulary import WordRows
from matchup_features.sources.workspace import scratch_folder, stored

WINDOW = 32
STRIDE = 16
SHARE = 10
STRETCHES = (2, 3, 4, 6, 10, 16)
DOCS_PER_LABEL = 600
ROUNDS = 4
STEPS = 60
BATCH = 256
WIDTH = 16
STATE = 8
GRAM_ROWS = 1 << 15
LEAST_TEXTS = 20
# Words with a vector of their own, the most widespread ones; all others enter by their character n-grams alone.
VOCABULARY = 20_000
RATE = 0.01
# Once all texts train the first network: the rate, texts per step, and the least texts that are worth a task.
LATER_RATE, STEP_TEXTS, TASK_TEXTS = 0.002, 64, 2000
# One in so many clean texts isn't learned from but sets the limits; one in so many of those may exceed a limit.
COMPARED, EXCEEDING = 5, 600
# Numbers of a weight that are averaged together.
AVERAGED = 1 << 14
SCORED = 2048
# Texts read at once, and words whose gate values a task remembers.
TEXTS = 400
REMEMBERED = 150_000
WORDS = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def windows(rows: np.ndarray) -> np.ndarray:
    """All windows of a text, one per row, padded with -1; a text without words has none."""
    if not len(rows):
        return np.empty((0, WINDOW), np.int32)
    count = 1 + max(0, -(-(len(rows) - WINDOW) // STRIDE))
    padded = np.full((count - 1) * STRIDE + WINDOW, -1, np.int32)
    padded[:len(rows)] = rows
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def reached(scores: np.ndarray) -> float:
    """The highest score that at least one in `SHARE` windows reaches; 0 without windows."""
    return float(np.sort(scores)[-(-len(scores) // SHARE) * -1]) if len(scores) else 0.0


def densest(scores: np.ndarray, counts: np.ndarray, stretch: int) -> np.ndarray:
    """Per text, the highest mean of `stretch` neighbouring windows; 0 for texts with fewer. `counts`: windows per text."""
    found = np.zeros(len(counts))
    sums = np.r_[0.0, np.cumsum(scores, dtype=np.float64)]
    means, owner = (sums[stretch:] - sums[:-stretch]) / stretch, np.repeat(np.arange(len(counts)), counts)
    if len(means):
        means[owner[stretch - 1:] != owner[:len(means)]] = 0
        long = counts >= stretch
        found[long] = np.maximum.reduceat(means, (np.cumsum(counts) - counts)[long]) if long.any() else 0
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights, forward pass and gradients. Row 0 of the word vectors stands for all words outside `vocabulary`."""

    def __init__(self, vocabulary: Sequence[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.3: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.vocabulary = {w: i + 1 for i, w in enumerate(vocabulary)}
        self.limits = dict.fromkeys(STRETCHES, 1.0)  # what `densest` must exceed in a toxic text
        self.weights = {
            "words": normal(len(vocabulary) + 1, WIDTH, scale=0.1), "grams": normal(GRAM_ROWS, WIDTH, scale=0.1),
            "attend": normal(2 * STATE), "out": normal(2 * STATE), "bias": np.zeros(1, np.float32),
        }
        for side in ("f", "b"):
            self.weights |= {f"in_{side}": normal(WIDTH, 3 * STATE), f"state_{side}": normal(STATE, 3 * STATE),
                             f"bias_{side}": np.zeros(3 * STATE, np.float32)}

    def parts(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word row per word, all their n-gram rows in one array, and where each word's n-grams start."""
        marked = [f"<{w}>".encode() for w in words]
        sizes = np.array([len(m) for m in marked], np.int64)
        total, ends = int(sizes.sum()), np.cumsum(sizes)
        text = np.frombuffer(b"".join(marked) + bytes(4), np.uint8).astype(np.uint64)
        # All n-grams of 3 to 5 bytes that end within their word, as numbers.
        inside = (np.repeat(ends, sizes) - np.arange(total))[:, None] >= np.array([3, 4, 5])
        bytes_at = [text[i:i + total] << np.uint64(8 * i) for i in range(5)]
        three = bytes_at[0] | bytes_at[1] | bytes_at[2]
        four = three | bytes_at[3]
        found = np.stack([three, four, four | bytes_at[4]], axis=1)[inside]
        flat = (found * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % GRAM_ROWS
        before = np.r_[0, np.cumsum(inside.sum(axis=1))]
        return np.array([self.vocabulary.get(w, 0) for w in words], np.int64), flat, before[ends - sizes]

    def embed(self, rows: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(rows):
            return np.empty((0, WIDTH), np.float32)
        sizes = np.diff(np.r_[starts, len(flat)])[:, None].astype(np.float32)
        return self.weights["words"][rows] + np.add.reduceat(self.weights["grams"][flat], starts) / sizes

    def gates(self, words: Sequence[str]) -> np.ndarray:
        """What each word adds to the gates of both directions; computed once per distinct word."""
        return self.gates_of(self.parts(words))

    def gates_of(self, parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        vectors = self.embed(*parts)
        return np.hstack([vectors @ self.weights[f"in_{s}"] + self.weights[f"bias_{s}"] for s in ("f", "b")])

    def _read(self, gates: np.ndarray, real: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States of one direction: (steps, windows, STATE). Padding leaves the state unchanged."""
        weight = self.weights[f"state_{side}"]
        state = np.zeros((gates.shape[1], STATE), np.float32)
        states = np.empty((*gates.shape[:2], STATE), np.float32)
        order = range(len(gates)) if side == "f" else range(len(gates) - 1, -1, -1)
        for t in order:
            both = _sigmoid(gates[t, :, :2 * STATE] + state @ weight[:, :2 * STATE])
            update, reset = both[:, :STATE], both[:, STATE:]
            held = reset * state
            new = np.tanh(gates[t, :, 2 * STATE:] + held @ weight[:, 2 * STATE:])
            change = update * real[t]
            if keep is not None:
                keep.append((t, state, update, reset, held, new))
            state = state + change * (new - state)
            states[t] = state
        return states

    def scores(self, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Score of each window, given the table of `gates` per word."""
        found = np.empty(len(rows), np.float32)
        for at in range(0, len(rows), SCORED):
            ids = rows[at:at + SCORED].T
            found[at:at + SCORED] = self._forward(table[ids], (ids >= 0)[:, :, None], None)[0]
        return found

    def text_scores(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Scores of texts from those of their windows; a passage above a limit lifts its text to 0.5 or more."""
        found = np.array([reached(part) for part in np.split(scores, np.cumsum(counts)[:-1])[:len(counts)]])
        for stretch, limit in self.limits.items():
            above = np.minimum(1.0, densest(scores, counts, stretch)) - limit
            found = np.where(above > 0, np.maximum(found, 0.5 + 0.5 * above / max(1 - limit, 1e-9)), found)
        return found

    def _forward(self, gates: np.ndarray, real: np.ndarray, keep: dict | None) -> tuple[np.ndarray, ...]:
        half = 3 * STATE
        states = np.concatenate([
            self._read(gates[:, :, :half], real, "f", None if keep is None else keep["f"]),
            self._read(gates[:, :, half:], real, "b", None if keep is None else keep["b"])], axis=2)
        attention = np.where(real[:, :, 0], states @ self.weights["attend"], np.float32(-1e9))
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", attention, states)
        return _sigmoid(pooled @ self.weights["out"] + self.weights["bias"]), states, attention, pooled

    def gradients(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray,
                  counted: np.ndarray | float = 1.0) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss by weight, and by word vector. ids: (steps, windows).

        `counted` tells how much each window's loss counts.
        """
        w, real = self.weights, (ids >= 0)[:, :, None]
        gates = np.concatenate([vectors[ids] @ w[f"in_{s}"] + w[f"bias_{s}"] for s in ("f", "b")], axis=2)
        keep: dict[str, list] = {"f": [], "b": []}
        score, states, attention, pooled = self._forward(gates, real, keep)
        error = (counted * (score - labels))[:, None] / len(labels)
        by_pooled = error * w["out"]
        found = {"out": (error * pooled).sum(axis=0), "bias": error.sum(axis=0)}
        by_attention = np.einsum("ns,tns->tn", by_pooled, states)
        by_attention = attention * (by_attention - (attention * by_attention).sum(axis=0))
        found["attend"] = np.einsum("tn,tns->s", by_attention, states)
        by_states = attention[:, :, None] * by_pooled + by_attention[:, :, None] * w["attend"]
        by_vectors = np.zeros((*ids.shape, WIDTH), np.float32)
        for n, side in enumerate(("f", "b")):
            weight, by_weight = w[f"state_{side}"], np.zeros((STATE, 3 * STATE), np.float32)
            by_gates, carried = np.zeros((*ids.shape, 3 * STATE), np.float32), np.zeros((ids.shape[1], STATE), np.float32)
            for t, state, update, reset, held, new in reversed(keep[side]):
                carried = carried + by_states[t, :, n * STATE:(n + 1) * STATE]
                by_new = carried * update * real[t] * (1 - new * new)
                by_update = carried * (new - state) * real[t] * update * (1 - update)
                by_held = by_new @ weight[:, 2 * STATE:].T
                by_both = np.hstack([by_update, by_held * state * reset * (1 - reset)])
                by_weight[:, 2 * STATE:] += held.T @ by_new
                by_weight[:, :2 * STATE] += state.T @ by_both
                by_gates[t] = np.hstack([by_both, by_new])
                carried = carried * (1 - update * real[t]) + by_held * reset + by_both @ weight[:, :2 * STATE].T
            found[f"state_{side}"] = by_weight
            found[f"bias_{side}"] = by_gates.sum(axis=(0, 1))
            found[f"in_{side}"] = np.einsum("tnw,tng->wg", vectors[ids] * real, by_gates)
            by_vectors += by_gates @ w[f"in_{side}"].T
        return found, by_vectors * real


def _summed(rows: np.ndarray, values: np.ndarray, total: int) -> np.ndarray:
    """Sums of `values` by row number, for `total` rows."""
    order = np.argsort(rows, kind="stable")
    rows, sums = rows[order], np.zeros((total, values.shape[1]), np.float32)
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    sums[rows[first]] = np.add.reduceat(values[order], first)
    return sums


class Training:
    """Gradient steps that change a network, with a rate for each weight that adapts to its gradients (Adam)."""

    def __init__(self, network: Network, rate: float = RATE):
        self.network, self.rate, self.steps = network, rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}

    def step(self, parts: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray, labels: np.ndarray,
             counted: np.ndarray | float = 1.0) -> None:
        """Learn from windows (steps, windows) over the words that `parts` describes."""
        self.steps += 1
        rows, grams, starts = parts
        lengths = np.diff(np.r_[starts, len(grams)])
        found, by_vectors = self.network.gradients(self.network.embed(*parts), ids, labels, counted)
        by_word = _summed(ids[ids >= 0], by_vectors[ids >= 0], len(rows))
        found["words"] = _summed(rows, by_word, len(self.network.weights["words"]))
        by_gram = np.repeat(by_word / lengths[:, None].astype(np.float32), lengths, axis=0)
        found["grams"] = _summed(grams, by_gram, GRAM_ROWS)
        for k, gradient in found.items():
            mean, square = self.moments[k]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            self.network.weights[k] -= (self.rate * (mean / (1 - 0.9**self.steps))
                                        / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-7)).astype(np.float32)


def _cut(network: Network, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Scores of all windows of all texts, and the number of windows per text."""
    words = WordRows(network.gates, REMEMBERED)
    cut = [windows(words.rows(words_of(t))) for t in texts]
    return network.scores(words.table(), np.concatenate(cut)), np.array([len(c) for c in cut], np.int64)


def set_limits(network: Network, clean: Sequence[str]) -> None:
    """A toxic stretch must score higher than any in `clean`, texts that the network hasn't learned from.

    Texts that are toxic as a whole by their score, though labelled clean, don't count.
    """
    if clean:
        network.limits = {}
        scores, counts = _cut(network, clean)
        fair = network.text_scores(scores, counts) < 0.5
        network.limits = {k: min(1.0, max(0.5, densest(scores, counts, k)[fair].max(initial=0))) for k in STRETCHES}


def fit(texts: Sequence[str], labels: Sequence[int], steps: int = STEPS, seed: int = 0,
        vocabulary: Sequence[str] | None = None) -> Network:
    """Train on whole texts and their labels (1: toxic). Without both labels, every score stays low.

    Words of `vocabulary` get vectors of their own, by default those that many of the texts share. Only `set_limits` lets
    short passages count.
    """
    lists = [words_of(t) for t in texts]
    seen = Counter(w for words in lists for w in set(words))
    network = Network([w for w, n in seen.items() if n >= LEAST_TEXTS] if vocabulary is None else vocabulary, seed)
    labels = np.array(labels, np.float32)
    if not len(labels) or labels.min() == labels.max():
        network.weights["out"][:], network.weights["bias"][:] = 0, 5 if len(labels) and labels.min() else -5
        return network
    places = {w: i for i, w in enumerate(seen)}
    rows, flat, starts = network.parts(list(places))
    sizes = np.diff(np.r_[starts, len(flat)])
    cut = [windows(np.array([places[w] for w in words], np.int32)) for words in lists]
    owner = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
    every = np.concatenate(cut)
    toxic, clean = np.flatnonzero(labels[owner] == 1), np.flatnonzero(labels[owner] == 0)
    rng, training = np.random.default_rng(seed), Training(network)
    shown = toxic, clean
    for number in range(ROUNDS):
        if number:
            scores = network.scores(network.gates_of((rows, flat, starts)), every)
            best = np.zeros(len(cut), np.float32)
            np.maximum.at(best, owner, scores)
            hardest = clean[np.argsort(-scores[clean])[:len(clean) // 50 + 1]]
            shown = toxic[scores[toxic] >= 0.9 * best[owner[toxic]]], np.r_[clean, np.resize(hardest, len(clean))]
        for _ in range(steps):
            chosen = np.r_[rng.choice(shown[0], BATCH // 2), rng.choice(shown[1], BATCH // 2)]
            used, ids = np.unique(every[chosen], return_inverse=True)
            padding = int(used[0] < 0)
            used, ids = used[padding:], ids.reshape(BATCH, WINDOW).T - padding
            spans = [np.arange(starts[u], starts[u] + sizes[u]) for u in used]
            grams, lengths = flat[np.concatenate(spans)], sizes[used]
            training.step((rows[used], grams, np.cumsum(lengths) - lengths), ids, labels[owner[chosen]])
    return network


def _widespread(texts: DataFrame) -> list[str]:
    """The words that most texts hold, each in at least `LEAST_TEXTS`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(set(words_of(text.as_py())))
            if len(seen) >= REMEMBERED:
                yield pa.RecordBatch.from_arrays([pa.array(list(seen)), pa.array(list(seen.values()))], names=["word", "n"])
                seen.clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    found = texts.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in found.where(F.col("n") >= LEAST_TEXTS).orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()]


def _deciding(scores: np.ndarray) -> np.ndarray:
    """The windows that a text's score depends on: its highest tenth."""
    return np.argsort(-scores, kind="stable")[:-(-len(scores) // SHARE)]


def _refined(network: Network, texts: DataFrame, counts: dict[int, int]) -> Network:
    """Train `network` on all `texts` (text, label). Both labels weigh the same, and so do all texts of a label."""
    shared, total = texts.sparkSession.sparkContext.broadcast(network), sum(counts.values())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, learned = shared.value, 0
        training, table = Training(copy.deepcopy(first), LATER_RATE), WordRows(first.gates, REMEMBERED)
        for batch in (b.slice(at, STEP_TEXTS) for b in batches for at in range(0, b.num_rows, STEP_TEXTS)):
            table.refresh()
            cut = [windows(table.rows(words_of(t.as_py()))) for t in batch.column(0)]
            sizes = [len(c) for c in cut]
            scores = np.split(first.scores(table.table(), np.concatenate(cut)), np.cumsum(sizes)[:-1])
            cut = [c[_deciding(s)] for c, s in zip(cut, scores)]
            sizes, every = np.array([len(c) for c in cut]), np.concatenate(cut)
            learned += len(cut)
            if len(every):
                labels = np.repeat(batch.column(1).to_numpy(), sizes)
                counted = np.where(labels == 1, total / counts[1], total / counts[0]) / 2 / np.repeat(sizes, sizes)
                used, ids = np.unique(every, return_inverse=True)
                padding, names = int(used[0] < 0), list(table)
                training.step(training.network.parts([names[u] for u in used[padding:]]),
                              ids.reshape(every.shape).T - padding, labels.astype(np.float32),
                              (counted * len(every) / len(cut)).astype(np.float32))
        for name, weight in training.network.weights.items():
            change = (weight - first.weights[name]).ravel()
            for at in range(0, len(change) if learned else 0, AVERAGED):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([at]), pa.array([learned]), pa.array([change[at:at + AVERAGED].tobytes()])],
                    names=["name", "at", "texts", "change"])

    def average(rows: pa.Table) -> pa.Table:
        texts, changes = rows["texts"].to_numpy(), (np.frombuffer(c.as_py(), np.float32) for c in rows["change"])
        mean = sum(n * c.astype(np.float64) for n, c in zip(texts, changes)) / texts.sum()
        return pa.table({"name": rows["name"][:1], "at": rows["at"][:1], "change": [mean.astype(np.float32).tobytes()]})

    changes = (texts.select("text", "label").coalesce(1 + total // TASK_TEXTS)
               .mapInArrow(learn, "name string, at bigint, texts bigint, change binary")
               .groupBy("name", "at").applyInArrow(average, "name string, at bigint, change binary"))
    refined = copy.deepcopy(network)
    for row in changes.collect():
        change = np.frombuffer(row.change, np.float32)
        refined.weights[row.name].reshape(-1)[row.at:row.at + len(change)] += change
    return refined


def _limits(network: Network, clean: DataFrame) -> dict[int, float]:
    """Like `set_limits` for a table of any size, but one in `EXCEEDING` texts may score higher than a limit."""
    shared, names = clean.sparkSession.sparkContext.broadcast(network), [f"stretch_{k}" for k in STRETCHES]

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, scores, counts in _window_scores(shared.value, batches, 0):
            fair = shared.value.text_scores(scores, counts) < 0.5
            yield pa.RecordBatch.from_arrays([pa.array(densest(scores, counts, k)[fair]) for k in STRETCHES], names=names)

    # Rounded up, so that few distinct values have to be kept.
    least = [F.expr(f"percentile_disc({1 - 1 / EXCEEDING}) WITHIN GROUP (ORDER BY ceil({n} * 10000) / 10000D)") for n in names]
    found = clean.select("text").mapInArrow(stretches, ", ".join(f"{n} double" for n in names)).agg(*least).first()
    return {k: 1.0 if x is None else min(1.0, max(0.5, x)) for k, x in zip(STRETCHES, found)}


def train(docs: DataFrame, labels: DataFrame, learned_from: Column | None = None, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic", docs_per_label: int = DOCS_PER_LABEL) -> Network:
    """Learn from all labelled documents.

    About `docs_per_label` documents of each label, chosen by a hash of their id, give the first network, which all others
    train further. One in `COMPARED` clean documents sets the limits for toxic stretches instead.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("label"))
    rows = docs.where(F.lit(True) if learned_from is None else learned_from).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    compared = (F.col("label") == 0) & (F.pmod(F.xxhash64("id"), F.lit(COMPARED)) == 0)
    # Sorted labels meet the texts, so that no task has to hold all labels of a large table.
    texts = stored(rows.join(known.hint("merge"), F.col("labelled") == F.col("id")).select("id", "text", "label", compared.alias("compared")),
                   scratch_folder(docs.sparkSession, "labelled-texts"))
    learned = texts.where(~F.col("compared"))
    counts = dict(map(tuple, learned.groupBy("label").count().collect()))
    place = F.pmod(F.xxhash64("id", F.lit("first")), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, docs_per_label / counts.get(1, 1)).otherwise(docs_per_label / counts.get(0, 1))
    first = sorted((r.id, r.text or "", r.label) for r in learned.where(place < share).collect())
    network = fit([r[1] for r in first], [r[2] for r in first], vocabulary=_widespread(learned))
    if len(counts) == 2:
        network = _refined(network, learned, counts)
        network.limits = _limits(network, texts.where("compared"))
    return network


def _window_scores(network: Network, batches: Iterator[pa.RecordBatch],
                   column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, the scores of all their texts' windows and the number of windows per text."""
    table = WordRows(network.gates, REMEMBERED)
    for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
        table.refresh()
        cut = [windows(table.rows(words_of(t.as_py()))) for t in batch.column(column)]
        yield batch, network.scores(table.table(), np.concatenate(cut)), np.array([len(c) for c in cut], np.int64)


def _text_scores(network: Network, batches: Iterator[pa.RecordBatch],
                 column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch, scores, counts in _window_scores(network, batches, column):
        yield batch, network.text_scores(scores, counts)


def score(docs: DataFrame, network: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id and score, 0 to 1. A text without words scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, best in _text_scores(shared.value, batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best)], names=["doc_id", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema[0].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, network: Network, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """`docs` without the rows whose text scores `threshold` or more; all columns are kept."""
    shared, place = docs.sparkSession.sparkContext.broadcast(network), docs.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, best in _text_scores(shared.value, batches, place):
            yield batch.filter(pa.array(best < threshold))

    return docs.mapInArrow(clean, docs.schema)
