"""Language identification: known words first, character n-grams for the rest.

A word seen in training scores its log frequency in every language. An unseen word falls back to its character
n-grams, longest first: the first length of which any n-gram is known gives the mean of their log frequencies.
A text's scores are summed over its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.vocabulary import WordRows

DOCS_PER_LANGUAGE = 500
LONGEST_GRAM = 5
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
# Added to every count, so that a word or n-gram unseen in one language still has a frequency there.
SMOOTHING = 0.1
# Texts read at once.
TEXTS = 400


def _grams(word: str, n: int) -> list[str]:
    marked = f"<{word}>" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of n-grams by length (index 0 holds the words).

    Each table is a row number per word or n-gram and an array of one row each, one column per language.
    """

    languages: list[str]
    tables: list[tuple[dict[str, int], np.ndarray]]

    @classmethod
    def from_counts(cls, counts: Sequence[tuple[str, str, int]]) -> LanguageModel:
        """Build from (language, word, count) rows."""
        languages = sorted({language for language, _, _ in counts})
        place = {language: i for i, language in enumerate(languages)}
        tables = []
        for n in range(LONGEST_GRAM + 1):
            rows, at, columns, seen = {}, [], [], []
            for language, word, count in counts:
                for part in _grams(word, n) if n else (word,):
                    at.append(rows.setdefault(part, len(rows)))
                    columns.append(place[language])
                    seen.append(count)
            table = np.full((len(rows), len(languages)), SMOOTHING)
            np.add.at(table, (at, columns), seen)
            tables.append((rows, np.log(table / table.sum(axis=0)).astype(np.float32)))
        return cls(languages, tables)

    def word(self, word: str) -> np.ndarray:
        rows, logs = self.tables[0]
        if (row := rows.get(word)) is not None:
            return logs[row]
        for n in range(LONGEST_GRAM, 0, -1):
            rows, logs = self.tables[n]
            if found := [rows[g] for g in _grams(word, n) if g in rows]:
                return logs[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def words(self, words: Sequence[str]) -> np.ndarray:
        return np.array([self.word(w) for w in words], np.float32).reshape(len(words), len(self.languages))


def train(docs: DataFrame, learned_from: Column, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows where `learned_from` holds and the language is known.

    About `docs_per_language` documents of each language are used, those whose id has a small hash. How small
    follows from the number of documents, so the choice is made where a document is read and only its words leave.
    """
    rows = docs.where(learned_from & F.col(language_column).isNotNull()).select(
        F.col(language_column).alias("language"), F.col(text_column).alias("text"),
        (F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / (1 << 30)).alias("place"))
    chosen = F.lit(False)
    for language, n in rows.groupBy("language").count().collect():
        chosen = chosen | ((F.col("language") == language) & (F.col("place") < docs_per_language / n))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = rows.where(chosen).select("language", words.alias("word")).groupBy("language", "word").count()
    return LanguageModel.from_counts([tuple(r) for r in counts.collect()])


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, lang_pred and score, the language's share of the likelihood.

    A text that is NULL or has no letter is `und` with score 0, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        words = WordRows(known.words)
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            words.refresh()
            texts = [words.rows(LETTERS.findall((t or "").lower())) for t in batch.column(1).to_pylist()]
            table = words.table()
            names, scores = [], []
            for rows in texts:
                if len(rows) and known.languages:
                    total = table[rows].sum(axis=0, dtype=np.float64)
                    names.append(known.languages[int(total.argmax())])
                    scores.append(1 / np.exp(total - total.max()).sum())
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")
