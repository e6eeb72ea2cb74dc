"""Per-word features computed once for every distinct word that a task reads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

REMEMBERED = 400_000


class WordRows(dict):
    """Maps a word to its row in `table()`, which holds the features of all words met so far.

    Words are only remembered to save time: once more than `remembered` are known, `refresh()` forgets them.
    """

    def __init__(self, features: Callable[[Sequence[str]], np.ndarray], remembered: int = REMEMBERED):
        super().__init__()
        self._features, self._remembered = features, remembered
        self._new: list[str] = []
        self._table: np.ndarray | None = None

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self._new.append(word)
        return row

    def rows(self, words: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.int32, count=len(words))

    def table(self) -> np.ndarray:
        if self._new or self._table is None:
            added = self._features(self._new)
            self._table = added if self._table is None else np.concatenate([self._table, added])
            self._new = []
        return self._table

    def refresh(self) -> None:
        if len(self) > self._remembered:
            self.clear()
            self._new, self._table = [], None
