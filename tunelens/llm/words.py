"""What a Python process remembers about the words it has met."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

#: Bounds on the remembered words; beyond them a table starts afresh.
MOST_WORDS = 400_000
MOST_CHARACTERS = 40_000_000


@lru_cache(1)
def remembered(make: Callable, source: str):
    """``make(source)``, kept for later tasks of the process until one needs another: only one such table is in memory."""
    return make(source)


class WordTable:
    """One row of numbers per distinct word, computed when a word is first met."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.places: dict = {}
        self.rows: np.ndarray | None = None
        self.characters = 0

    def describe(self, words: list) -> np.ndarray:
        """A row for each of ``words``."""
        raise NotImplementedError

    def look_up(self, texts: list[list]) -> list[np.ndarray]:
        """Row numbers of the words of every text; they hold until the next call."""
        if len(self.places) > MOST_WORDS or self.characters > MOST_CHARACTERS:
            self.clear()
        new = list(set(chain.from_iterable(texts)).difference(self.places))
        if new or self.rows is None:
            rows = self.describe(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
            self.characters += sum(map(len, new))
        return [np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)) for words in texts]
