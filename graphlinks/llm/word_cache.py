"""Results per distinct word, computed once in a worker."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice
from typing import Any

#: Words that a worker remembers.
KNOWN_LIMIT = 500_000
#: Longer words are computed each time, so that the table stays small.
KNOWN_LENGTH = 64


class WordCache(dict):
    """A table from words to what ``compute`` gives for them, filled as they are looked up."""

    def __init__(self, compute: Callable[[str], Any], limit: int = KNOWN_LIMIT):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str) -> Any:
        value = self.compute(word)
        if len(word) <= KNOWN_LENGTH:
            self[word] = value
        return value

    def trim(self) -> None:
        """Forget the newer half when the table is full: frequent words came first."""
        if len(self) > self.limit:
            for word in list(islice(reversed(self), len(self) - self.limit // 2)):
                del self[word]
