"""Work done once per distinct word, for functions that treat words alone."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

Word = TypeVar("Word", str, bytes)
Value = TypeVar("Value")


class WordCache(Generic[Word, Value]):
    """Values of recent words; computes those of new words together.

    Memory stays bounded: long words are not kept, and a full cache starts
    afresh.  Both cost time only, never a value.
    """

    LONGEST = 64

    def __init__(self, compute: Callable[[list[Word]], Sequence[Value]], limit: int = 500_000):
        self._compute = compute
        self._limit = limit
        self._known: dict[Word, Value] = {}

    def values(self, words: list[Word]) -> list[Value]:
        """The value of each word, in the order given."""
        found = list(map(self._known.get, words))
        if None not in found:
            return found
        fresh = list(dict.fromkeys(w for w, v in zip(words, found) if v is None))
        new = dict(zip(fresh, self._compute(fresh)))
        found = [new[w] if v is None else v for w, v in zip(words, found)]
        if len(self._known) + len(new) > self._limit:
            self._known.clear()
        self._known.update((w, v) for w, v in new.items() if len(w) <= self.LONGEST)
        return found
