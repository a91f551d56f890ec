"""Per-word values computed once per distinct word and kept between batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class WordTable:
    """Maps words to rows of numbers; unseen words are valued in blocks.

    Holds words of at most ``most_letters`` letters together, besides those of
    the current call, then starts afresh. A block holds about ``block_letters``.
    """

    def __init__(self, values_of: Callable[[list], np.ndarray], most_letters: int = 4_000_000,
                 block_letters: int = 200_000) -> None:
        self.values_of, self.most_letters, self.block_letters = values_of, most_letters, block_letters
        self.index: dict = {}
        self.letters = 0
        self.values = np.zeros((0, 0))

    def _valued(self, words: list) -> np.ndarray:
        sizes = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // self.block_letters
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(words)]
        return np.concatenate([self.values_of(words[a:b]) for a, b in zip(cuts, cuts[1:])])

    def __call__(self, words: Sequence) -> np.ndarray:
        """One row for each of ``words``, which must not be empty."""
        if self.letters > self.most_letters:
            self.index, self.values, self.letters = {}, np.zeros((0, 0)), 0
        new = [word for word in set(words) if word not in self.index]
        if new:
            rows, used = self._valued(new), len(self.index)
            self.letters += sum(map(len, new))
            if used + len(new) > len(self.values):
                grown = np.zeros((2 * (used + len(new)), *rows.shape[1:]), rows.dtype)
                grown[:used] = self.values[:used] if used else 0
                self.values = grown
            self.values[used:used + len(new)] = rows
            self.index.update(zip(new, range(used, used + len(new))))
        return self.values[np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))]


_latest: list = []  # one model and what was made for it


def kept_for(model: object, make: Callable[[], object]) -> object:
    """``make()`` for ``model``, reused by later tasks of the same worker.

    Only the latest model's is held: workers outlive the stages of a job, and
    the tables of finished ones would take memory from the next.
    """
    if not _latest or _latest[0] is not model:
        _latest.clear()
        _latest[:] = [model, make()]
    return _latest[1]
