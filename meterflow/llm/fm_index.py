"""A full-text index over integer symbols: suffix order, wavelet-tree ranks, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length.

    Each 0 in ``text`` ends a run and sorts before every other symbol, the
    zeros among themselves by place, so no comparison passes the end of a run.
    ``text`` ends with 0.
    """
    n = len(text)
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    reach, base = 1, np.int64(n + len(ends) + int(text.max(initial=0)) + 1)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - reach)] = rank[reach:]
        key = rank * base + after
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        reach *= 2


class FmIndex:
    """Counts and finds phrases in ``text``, whose runs of positive symbols each end with 0."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        order = suffix_array(text)
        before = text[order - 1]
        self.before = before
        top = int(text.max(initial=1))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        # One level of the wavelet tree for each bit, from the highest; each keeps running counts of ones.
        self.levels = []
        row = before
        for bit in reversed(range(top.bit_length())):
            ones = (row >> bit) & 1
            counts = np.zeros(len(row) + 1, dtype=np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, len(row) - int(counts[-1])))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.base = self._descend(np.arange(top + 1), np.zeros(top + 1, dtype=np.int64))
        # Positions are kept for every sample-th symbol and for each start of a run.
        kept = (order % sample == 0) | (before == 0)
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            up = ones[row]
            row = np.where((symbol >> bit) & 1, zeros + up, row - up)
        return row

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the suffixes above each row."""
        return self._descend(symbol, row) - self.base[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows from and to of the suffixes that start with each phrase, read from its last symbol back."""
        known = phrases.max(axis=1, initial=0) < len(self.base)
        low, high = np.zeros(len(phrases), dtype=np.int64), np.where(known, len(self.before), 0)
        for column in reversed(range(phrases.shape[1])):
            alive = np.flatnonzero(low < high)
            symbol = phrases[alive, column]
            low[alive] = self.first[symbol] + self.rank(symbol, low[alive])
            high[alive] = self.first[symbol] + self.rank(symbol, high[alive])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Where the suffixes of the given rows start, by walking back to kept positions."""
        row, found = row.copy(), np.zeros(len(row), dtype=np.int64)
        open_, steps = np.arange(len(row)), 0
        while len(open_):
            at = row[open_]
            done = self.kept[at + 1] > self.kept[at]
            found[open_[done]] = self.positions[self.kept[at[done]]] + steps
            open_, at = open_[~done], at[~done]
            symbol = self.before[at]
            row[open_] = self.first[symbol] + self.rank(symbol, at)
            steps += 1
        return found
