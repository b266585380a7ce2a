"""An FM-index over integer symbols, built and searched with NumPy."""

from __future__ import annotations

import numpy as np

#: Every so many text positions, the index stores a suffix's position.
SAMPLE_EVERY = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; the last symbol must be smallest and unique.

    Sorts by one symbol, then by twice as many each time; only suffixes still tied are
    sorted again.
    """
    order = np.argsort(text, kind="stable")
    ordered = text[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    rank = np.empty(len(text), np.int64)
    rank[order] = np.repeat(first, np.diff(np.append(first, len(text))))
    tied, width = np.arange(len(text)), 1
    while True:
        group = rank[order[tied]]
        same = np.append(group[1:] == group[:-1], False)
        keep = same | np.append(False, same[:-1])
        tied, group = tied[keep], group[keep]
        if not len(tied):
            return order
        follows = rank[order[tied] + width]
        new = np.lexsort((follows, group))
        order[tied] = order[tied][new]
        group, follows = group[new], follows[new]
        starts = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (follows[1:] != follows[:-1])))
        rank[order[tied]] = np.repeat(tied[starts], np.diff(np.append(starts, len(tied))))
        width *= 2


class FMIndex:
    """Counts and finds phrases in ``text``, symbols from 1 up, by backward search.

    The Burrows-Wheeler transform lies in a wavelet matrix: one level per bit of the
    symbols, each with running counts of its one bits.
    """

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        order = suffix_order(text)
        symbols = text[order - 1]
        self.size = len(text)
        counts = np.bincount(text)
        before = np.cumsum(counts) - counts
        self.levels = []
        for bit in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            ones = symbols >> bit & 1
            running = np.append(0, np.cumsum(ones))
            self.levels.append((bit, running, self.size - running[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        every = np.arange(len(counts))
        self.shift = before - self._down(every, np.zeros(len(counts), np.int64))
        sampled = order % SAMPLE_EVERY == 0
        self.sampled = np.append(0, np.cumsum(sampled))
        self.samples = order[sampled]

    def _down(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where ``row`` arrives at the lowest level if it follows the bits of ``symbol``."""
        for bit, running, zeros in self.levels:
            ones = running[row]
            row = np.where(symbol >> bit & 1, zeros + ones, row - ones)
        return row

    def _before(self, row: np.ndarray) -> np.ndarray:
        """Row of the suffix that starts one position earlier."""
        symbol = np.zeros(len(row), np.int64)
        for bit, running, zeros in self.levels:
            ones = running[row]
            one = running[row + 1] > ones
            symbol |= one.astype(np.int64) << bit
            row = np.where(one, zeros + ones, row - ones)
        return self.shift[symbol] + row

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each phrase.

        ``phrases`` has a phrase per line, flush right.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            live = live[(lengths[live] >= back) & (high[live] > low[live])]
            symbol = phrases[live, -back]
            known = symbol < len(self.shift)
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.shift[symbol] + self._down(symbol, low[live])
            high[live] = self.shift[symbol] + self._down(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix: walk back to the next sampled one."""
        out, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            here = self.sampled[rows]
            found = self.sampled[rows + 1] > here
            out[open_[found]] = self.samples[here[found]] + steps
            open_, rows = open_[~found], self._before(rows[~found])
            steps += 1
        return out
