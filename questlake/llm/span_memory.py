"""Remembering what was found out about words or other short pieces of texts.

Pieces are spans of bytes.  All spans of many texts are looked up at once by their hashes
and then compared byte by byte.  Should two pieces have the same hash, all are hashed anew.
"""

from __future__ import annotations

import numpy as np

from questlake.llm.batches import span_hashes, span_places, spans_agree


class SpanMemory:
    """Gives each distinct piece a row number, from 0 on; whoever uses it keeps what belongs to each row."""

    def __init__(self):
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # in order of the hashes
        self.start, self.length, self.again = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)  # by row
        self.data = np.zeros(8, np.uint8)
        self.seed = 0

    def __len__(self) -> int:
        return len(self.rows)

    def find(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each span, and one span for each new row in order; eight more bytes must follow the last span."""
        hashes, one, which = np.unique(span_hashes(data, start, length, self.seed), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        old = at < len(self)
        old[old] = self.hashes[at[old]] == hashes[old]
        new = one[~old]
        rows = np.empty(len(hashes), np.int64)
        rows[old], rows[~old] = self.rows[at[old]], np.arange(len(self), len(self) + len(new))
        rows_of_spans = rows[which]
        letters = np.concatenate([self.data[:-8], data[span_places(start[new], length[new])], np.zeros(8, np.uint8)])
        starts = np.append(self.start, len(self.data) - 8 + np.cumsum(length[new]) - length[new])
        lengths = np.append(self.length, length[new])
        if (lengths[rows_of_spans] != length).any() or not spans_agree(data, start, letters, starts[rows_of_spans], length):
            self.seed += 1
            hashes = span_hashes(self.data, self.start, self.length, self.seed)
            self.rows = np.argsort(hashes)
            self.hashes = hashes[self.rows]
            return self.find(data, start, length)
        self.again[rows[old]] = True
        self.again = np.append(self.again, np.zeros(len(new), bool))
        self.data, self.start, self.length = letters, starts, lengths
        self.hashes, self.rows = np.insert(self.hashes, at[~old], hashes[~old]), np.insert(self.rows, at[~old], rows[~old])
        return rows_of_spans, new

    def forget(self) -> np.ndarray:
        """Keep only pieces that were met again since the last time; returns their old rows in order of the new ones."""
        kept = np.flatnonzero(self.again)
        row = np.cumsum(self.again) - 1
        known = self.again[self.rows]
        self.hashes, self.rows = self.hashes[known], row[self.rows[known]]
        self.data = np.append(self.data[span_places(self.start[kept], self.length[kept])], np.zeros(8, np.uint8))
        self.length = self.length[kept]
        self.start = np.cumsum(self.length) - self.length
        self.again = np.zeros(len(kept), bool)
        return kept
