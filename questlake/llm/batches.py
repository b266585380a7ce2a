"""Running NumPy code over DataFrame rows in pieces of bounded size, and finding words in them.

Texts are handled as UTF-8 bytes.  A piece holds whole rows: at most ``PIECE_BYTES`` of
text, or one row if that row alone is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

PIECE_BYTES = 2 << 20

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HEAD = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with at most ``most`` bytes in ``column``."""
    if not batch.num_rows:
        return
    sizes = np.diff(np.frombuffer(batch.column(column).buffers()[1],
                                  np.int64 if pa.types.is_large_string(batch.column(column).type) else np.int32,
                                  count=batch.column(column).offset + batch.num_rows + 1)[batch.column(column).offset:])
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_row(rows: DataFrame, more: str) -> StructType:
    """Columns ``row``, a struct of all columns of ``rows`` whatever their names, and ``more``, given as text."""
    return StructType([StructField("row", rows.schema), *StructType.fromDDL(more).fields])


def map_pieces(rows: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
               schema: str | StructType, most: int = PIECE_BYTES) -> DataFrame:
    """Apply ``function`` to every piece of ``rows``; it returns a batch of ``schema`` or None."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column, most):
                out = function(piece)
                if out is not None and out.num_rows:
                    yield out

    return rows.mapInArrow(run, schema)


def as_bytes(values: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [b"" if v is None else v for v in values.cast(pa.binary()).to_pylist()]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def span_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each span of bytes, taken eight bytes at a time; eight more bytes must follow the last span."""
    eight, step = _eights(data), _STEP + np.uint64(2 * seed)
    out = mix((eight[start] & _HEAD[np.minimum(length, 8)]) + length.astype(np.uint64) * step)
    at, done = np.flatnonzero(length > 8), 8
    while len(at):
        part = eight[start[at] + done] & _HEAD[np.minimum(length[at] - done, 8)]
        out[at] = mix(out[at] * step + part)
        done += 8
        at = at[length[at] > done]
    return out


def spans_agree(data: np.ndarray, start: np.ndarray, other: np.ndarray, other_start: np.ndarray, length: np.ndarray) -> bool:
    """Whether each span of ``data`` has the same bytes as its counterpart in ``other``; eight more bytes must follow both."""
    one, two, done = _eights(data), _eights(other), 0
    while len(start):
        if ((one[start + done] ^ two[other_start + done]) & _HEAD[np.minimum(length - done, 8)]).any():
            return False
        done += 8
        more = length > done
        start, other_start, length = start[more], other_start[more], length[more]
    return True


def span_places(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Every place in each span, span after span."""
    ends = np.cumsum(length)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


class Words:
    """Start and length of every word of many texts; ``first[i]`` is text i's first word."""

    def __init__(self, texts: list[bytes], in_word: np.ndarray, fold: bytes | None = None):
        joined = b" " + b" ".join(texts) + b" " * 9
        if fold is not None:
            joined = joined.translate(fold)
        self.data = np.frombuffer(joined, np.uint8)
        inside = in_word[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.length = edges[::2], edges[1::2] - edges[::2]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.first = np.searchsorted(self.start, np.concatenate([[0], np.cumsum(sizes + 1)]) + 1)
        self.first[-1] = len(self.start)
        self.count = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.start, self.length)


#: Words are runs of anything but ASCII white space (space and 0x09 to 0x0D).
NOT_SPACE = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` word hashes, by the binary digits of ``width``."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    power, block, size, out, done = _STEP | np.uint64(1), words, 1, None, 0
    n = len(words) - width + 1
    with np.errstate(over="ignore"):
        while True:
            if width & size:
                part = block[done:done + n]
                out = part.copy() if out is None else out * power + part
                done += size
            if size * 2 > width:
                return mix(out)
            block = block[:-size] * power + block[size:]
            power = power * power
            size *= 2
