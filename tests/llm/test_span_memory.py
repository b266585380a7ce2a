"""What is remembered about pieces of text stays with the right piece."""

import numpy as np

from questlake.llm.batches import _STEP
from questlake.llm.span_memory import SpanMemory


def _find(memory, pieces):
    data = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8)
    size = np.array([len(p) for p in pieces])
    rows, new = memory.find(data, np.cumsum(size) - size, size)
    return rows.tolist(), [pieces[i] for i in new]


def test_pieces_with_the_same_hash_get_rows_of_their_own():
    other = ((ord("a") - 7 * int(_STEP)) % 2**64).to_bytes(8, "little")  # made up so that it has the hash of b"a"
    memory = SpanMemory()
    assert _find(memory, [b"a", b"", b"a"])[0] in ([0, 1, 0], [1, 0, 1])
    a, empty = _find(memory, [b"a", b""])[0]
    rows, new = _find(memory, [other, b"a", b"", other])
    assert rows == [2, a, empty, 2] and new == [other] and memory.seed == 1


def test_pieces_met_once_are_forgotten():
    memory = SpanMemory()
    first = _find(memory, [b"once", b"a piece met again"])[0]
    _find(memory, [b"a piece met again"])
    assert memory.forget().tolist() == [first[1]]
    rows, new = _find(memory, [b"a piece met again", b"once"])
    assert rows == [0, 1] and new == [b"once"]
