"""Finding passages of benchmark items in documents.

Each piece of the documents gets an FM-index of its own, and all test phrases are looked
up in it by backward search.  Words that no item has cannot be part of a phrase, nor can
runs of known words shorter than the shortest phrase; the index leaves both out, so its
size follows the text that resembles the benchmark.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.llm.batches import Words, as_bytes, map_pieces, with_row
from questlake.llm.fm_index import FMIndex

#: Benchmark text that executors hold at a time, in bytes. A larger benchmark is searched
#: in several blocks, one after the other, in the same pass over the documents.
BLOCK_BYTES = 16 << 20

_FOLD = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
#: Words are made of a-z, 0-9 and anything beyond ASCII, after folding A-Z.
_IN_WORD = np.array([c > 127 or chr(c) in string.ascii_lowercase + string.digits for c in range(256)])

_STATE = "n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


class Phrases:
    """The test phrases of some items: each window of ``window`` words, or a shorter item whole."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        words = Words([(t or "").encode() for _, t in items], _IN_WORD, _FOLD)
        hashes = words.hashes()
        self.vocabulary = np.unique(hashes)
        symbols = np.searchsorted(self.vocabulary, hashes) + 2  # 1 stands between runs
        found: dict[tuple[int, ...], set[int]] = {}
        for i, (begin, count) in enumerate(zip(words.first.tolist(), words.count.tolist())):
            own = symbols[begin:begin + count].tolist()
            for at in range(max(1, count - window + 1) if count else 0):
                found.setdefault(tuple(own[at:at + window]), set()).add(i)
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.symbols = np.zeros((len(found), window), np.int64)
        for row, phrase in enumerate(found):
            self.symbols[row, window - len(phrase):] = phrase
        self.items = [sorted({items[i][0] for i in own if items[i][0] is not None}) for own in found.values()]

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, list, list]:
        """Per text: its words, the merged word spans of all occurrences, and the items they are from."""
        words = Words(texts, _IN_WORD, _FOLD)
        spans, items = [[] for _ in texts], [set() for _ in texts]
        if not len(self.lengths) or not len(words.start):
            return words.count, spans, items
        hashes = words.hashes()
        symbol = np.searchsorted(self.vocabulary, hashes)
        symbol[symbol == len(self.vocabulary)] = 0
        known = self.vocabulary[symbol] == hashes
        text_of = np.repeat(np.arange(len(texts)), words.count)
        edge = np.append(True, (known[1:] != known[:-1]) | (text_of[1:] != text_of[:-1]))
        begins = np.flatnonzero(edge)
        sizes = np.diff(np.append(begins, len(known)))
        keep = known[begins] & (sizes >= self.lengths.min())
        begins, sizes = begins[keep], sizes[keep] + 1  # one more for the symbol between runs
        if not len(begins):
            return words.count, spans, items
        ends = np.cumsum(sizes)
        word = np.arange(ends[-1]) + np.repeat(begins - (ends - sizes), sizes)
        run = symbol[np.minimum(word, len(symbol) - 1)] + 2
        run[ends - 1] = 1
        index = FMIndex(run)
        low, high = index.search(self.symbols, self.lengths)
        times = high - low
        phrase = np.repeat(np.arange(len(times)), times)
        rows = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
        start = word[index.locate(rows)]
        self._merge(start, start + self.lengths[phrase], text_of, words.first, spans)
        pairs = np.unique(text_of[start] * len(times) + phrase) if len(start) else start
        for text, one in zip((pairs // len(times)).tolist(), (pairs % len(times)).tolist()):
            items[text].update(self.items[one])
        return words.count, spans, items

    @staticmethod
    def _merge(start, stop, text_of, first, spans) -> None:
        order = np.argsort(start, kind="stable")
        start, stop = start[order], np.maximum.accumulate(stop[order]) if len(order) else stop
        if not len(start):
            return
        new = np.append(True, (start[1:] > stop[:-1]) | (text_of[start[1:]] != text_of[start[:-1]]))
        begins = np.flatnonzero(new)
        last = np.append(begins[1:], len(start)) - 1
        for a, b in zip(start[begins].tolist(), stop[last].tolist()):
            text = text_of[a]
            spans[text].append((a - int(first[text]), b - int(first[text])))


def _join_spans(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(a + b):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 13) -> DataFrame:
    """(row, n_words, spans, items) for every row of ``docs``.

    ``row`` holds the input columns.  ``spans`` are the merged runs of words [start, stop)
    covered by any ``window`` words in a row of an item; an item with fewer words is looked
    for as a whole, one without words never occurs.  ``items`` are the ids, as text, of the
    items found; an item without id marks words but is not listed.  A null text has no words.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total) // BLOCK_BYTES + 1
    state = with_row(docs, f"text string, {_STATE}")
    names = ["row", "text", "n_words", "spans", "items"]
    found = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")).selectExpr(
        "row", "text", "0L AS n_words", "CAST(array() AS array<struct<start:int,stop:int>>) AS spans",
        "CAST(array() AS array<string>) AS items")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in own], window))

        def search(piece: pa.RecordBatch, phrases=phrases) -> pa.RecordBatch:
            counts, spans, items = phrases.value.find(as_bytes(piece.column("text")))
            before = zip(piece.column("spans").to_pylist(), piece.column("items").to_pylist())
            merged = [(_join_spans([(s["start"], s["stop"]) for s in old], new), sorted({*names_, *more}))
                      for (old, names_), new, more in zip(before, spans, items)]
            return pa.record_batch([
                piece.column("row"), piece.column("text"), pa.array(counts, pa.int64()),
                pa.array([[{"start": a, "stop": b} for a, b in s] for s, _ in merged],
                         pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                pa.array([i for _, i in merged], pa.list_(pa.string()))], names)

        found = map_pieces(found, "text", search, state)
    return found.select("row", "n_words", "spans", "items")


_HIT = "aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)"


def _contaminated(share: int):
    return (F.col("n_hit") > 0) & (F.lit(share) * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", share: int = 20,
                         **columns) -> DataFrame:
    """Per row: words, words hit, items found, a digest of their ids, and the verdict.

    A document is contaminated if at least one in ``share`` of its words is hit.
    """
    found = benchmark_matches(docs.select(id_col, columns.get("text_col", "text")), benchmark, **columns)
    return (found.select(F.col(f"row.`{id_col}`").alias(id_col), "n_words", F.expr(_HIT).alias("n_hit"), "items")
            .select(id_col, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                    _contaminated(share).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: int = 20, **columns) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    found = benchmark_matches(docs, benchmark, **columns).withColumn("n_hit", F.expr(_HIT))
    return found.where(~_contaminated(share)).select("row.*")
