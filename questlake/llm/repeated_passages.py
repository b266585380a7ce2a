"""Removing passages that repeat across or within documents.

The documents are read as a de Bruijn graph over words: every window of ``window``
consecutive words is an edge.  Cutting the graph edge by edge would move one row per
word, so edges travel in *paths*:

1. Each edge has an anchor, the smallest hash among its short word groups.  Neighbouring
   edges mostly share it, and equal passages have equal anchors wherever they stand.
   Anchors are counted over all documents; an edge can only repeat if its anchor does.
2. A run of edges with one repeated anchor is a path.  Texts may part within it; step 3
   finds what such paths share.  A join on the hash of the whole path finds each path's
   first source coordinate (document, word); all its later occurrences are repeats as a
   whole.
3. First occurrences are opened into edges again, and a second join compares each edge's
   coordinate with the smallest one that any path has for it.  This settles the ends of
   passages, where paths differ but share edges.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlake.llm.batches import (NOT_SPACE, Words, as_bytes, map_pieces, mix, window_hashes, with_row)
from questlake.session import shared_dir
from questlake.sources.parquet import stored

#: Words in the groups that serve as anchors.
ANCHOR_WORDS = 6

#: The table of repeated anchors sent to executors has at most 2**29 bits (64 MB). Beyond
#: it more edges than needed are compared; the result stays the same.
LARGEST_TABLE_BITS = 29


class _Paths:
    """The edges of some texts, cut into runs with the same anchor."""

    def __init__(self, texts: list[bytes], window: int):
        words = Words(texts, NOT_SPACE)
        hashes = words.hashes()
        self.edges = window_hashes(hashes, window)
        short = min(ANCHOR_WORDS, window)
        self.groups = window_hashes(hashes, short)
        self.reach = window - short + 1
        n = len(self.edges)
        inside = np.zeros(n + 1, bool)  # edges that lie within one text
        text_of = np.repeat(np.arange(len(texts)), words.count)
        if n:
            inside[:n] = text_of[:n] == text_of[window - 1:window - 1 + n]
        self.at = np.flatnonzero(inside)
        anchors = _sliding_least(self.groups, self.reach)[:n][self.at]
        texts_at = text_of[self.at]
        new = np.ones(len(self.at), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (texts_at[1:] != texts_at[:-1])
        begins = np.flatnonzero(new)
        self.length = np.diff(np.append(begins, len(self.at)))
        self.first = self.at[begins]  # word index, over all texts, of the path's first edge
        self.anchor = anchors[begins]
        self.text = texts_at[begins]
        self.start = self.first - words.first[self.text]

    def anchor_places(self) -> np.ndarray:
        """How often each path's anchor stands within the path."""
        spans = self.length + self.reach - 1
        if not len(spans):
            return spans
        ends = np.cumsum(spans)
        place = np.arange(ends[-1]) + np.repeat(self.first - (ends - spans), spans)
        same = self.groups[place] == np.repeat(self.anchor, spans)
        return np.add.reduceat(same, ends - spans, dtype=np.int64)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if 0 < rest < len(values) else values[:0] if rest else values


def _repeated_anchor_table(docs: DataFrame, text: str, window: int) -> np.ndarray:
    """A bit for each slot that some repeated anchor falls into."""

    def count(piece: pa.RecordBatch) -> pa.RecordBatch:
        paths = _Paths(as_bytes(piece.column(0)), window)
        anchor, which = np.unique(paths.anchor, return_inverse=True)
        places = np.bincount(which, paths.anchor_places(), len(anchor)).astype(np.int64)
        return pa.record_batch({"anchor": anchor.view(np.int64), "places": places})

    repeated = (map_pieces(docs.select(text), text, count, "anchor long, places long")
                .groupBy("anchor").agg(F.sum("places").alias("places"))
                .where("places > 1").select("anchor").checkpoint())
    bits = min(LARGEST_TABLE_BITS, max(16, (16 * repeated.count()).bit_length()))
    part_bits = bits - 6

    def fill(batches):
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            slot = batch.column(0).to_numpy() & ((1 << bits) - 1)
            for part in np.unique(slot >> part_bits).tolist():
                own = slot[slot >> part_bits == part] & ((1 << part_bits) - 1)
                parts.setdefault(part, np.zeros(1 << part_bits, bool))[own] = True
        for part, filled in parts.items():
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "filled": [np.packbits(filled).tobytes()]})

    slots = repeated.repartition(64, F.expr(f"shiftright(anchor & {(1 << bits) - 1}L, {part_bits})"))
    table = np.zeros((64, 1 << (part_bits - 3)), np.uint8)
    for row in slots.mapInArrow(fill, "part int, filled binary").collect():
        table[row.part] = np.frombuffer(row.filled, np.uint8)
    return table.ravel()


def text_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """What tells apart the texts that share an id: their hash, or 0 throughout if no rows share one.

    The key travels with every edge, where a constant takes next to no space.
    """
    shared = docs.groupBy(F.col(id_col).cast("long").alias("doc")).agg(F.count("*").alias("rows")).where("rows > 1")
    return F.lit(0).cast("long") if shared.isEmpty() else F.xxhash64(text_col)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                   key: Column | None = None) -> DataFrame:
    """Runs of words covered by windows whose words also start earlier.

    Returns (``id_col`` long, ``text_key`` long, ``start`` int, ``stop`` int): words start to
    stop - 1 repeat an earlier passage of at least ``window`` words.  Earlier means in a
    document of smaller id, or in the same document at a smaller position.  Spans may overlap
    or come several times; order is free.  A null id comes before all others.  Different texts
    that share an id are documents of their own, in the order of their ``text_key`` (``key`` if
    given).  Rows that share id and text are one document, so neither repeats the other.
    Texts that are null or shorter than ``window`` words have no spans.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    key = text_key(docs, id_col, text_col) if key is None else key
    source = docs.select(F.col(id_col).cast("long").alias("doc"), key.alias("text_key"), F.col(text_col).alias("text"))
    filled = spark.sparkContext.broadcast(_repeated_anchor_table(source, "text", window))

    def cut(piece: pa.RecordBatch) -> pa.RecordBatch | None:
        paths = _Paths(as_bytes(piece.column("text")), window)
        table = filled.value
        slot = paths.anchor & np.uint64(len(table) * 8 - 1)
        keep = np.flatnonzero(table[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7)).astype(np.uint8)) & 1)
        if not len(keep):
            return None
        length = paths.length[keep]
        ends = np.cumsum(length)
        step = np.arange(ends[-1]) - np.repeat(ends - length, length)
        edges = paths.edges[np.repeat(paths.first[keep], length) + step]
        with np.errstate(over="ignore"):
            path = np.add.reduceat(mix(edges + step.astype(np.uint64)), ends - length)
        return pa.record_batch({
            "path": path.view(np.int64),
            "doc": piece.column("doc").take(pa.array(paths.text[keep])),
            "text_key": piece.column("text_key").take(pa.array(paths.text[keep])),
            "start": pa.array(paths.start[keep], pa.int32()), "size": pa.array(length, pa.int32()),
            "edges": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(edges.view(np.int64)))})

    def paths() -> DataFrame:
        return map_pieces(source, "text", cut, "path long, doc long, text_key long, start int, size int, edges array<long>")

    place = F.struct("doc", "text_key", "start")
    # Only first occurrences bring their edges along. Stored, so that the join below deals
    # out both sides anew and can split a frequent path.
    first = stored(paths().groupBy("path").agg(F.min(F.struct("doc", "text_key", "start", "edges")).alias("first"))
                   .select("path", "first.*"), "paths")
    again = (paths().select("path", "doc", "text_key", "start", "size")
             .join(first.select("path", place.alias("first")), "path").where(place != F.col("first")))
    edge = (first.select("doc", "text_key", "start", F.posexplode("edges").alias("step", "edge"))
            .select("edge", "doc", "text_key", (F.col("start") + F.col("step")).alias("start")))
    shared = stored(edge.groupBy("edge").agg(F.min(place).alias("first"), F.count("*").alias("paths"))
                    .where("paths > 1").select("edge", "first"), "edges")
    later = edge.join(shared, "edge").where(place != F.col("first"))
    return (again.select("doc", "text_key", "start", (F.col("start") + F.col("size") + window - 1).alias("stop"))
            .union(later.select("doc", "text_key", "start", (F.col("start") + window).alias("stop")))
            .select(F.col("doc").alias(id_col), "text_key", "start", "stop"))


def _kept(text: bytes, spans: list[tuple[int, int]] | None) -> tuple[int, list[bytes]]:
    """Number of words, and the words outside ``spans``."""
    words = text.split()
    if not spans:
        return len(words), words
    drop = np.zeros(len(words) + 1, np.int64)
    starts, stops = np.array(spans).T
    np.add.at(drop, starts, 1)
    np.add.at(drop, stops, -1)
    return len(words), [w for w, d in zip(words, np.cumsum(drop).tolist()) if not d]


def _with_spans(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(row: all columns of the input, text, spans) for every row."""
    key = text_key(docs, id_col, text_col)
    # A set, as rows that share id and text bring the same spans.
    spans = (repeated_spans(docs, id_col, text_col, window, key)
             .groupBy(id_col, "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
             .select(F.col(id_col).alias("doc"), "text_key", "spans"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    same = F.col(f"row.`{id_col}`").cast("long").eqNullSafe(F.col("doc")) & (F.col("row_key") == F.col("text_key"))
    return (rows.join(spans, same, "left")
            .select("row", F.col(f"row.`{text_col}`").alias("text"), "spans"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut out of the text.

    A text that loses words keeps the others joined by single spaces; any other text,
    null included, stays as it is.
    """

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    _, kept = _kept(texts[i].encode(), [(s["start"], s["stop"]) for s in spans])
                    texts[i] = b" ".join(kept).decode()
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    joined = _with_spans(docs, id_col, text_col, window)
    out = joined.mapInArrow(cut, with_row(docs, "text string"))
    return out.select(*[F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])


def passage_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Per row: id, words, words removed as repeats, and the SHA-256 of the kept words."""

    def digest(batches):
        for batch in batches:
            ids, texts, spans = (batch.column(i) for i in range(3))
            found = [_kept(t, s and [(x["start"], x["stop"]) for x in s])
                     for t, s in zip(as_bytes(texts), spans.to_pylist())]
            yield pa.record_batch({
                id_col: ids, "n_words": pa.array([n for n, _ in found], pa.int64()),
                "n_removed": pa.array([n - len(kept) for n, kept in found], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(b" ".join(kept)).hexdigest() for _, kept in found], pa.string())})

    joined = _with_spans(docs.select(id_col, text_col), id_col, text_col, window)
    return joined.select(F.col(f"row.`{id_col}`").cast("long").alias(id_col), "text", "spans").mapInArrow(
        digest, f"`{id_col}` long, n_words long, n_removed long, kept_sha256 string")
