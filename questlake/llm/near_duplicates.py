"""Finding near duplicates by SimHash fingerprints.

Fingerprints that differ in few bits are found through bit counts: cut into 16 segments
of four bits, a fingerprint becomes a point of 16 counts, and two fingerprints are at
least as many bits apart as their points in Manhattan distance.  Every point is listed in
the grid cells within half of the wanted distance, so that two points in range share a
cell.  A join on cells then compares the full fingerprints.

Of one block of segments more than bits may differ, one is the same in both fingerprints.  A
point is therefore listed once for each block, with the block's bits in place of its counts.
So far fewer fingerprints share a cell by chance.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlake.llm.batches import as_bytes, map_pieces
from questlake.llm.components import connected_components
from questlake.session import shared_dir

SEED = 42


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words.

    Words are split at ASCII white space and A-Z folded to lower case.  A text with fewer
    words than a shingle is one shingle.  A bit is set if over half the shingles set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    short = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - short + 1].tolist(), (ends[short - 1:] - 1).tolist())
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        own = hashes[part:part + (1 << 16)]
        ones += np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id_col long, fingerprint long) for every row; null texts count as empty."""
    return _with_fingerprints(docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")), shingle_words)


def _with_fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    """``rows``, long columns and then ``text``, with the fingerprint in place of the text."""
    names = rows.columns[:-1]

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([simhash(t, shingle_words) for t in as_bytes(piece.column("text"))], np.uint64)
        return pa.record_batch([*piece.columns[:-1], pa.array(prints.view(np.int64))], [*names, "fingerprint"])

    return map_pieces(rows, "text", run, "".join(f"`{n}` long, " for n in names) + "fingerprint long")


def _offsets(radius: int, segments: list[int]) -> np.ndarray:
    """What to add to a packed point to reach each cell within ``radius`` of it along these segments."""
    steps = {(0,) * 16}
    for _ in range(radius):
        steps |= {p[:i] + (p[i] + d,) + p[i + 1:] for p in steps for i, d in itertools.product(segments, (-1, 1))}
    points = np.array(sorted(steps), np.int64).view(np.uint64)
    with np.errstate(over="ignore"):
        return (points << np.arange(0, 64, 4, dtype=np.uint64)).sum(1, dtype=np.uint64)


def _blocks(max_distance: int, radius: int) -> list[tuple[np.uint64, np.ndarray]]:
    """(mask of its bits, offsets along all other segments) of each block."""
    blocks = np.array_split(np.arange(16), max_distance + 1)
    return [(np.uint64(sum(15 << 4 * int(i) for i in own)), _offsets(radius, [i for i in range(16) if i not in own])) for own in blocks]


def close_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """(a, b) with a < b: pairs of the given distinct fingerprints at most ``max_distance`` bits apart."""
    radius = (max_distance + 1) // 2
    if not 0 <= radius <= 2:
        raise ValueError("max_distance must be 0 to 4")
    blocks = _blocks(max_distance, radius)

    def cells(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for part in range(0, len(prints), 4096):
                own = prints[part:part + 4096].view(np.uint64)
                pairs = own - ((own >> np.uint64(1)) & np.uint64(0x5555555555555555))
                low = np.uint64(0x3333333333333333)
                counts = (pairs & low) + ((pairs >> np.uint64(2)) & low) + np.uint64(radius * 0x1111111111111111)
                for mask, offsets in blocks:
                    point = own & mask | counts & ~mask
                    with np.errstate(over="ignore"):
                        cell = point[:, None] + offsets
                    yield pa.record_batch({"cell": cell.ravel().view(np.int64), "fingerprint": np.repeat(own, len(offsets)).view(np.int64)})

    listed = distinct.select("fingerprint").mapInArrow(cells, "cell long, fingerprint long")
    a, b = listed.withColumnRenamed("fingerprint", "a"), listed.withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return a.join(b, (a["cell"] == b["cell"]) & near).select("a", "b").distinct()


def _components(prints: DataFrame, least: Column, max_distance: int) -> DataFrame:
    """(fingerprint, least, component) of each distinct fingerprint; ``least`` is an aggregate over its rows."""
    distinct = prints.groupBy("fingerprint").agg(least.alias("least")).checkpoint()
    members = connected_components(close_fingerprints(distinct, max_distance), "a", "b")
    return distinct.join(members, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Per row: its id, its fingerprint as 16 hex digits, and its group's smallest id.

    Rows whose fingerprints differ in at most ``max_distance`` bits are linked, and a group
    is what links connect.  Rows without words have fingerprint zero and link like others.
    A group in which no row has an id has the id null.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    named = _components(prints, F.min(id_col), max_distance)
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    # Checkpointed, so that the join below can split a frequent fingerprint.
    groups = named.join(least, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the one with the smallest id.

    Rows without an id come after all others, and among different texts with one id the hash
    decides.  Exactly one row of each group stays.
    """
    shared_dir(docs.sparkSession)
    place = ["no_id", "id", "text_hash"]
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).isNull().cast("long").alias("no_id"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    prints = _with_fingerprints(rows.select(*place, F.col(f"row.`{text_col}`").alias("text")), shingle_words)
    kept = (_components(prints, F.min(F.struct(*place)), max_distance)
            .groupBy("component").agg(F.min("least").alias("least")).select("least.*"))
    # Rows that share id and text are all found by the join.
    one = Window.partitionBy(*place).orderBy("text_hash")
    return (rows.join(kept, place, "left_semi")
            .withColumn("nth", F.row_number().over(one)).where("nth = 1").select("row.*"))
