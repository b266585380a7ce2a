"""Dealing documents out to shards of near equal bytes through fixed virtual slots.

A record's hash gives its slot, one of some thousands, for good.  Only the map from slots to
shards changes: it is a small versioned table, and rebalancing moves as few slots as it needs.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """``shard_of[slot]`` for each slot, and the map's version."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    @classmethod
    def build(cls, slot_bytes: list[int], shards: int) -> SlotMap:
        """Version 1: the largest slots first, each to the shard with the fewest bytes."""
        return cls(0, shards, (-1,) * len(slot_bytes)).rebalanced(slot_bytes, shards)

    def rebalanced(self, slot_bytes: list[int], shards: int) -> SlotMap:
        """The next version: slots leave shards that are gone or hold more than an equal part."""
        part = sum(slot_bytes) / shards
        load, free = [0] * shards, []
        for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
            shard = self.shard_of[slot]
            if 0 <= shard < shards and load[shard] + slot_bytes[slot] <= part:
                load[shard] += slot_bytes[slot]
            else:
                free.append(slot)
        shard_of = list(self.shard_of)
        heap = [(n, shard) for shard, n in enumerate(load)]
        heapq.heapify(heap)
        for slot in free:
            n, shard = heapq.heappop(heap)
            shard_of[slot] = shard
            heapq.heappush(heap, (n + slot_bytes[slot], shard))
        return SlotMap(self.version + 1, shards, tuple(shard_of))

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the table of maps at ``path``; a version is never overwritten."""
        rows = [(slot, shard, self.shards) for slot, shard in enumerate(self.shard_of)]
        spark.createDataFrame(rows, "slot int, shard int, shards int").coalesce(1).write.mode("error").parquet(
            f"{path}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """A stored version, or the newest."""
        table = spark.read.parquet(path)
        version = version or table.agg(F.max("version")).first()[0]
        rows = table.where(F.col("version") == version).orderBy("slot").collect()
        return cls(version, rows[0].shards, tuple(r.shard for r in rows))


def slotted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, size, text_crc32, virtual_slot) of every row.

    ``size`` is the text's UTF-8 bytes plus 16; a null text has none and the checksum of an
    empty one.  The text's checksum is part of the hash, so that rows which share an id
    spread over slots.
    """
    text = F.coalesce(text_col, F.lit(""))
    return (docs.select(F.col(id_col).cast("long").alias(id_col), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
            .withColumn("virtual_slot", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(SLOTS)).cast("int")))


def slot_sizes(rows: DataFrame) -> tuple[list[int], list[int]]:
    """Bytes and rows in each virtual slot."""
    size, count = [0] * SLOTS, [0] * SLOTS
    for slot, n, rows_ in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():
        size[slot], count[slot] = n, rows_
    return size, count


def place(rows: DataFrame, slots: SlotMap, counts: list[int], id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    A shard's virtual slots follow each other; within one, rows go by id, nulls first, then
    by checksum.
    """
    before, offset = [0] * slots.shards, []
    for shard, count in zip(slots.shard_of, counts):
        offset.append(before[shard])
        before[shard] += count
    table = rows.sparkSession.createDataFrame(
        list(zip(range(SLOTS), slots.shard_of, offset)), "virtual_slot int, shard int, offset long")
    nth = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32"))
    return (rows.withColumn("nth", nth).join(F.broadcast(table), "virtual_slot")
            .withColumn("slot", F.col("offset") + F.col("nth") - 1).drop("nth", "offset"))
