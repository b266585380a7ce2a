"""Writing files of Zstandard frames with Spark's own writers, and reading them back.

Spark's text writer puts a separator after every row.  An empty skippable frame, eight
bytes that decoders pass over, serves as separator here, so the rows of a partition,
each one a frame, make up a valid Zstandard file on any store that Spark can write to,
under Spark's commit protocol.
"""

from __future__ import annotations

import struct

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPABLE = 0x184D2A50
SEPARATOR = struct.pack("<II", SKIPPABLE, 0)


def skippable_frame(payload: bytes, magic: int = SKIPPABLE) -> bytes:
    return struct.pack("<II", magic, len(payload)) + payload


def write_frames(frames: DataFrame, path: str) -> None:
    """Write the one binary column of ``frames``, a file per partition, rows in their order."""
    (frames.select(F.col(frames.columns[0]).cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR.decode()).option("maxRecordsPerFile", 0).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(content binary) of every file below ``path``, empty files left out."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("content")


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A compression dictionary; with too few samples to train one, their content itself."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:].ljust(8, b" ")
