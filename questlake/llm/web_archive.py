"""Web pages as WARC 1.1 archives, compressed record by record with a dictionary.

Each ``.warc.zst`` file starts with the dictionary in a skippable frame; every record is a
frame of its own.  A page whose payload equals that of an earlier page is stored as a
revisit record without payload.
"""

from __future__ import annotations

import functools
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlake.llm.batches import map_pieces
from questlake.llm.zstd_files import read_files, skippable_frame, train_dictionary, write_frames
from questlake.session import shared_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 112_640

#: The dictionary is trained on the starts of about this many records, chosen by hash.
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 16_384

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                 first: int | None, revisit: bool, date: str) -> bytes:
    """A response record, or a revisit record that refers to page ``first`` and has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page_id, digest)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: f"%{ord(m[0]):02X}", url)))
    if page_id is not None:
        fields.append(("Page-ID", str(page_id)))
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(first, digest)), ("Refers-To-Page-ID", str(first))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """(WARC fields, HTTP head, payload) of one record."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, http, payload


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame at ``at`` ends: its header, then blocks that state their size."""
    about = data[at + 4]
    single, content = about >> 5 & 1, about >> 6
    at += 5 + (not single) + (0, 1, 2, 4)[about & 3] + (single, 2, 4, 8)[content]
    last = False
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last = block & 1
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)  # a run of one byte stores only that
    return at + 4 * (about >> 2 & 1)


def read_records(data: bytes) -> Iterator[bytes]:
    """The records of one archive file's content."""
    view, at, inflate = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic >> 4 == DICTIONARY_MAGIC >> 4:
            if magic == DICTIONARY_MAGIC:
                inflate = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
        else:
            end = _frame_end(view, at)
            yield inflate.decompress(view[at:end])
            at = end


@functools.lru_cache(maxsize=1)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    own = zstandard.ZstdCompressionDict(dictionary)
    own.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=own)


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 100) -> None:
    """Write a record for every row of ``pages``; ``date`` is the capture time, as 2024-01-31T00:00:00Z.

    Of rows with equal payloads of at least ``least_bytes``, the one with the smallest id is
    a response and the others revisit it; smaller payloads are all responses.  Rows that
    share this smallest id are all responses.  Null html is an empty payload.  A row with a
    null id can revisit but is never referred to.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    rows = (pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("html"))
            .withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html").cast("long")}))
    # Checkpointed, so that the join deals out both sides anew and can split a frequent payload.
    first = (rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page").alias("first"))
             .where("first IS NOT NULL").checkpoint())
    known = rows.join(first, "digest", "left").select(
        "page", "url", "html", "size", "digest", "first",
        F.expr("first IS NOT NULL AND NOT first <=> page").alias("revisit"))

    def build(piece: pa.RecordBatch) -> list[bytes]:
        return [build_record(r["page"], r["url"], r["html"].encode(), r["size"], r["digest"], r["first"], r["revisit"], date)
                for r in piece.to_pylist()]

    def sample(piece: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"record": pa.array([r[:SAMPLE_BYTES] for r in build(piece)], pa.binary())})

    chosen = (rows.where(F.pmod(F.xxhash64("page", "digest"), F.lit(max(1, rows.count() // SAMPLE_RECORDS))) == 0)
              .selectExpr("page", "url", "html", "size", "digest", "CAST(NULL AS long) AS first", "false AS revisit"))
    samples = [bytes(r.record) for r in map_pieces(chosen, "html", sample, "record binary").limit(2 * SAMPLE_RECORDS).collect()]
    dictionary = spark.sparkContext.broadcast(train_dictionary(samples, DICTIONARY_BYTES))

    def compress(piece: pa.RecordBatch) -> pa.RecordBatch:
        deflate = _compressor(dictionary.value).compress
        return pa.record_batch({"frame": pa.array([deflate(r) for r in build(piece)], pa.binary())})

    def with_dictionary(batches):
        begun = False
        for batch in batches:
            if not begun:
                begun = True
                yield pa.record_batch({"frame": [skippable_frame(dictionary.value, DICTIONARY_MAGIC)]})
            yield batch

    write_frames(map_pieces(known, "html", compress, "frame binary").mapInArrow(with_dictionary, "frame binary"), path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload) of every record.

    For a revisit, size and digest are those of the payload that it refers to, and
    ``payload`` is null.
    """

    def read(batches):
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for record in read_records(data.as_buffer()):
                    fields, http, payload = parse_record(record)
                    revisit = fields["WARC-Type"] == "revisit"
                    number = lambda name: int(fields[name]) if name in fields else None
                    rows.append({
                        "page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
                        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
                        "refers_to": number("Refers-To-Page-ID"), "payload": None if revisit else payload.decode()})
                    size += len(payload)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])
    return read_files(spark, path).mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string")
