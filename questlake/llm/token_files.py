"""Token ids of whole documents in compressed files with access to single documents.

A folder holds ``dictionary`` and ``tokens``.  Each file in ``tokens`` is a run of
Zstandard frames: a skippable header (JSON: number of the file in document order, width of
an id, SHA-256 of the dictionary), one frame per document compressed with the dictionary
that all files share, and a skippable index of document ids, frame offsets and token
counts.  The index ends with its own length, so a reader finds it from the file's end.
"""

from __future__ import annotations

import array
import functools
import hashlib
import itertools
import json
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlake.llm.batches import map_pieces, span_places
from questlake.llm.byte_pairs import SPACES, Encoder, _word_pattern, bytes_of_characters, read_tokenizer
from questlake.llm.span_memory import SpanMemory
from questlake.llm.zstd_files import (SEPARATOR, read_files, skippable_frame, train_dictionary, write_frames)

#: Bytes of text that go into a file, about.
FILE_BYTES = 32 << 20

#: The dictionary is trained on about this many documents, chosen by hash.
SAMPLE_DOCUMENTS = 1000
DICTIONARY_BYTES = 112_640

#: Bytes of text that are encoded at once.
ENCODED_BYTES = 1 << 20

_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("offset", "<u8"), ("n_tokens", "<u4")])


#: A space begins a new piece of text unless bytes like these stand on both of its sides: there may be a run of white space.
_MAY_END_SPACE, _MAY_BEGIN_SPACE = (np.isin(np.arange(256), [c.encode()[i] for c in SPACES]) for i in (-1, 0))
#: Another ASCII character after an ASCII letter begins one too.
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_AFTER_LETTERS = ~_LETTER & (np.arange(256) < 128)

#: Texts with a longer piece than this many bytes are not remembered piece by piece.
LONGEST_PIECE = 4096


class LibraryEncoder(Encoder):
    """Lets the byte-pair model of the ``tokenizers`` library encode each new piece of text and remembers the results."""

    #: Pieces that are remembered; beyond it, those met only once are forgotten.  Every task holds its own.
    remembered = 200_000

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__(tokenizer_json)
        self.model = Tokenizer.from_str(tokenizer_json).model
        self.characters = {byte: character for character, byte in bytes_of_characters().items()}
        self.memory = SpanMemory()
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where each piece's ids are among these
        self.of_pieces = np.zeros(0, np.uint32)

    def _tokenized(self, words: list[bytes]) -> Iterator[list[int]]:
        """The ids of each word."""
        written = b"".join(words).decode("latin-1").translate(self.characters)
        for begin, end in itertools.pairwise(itertools.accumulate(map(len, words), initial=0)):
            yield [token.id for token in self.model.tokenize(written[begin:end])]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids, as packed 32-bit integers, of distinct words that are not empty."""
        return {word: struct.pack(f"<{len(ids)}I", *ids) for word, ids in zip(words, self._tokenized(words))}

    def _encode_pieces(self, pieces: Iterable[str]) -> None:
        """Remember the ids of new pieces."""
        find = _word_pattern().findall
        words, ends = [], [0]
        for piece in pieces:
            # Letters after a space, if any, are one word.
            if piece.removeprefix(" ").isalpha():
                words.append(piece)
            else:
                words += find(piece)
            ends.append(len(words))
        place = {word: i for i, word in enumerate(dict.fromkeys(words))}
        ids, sizes = array.array("I"), array.array("q")
        for own in self._tokenized([w.encode() for w in place]):
            ids.extend(own)
            sizes.append(len(own))
        which, size = np.fromiter(map(place.__getitem__, words), np.int64, len(words)), np.array(sizes, np.int64)
        count = np.diff(np.append(0, np.cumsum(size[which]))[ends])
        self.first = np.append(self.first, len(self.of_pieces) + np.cumsum(count) - count)
        self.count = np.append(self.count, count)
        self.of_pieces = np.append(self.of_pieces, np.array(ids, np.uint32)[span_places((np.cumsum(size) - size)[which], size[which])])

    def _forget(self) -> None:
        kept = self.memory.forget()
        self.of_pieces = self.of_pieces[span_places(self.first[kept], self.count[kept])]
        self.count = self.count[kept]
        self.first = np.cumsum(self.count) - self.count

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        if not texts or any(c in t for t in texts for c in self.added):
            return super().encode(texts)
        if len(self.memory) > self.remembered:
            self._forget()
        raw = [t.encode() for t in texts]
        joined = b"\n".join([*raw, b"\n" * 8])
        data = np.frombuffer(joined, np.uint8)
        bounds = np.cumsum([0, *(len(r) + 1 for r in raw)])
        begins = data == 32
        begins[1:-1] &= ~(_MAY_END_SPACE[data[:-2]] & _MAY_BEGIN_SPACE[data[2:]])
        begins[1:] |= _LETTER[data[:-1]] & _AFTER_LETTERS[data[1:]]
        begins[bounds[1:] - 1] = False
        begins[bounds] = True
        begins[bounds[-1] + 1:] = False
        start = np.flatnonzero(begins)
        first = np.searchsorted(start, bounds)
        length = np.diff(start)
        length[first[1:] - 1] -= 1
        start = start[:-1]
        if length.max() > LONGEST_PIECE:
            return super().encode(texts)
        rows, new = self.memory.find(data, start, length)
        self._encode_pieces(joined[a:b].decode() for a, b in zip(start[new].tolist(), (start + length)[new].tolist()))
        count = self.count[rows]
        ids = self.of_pieces[span_places(self.first[rows], count)].astype("<u4").tobytes()
        cuts = (4 * np.append(0, np.cumsum(count))[first]).tolist()
        return [ids[a:b] for a, b in itertools.pairwise(cuts)]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer_json)


class TokenFile:
    """Reads one file's documents; ``data`` is its content."""

    def __init__(self, data: bytes, dictionary: bytes):
        self.data = memoryview(data)
        self.header = json.loads(bytes(self.data[8:8 + int.from_bytes(self.data[4:8], "little")]))
        if self.header["dictionary_sha256"] != hashlib.sha256(dictionary).hexdigest():
            raise ValueError("the file was written with another dictionary")
        end = len(data) - len(SEPARATOR)
        size = int.from_bytes(self.data[end - 8:end], "little")
        self.index = np.frombuffer(self.data[end - 8 - size:end - 8], _ENTRY)
        self._inflate = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)).decompress

    def ids(self, place: int) -> np.ndarray:
        """Ids of the file's ``place``-th document; reads no other document."""
        own = self.data[int(self.index["offset"][place]):]
        return np.frombuffer(self._inflate(own), f"<u{self.header['id_bytes']}")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of each document with this id."""
        return [self.ids(i) for i in np.flatnonzero((self.index["doc_id"] == doc_id) & self.index["has_id"]).tolist()]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of document id.

    A null text counts as empty.  Rows with a null id come first; rows that share an id
    follow each other.  An empty table makes one file without documents.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows, size = source.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    files = max(1, -(-(size or 0) // FILE_BYTES))
    # A frequent id is a limit several times over and may go to any file between these.
    limits = np.array(source.agg(F.percentile_approx("doc_id", [(i + 1) / files for i in range(files - 1)] or [0.5],
                                                     100 * files)).first()[0] or [0], np.int64)[:files - 1]
    chosen = source.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, rows // SAMPLE_DOCUMENTS))) == 0)

    def encode(piece: pa.RecordBatch) -> pa.RecordBatch:
        own = _encoder(tokenizer.value)
        wide = len(own.bytes) > 1 << 16 or end_id >= 1 << 16
        ids = [np.frombuffer(e + np.uint32(end_id).tobytes(), "<u4").astype("<u4" if wide else "<u2").tobytes()
               for e in own.encode(piece.column("text").to_pylist())]
        return pa.record_batch([piece.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    samples = [bytes(r.ids) for r in map_pieces(chosen, "text", encode, "doc_id long, ids binary", ENCODED_BYTES)
               .limit(2 * SAMPLE_DOCUMENTS).collect()]
    dictionary = train_dictionary(samples, DICTIONARY_BYTES)
    shared = spark.sparkContext.broadcast(dictionary)
    with_id_bytes = 2 if len(_encoder(tokenizer.value).bytes) <= 1 << 16 and end_id < 1 << 16 else 4

    def compress(piece: pa.RecordBatch) -> pa.RecordBatch:
        encoded = encode(piece)
        deflate = zstandard.ZstdCompressor(3, dict_data=_dictionary(shared.value)).compress
        frames = [deflate(ids) for ids in encoded.column("ids").to_pylist()]
        doc = piece.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        low, high = np.searchsorted(limits, doc), np.searchsorted(limits, doc, "right")
        spread = np.array([zlib.crc32(f) for f in frames], np.int64) % (high - low + 1)
        return pa.record_batch({
            "file": pa.array(low + spread, pa.int32()), "doc_id": piece.column("doc_id"),
            "n_tokens": pa.array([len(i) // with_id_bytes for i in encoded.column("ids").to_pylist()], pa.int64()),
            "frame": pa.array(frames, pa.binary())})

    def lay_out(batches):
        header = None
        entries, offset = [], 0
        for batch in batches:
            frames = batch.column("frame").to_pylist()
            if header is None:
                header = {"file": batch.column("file")[0].as_py(), "id_bytes": with_id_bytes,
                          "dictionary_sha256": hashlib.sha256(shared.value).hexdigest()}
                first = skippable_frame(json.dumps(header).encode())
                offset = len(first) + len(SEPARATOR)
                yield pa.record_batch({"frame": [first]})
            own = np.zeros(len(frames), _ENTRY)
            ends = offset + np.cumsum([len(f) + len(SEPARATOR) for f in frames])
            own["offset"] = np.append(offset, ends[:-1])
            own["has_id"] = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            own["doc_id"] = batch.column("doc_id").fill_null(0)
            own["n_tokens"] = batch.column("n_tokens")
            entries.append(own.tobytes())
            offset = int(ends[-1])
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})
        if header is not None:
            index = b"".join(entries)
            yield pa.record_batch({"frame": [skippable_frame(index + len(index).to_bytes(8, "little"))]})

    frames = (map_pieces(source, "text", compress, "file int, doc_id long, n_tokens long, frame binary", ENCODED_BYTES)
              .repartitionById(files, F.col("file")).sortWithinPartitions(F.col("doc_id").asc_nulls_first()))
    write_frames(frames.mapInArrow(lay_out, "frame binary"), f"{path}/tokens")
    write_frames(spark.createDataFrame([(dictionary,)], "frame binary").coalesce(1), f"{path}/dictionary")


@functools.lru_cache(maxsize=1)
def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    own = zstandard.ZstdCompressionDict(data)
    own.precompute_compress(level=3)
    return own


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ids as packed 32-bit integers; start counts all ids before them."""
    dictionary = read_files(spark, f"{path}/dictionary").first().content[:-len(SEPARATOR)]
    shared = spark.sparkContext.broadcast(bytes(dictionary))

    def count(batches):
        for batch in batches:
            for data in batch.column(0):
                file = TokenFile(data.as_buffer(), shared.value)
                yield pa.record_batch({"file": pa.array([file.header["file"]], pa.int32()),
                                       "n_tokens": pa.array([int(file.index["n_tokens"].sum())], pa.int64())})

    files = read_files(spark, f"{path}/tokens")
    totals = sorted(map(tuple, files.mapInArrow(count, "file int, n_tokens long").collect()))
    starts = dict(zip((f for f, _ in totals), itertools.accumulate((n for _, n in totals), initial=0)))

    def read(batches):
        for batch in batches:
            for data in batch.column(0):
                file = TokenFile(data.as_buffer(), shared.value)
                counts = file.index["n_tokens"].astype(np.int64)
                start = starts[file.header["file"]] + np.cumsum(counts) - counts
                for part in range(0, len(counts), 1000):
                    own = slice(part, part + 1000)
                    ids = [file.ids(i).astype("<u4").tobytes() for i in range(len(counts))[own]]
                    yield pa.record_batch({
                        "doc_id": pa.array(file.index["doc_id"][own], mask=~file.index["has_id"][own]),
                        "start": start[own], "n_tokens": counts[own], "ids": pa.array(ids, pa.binary())})

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
