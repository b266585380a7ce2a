"""Byte-pair encoding of whole texts by walking a trie of their distinct words.

For any prefix of a word, the encoding of that prefix ends in exactly one token.  If token
t ends the prefix and u ends what stands before t, then t is that last token just when
encoding u and t together gives the pair (u, t).  So one walk through the trie of all new
words finds the last token at each node from those above it, once for all words that share
the prefix, and reading last tokens backwards gives a word's encoding.

The tokenizer is given as the JSON text of a byte-level BPE of the ``tokenizers`` library.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.llm.batches import map_pieces, with_row

#: Encoded text pieces that a Python worker remembers; beyond it, it forgets those not used lately.
REMEMBERED = 400_000

#: Characters with Unicode's White_Space property.
SPACES = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


@functools.cache
def _word_pattern() -> re.Pattern:
    """How byte-level BPE tokenizers of this kind cut texts into words."""
    kinds = {"L": "", "N": ""}
    codes = (c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    for kind, run in itertools.groupby(codes, lambda c: unicodedata.category(chr(c))[0]):
        if kind in kinds:
            run = list(run)
            kinds[kind] += f"\\U{run[0]:08x}-\\U{run[-1]:08x}"
    letters, digits = kinds["L"], kinds["N"]
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{SPACES}{letters}{digits}]+"
                      f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


#: Base of the hash by which the ends of prefixes are looked up among the tokens.
_BASE, _ALL = np.uint64(0x9E3779B97F4A7C15), 2**64 - 1

_SPACE_RUN = re.compile(f" (?=[{SPACES}]|\\Z)(?<=[{SPACES}] )")
_ENDS_IN_SPACE = re.compile(f"[{SPACES}]\\Z")
_STARTS_IN_SPACE = re.compile(f"[{SPACES}]|\\Z")


def bytes_of_characters() -> dict[str, int]:
    """The characters by which vocabulary files write bytes: printable Latin-1 ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes texts; remembers the encodings of the pieces it has seen."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model, split = config["model"], config["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or not split.get("use_regex", True) or config.get("normalizer") or model.get("ignore_merges")
                or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in config["added_tokens"])):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        byte = bytes_of_characters()
        vocabulary = model["vocab"]
        self.ids = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.bytes = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, i in [*self.ids.items(), *((c.encode(), i) for c, i in self.added.items())]:
            self.bytes[i] = token
        self.merged = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merged[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
        self.longest = max(map(len, self.ids))
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.full(self.longest + 1, _BASE)) * pow(int(_BASE), -1, 1 << 64)
            hashes = np.zeros(len(self.ids), np.uint64)
            for i, token in enumerate(self.ids):
                hashes[i] = functools.reduce(lambda h, b: (h * int(_BASE) + b + 1) & _ALL, token, 0)
        order = np.argsort(hashes)
        self.hashes, self.by_hash = hashes[order], np.fromiter(self.ids.values(), np.int64)[order]
        self.by_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.pairs = np.array([-1]), np.array([False])  # sorted keys of pairs tried, and whether they stay
        self.spaced: dict[str, bytes] = {}  # pieces that a space comes before
        self.whole: dict[str, bytes] = {}  # pieces as they are
        self.earlier: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}  # both, until half of what is remembered was new or used again

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply merges, those learned first before others, until none applies."""
        while len(tokens) > 1:
            rank, new, at = min((*self.merged.get(p, (1 << 60, 0)), i) for i, p in enumerate(itertools.pairwise(tokens)))
            if rank == 1 << 60:
                break
            tokens[at:at + 2] = [new]
        return tokens

    def _stays(self, before: int, token: int) -> bool:
        """Whether the bytes of both tokens are encoded as just these two (or one, if ``before`` is -1)."""
        data = (self.bytes[before] if before >= 0 else b"") + self.bytes[token]
        return self._merge([self.ids[data[i:i + 1]] for i in range(len(data))]) == [before, token][before < 0:]

    def _pairs_stay(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """``_stays`` for many pairs; each distinct pair is worked out once."""
        key = before + 1 << 32 | token
        keys, stay = self.pairs
        new = np.unique(key[keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] != key])
        if len(new):
            found = [self._stays((k >> 32) - 1, k & 0xFFFFFFFF) for k in new.tolist()]
            at = np.searchsorted(keys, new)
            self.pairs = keys, stay = np.insert(keys, at, new), np.insert(stay, at, found)
        return stay[np.searchsorted(keys, key)]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids, as packed 32-bit integers, of distinct words that are not empty."""
        out: dict[bytes, bytes] = {}
        by_size: dict[int, list[bytes]] = {}
        for word in words:
            by_size.setdefault(max(5, len(word).bit_length()), []).append(word)
        for own in by_size.values():
            most = max(1, (16 << 20) // max(map(len, own)))
            for part in range(0, len(own), most):
                self._walk(sorted(own[part:part + most]), out)
        return out

    def _walk(self, words: list[bytes], out: dict[bytes, bytes]) -> None:
        """Put the words into a trie and find each node's last token from the nodes above it.

        In sorted order, a word makes new nodes from where it leaves the word before it.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        deep, every = int(sizes.max()), np.arange(len(words))
        letters = np.frombuffer(b"".join(w.ljust(deep, b"\0") for w in words), np.uint8).reshape(len(words), deep)
        differs = np.ones((len(words), deep), bool)
        differs[1:] = letters[1:] != letters[:-1]
        leaves = np.where(differs.any(1), differs.argmax(1), deep)
        leaves[1:] = np.minimum(leaves[1:], sizes[:-1])
        node = np.zeros((deep + 1, len(words)), np.int32)  # of each word's prefix, by length
        hashes, last = [np.zeros(1, np.uint64)], [np.full(1, -1)]
        for depth in range(1, deep + 1):
            new = (sizes >= depth) & (leaves < depth)
            node[depth] = np.cumsum(new) - 1
            word = every[new]
            own = hashes[-1][node[depth - 1][word]] * _BASE + (letters[word, depth - 1] + np.uint64(1))
            token_at = np.zeros(len(word), np.int64)
            left = np.arange(len(word))
            for size in range(1, min(depth, self.longest) + 1):
                above = node[depth - size][word[left]]
                tail = own[left] - hashes[depth - size][above] * self.powers[size]
                at = np.minimum(np.searchsorted(self.hashes, tail), len(self.hashes) - 1)
                hit = np.flatnonzero(self.hashes[at] == tail)
                if len(hit):
                    token = self.by_hash[at[hit]]
                    stay = self._pairs_stay(last[depth - size][above[hit]], token)
                    token_at[left[hit[stay]]] = token[stay]
                    left = np.delete(left, hit[stay])
                    if not len(left):
                        break
            hashes.append(own)
            last.append(token_at)
        begin = np.append(0, np.cumsum([len(x) for x in last]))
        last_token = np.concatenate(last)
        lengths = np.array([len(b) for b in self.bytes])
        steps, end, live = [], sizes.copy(), every
        count = np.zeros(len(words), np.int64)
        while len(live):
            token = last_token[begin[end[live]] + node[end[live], live]]
            steps.append((live, token))
            count[live] += 1
            end[live] -= lengths[token]
            live = live[end[live] > 0]
        ends = np.cumsum(count)
        ids = np.empty(ends[-1], "<u4")
        for back, (which, token) in enumerate(steps, 1):
            ids[ends[which] - back] = token
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        out.update(zip(words, map(packed.__getitem__, map(slice, [0, *ends], ends))))

    def _learn(self, pieces: dict[str, dict[str, bytes]]) -> None:
        """Encode new pieces; ``pieces`` gives for each the table that it goes to and its key there."""
        find = _word_pattern().findall
        # A piece of letters after its space, if any, is one word.
        words = {p: [p] if key.isalpha() else find(p) for p, (_, key) in pieces.items()}
        encoded = self.encode_words([w.encode() for w in set().union(*words.values())])
        for piece, (table, key) in pieces.items():
            own = words[piece]
            table[key] = encoded[own[0].encode()] if len(own) == 1 else b"".join([encoded[w.encode()] for w in own])

    @staticmethod
    def _forgotten(pieces: set[str], table: dict[str, bytes], earlier: dict[str, bytes]) -> set[str]:
        """The pieces found in neither table; those of the earlier one move on to ``table``."""
        missing = pieces.difference(table)
        new = missing.difference(earlier)
        for piece in missing - new:
            table[piece] = earlier.pop(piece)
        return new

    @staticmethod
    def _whole_pieces(text: str) -> list[str]:
        """Cut at spaces, but not inside runs of white space."""
        head, *rest = text.split(" ")
        out = [head]
        for part in rest:
            if out[-1] and _ENDS_IN_SPACE.search(out[-1]) and _STARTS_IN_SPACE.match(part):
                out[-1] += " " + part
            else:
                out.append(" " + part)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        if len(self.spaced) + len(self.whole) > REMEMBERED // 2:
            self.earlier = self.spaced, self.whole
            self.spaced, self.whole = {}, {}
        if len(self.pairs[0]) > REMEMBERED:
            self.pairs = self.pairs[0][:1], self.pairs[1][:1]
        cut, spaced, whole = [], set(), set()
        for text in texts:
            parts = self.by_added.split(text) if self.by_added and any(c in text for c in self.added) else [text]
            for i, part in enumerate(parts):
                if i % 2:
                    cut[-1].append((self.added[part], None))
                    continue
                if _SPACE_RUN.search(part):
                    pieces = self._whole_pieces(part)
                    head, rest = pieces, []
                else:
                    rest = part.split(" ")
                    head = [rest.pop(0)]
                whole.update(head)
                spaced.update(rest)
                if i:
                    cut[-1].append((head, rest))
                else:
                    cut.append([(head, rest)])
        self._learn({p: (self.whole, p) for p in self._forgotten(whole, self.whole, self.earlier[1])})
        self._learn({" " + p: (self.spaced, p) for p in self._forgotten(spaced, self.spaced, self.earlier[0])})
        out = []
        for parts in cut:
            ids = []
            for head, rest in parts:
                if rest is None:
                    ids.append(np.uint32(head).tobytes())
                else:
                    ids += map(self.whole.__getitem__, head)
                    ids += map(self.spaced.__getitem__, rest)
            out.append(b"".join(ids))
        return out

    def decode(self, ids: bytes) -> str:
        """Text of little-endian 32-bit ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """This Python worker's encoder."""
    return Encoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read where the job is started and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, number of tokens, SHA-256 of the ids and of the text decoded from them.

    A null text counts as empty and has no tokens.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        own = encoder(tokenizer.value)
        encoded = own.encode([t or "" for t in piece.column(1).to_pylist()])
        sha256 = hashlib.sha256
        return pa.record_batch({
            id_col: piece.column(0), "n_tokens": pa.array([len(e) // 4 for e in encoded], pa.int64()),
            "ids_sha256": pa.array([sha256(e).hexdigest() for e in encoded], pa.string()),
            "decoded_sha256": pa.array([sha256(own.decode(e).encode()).hexdigest() for e in encoded], pa.string())})

    return map_pieces(docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")), "text", run,
                      f"`{id_col}` long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """All rows and columns of ``docs`` with the ids of the text in ``ids_col`` (array<int>).

    A null text gives an empty list.  ``ids_col`` must be a new name.
    """
    if ids_col in docs.columns:
        raise ValueError(f"docs already have a column {ids_col}")
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        encoded = encoder(tokenizer.value).encode([t or "" for t in piece.column("text").to_pylist()])
        ends = np.cumsum([0] + [len(e) // 4 for e in encoded]).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join(encoded), "<u4").astype(np.int32))
        return pa.record_batch([piece.column("row"), pa.ListArray.from_arrays(pa.array(ends), ids)], ["row", "ids"])

    out = map_pieces(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), "text", run,
                     with_row(docs, "ids array<int>"))
    return out.select("row.*", F.col("ids").alias(ids_col))
