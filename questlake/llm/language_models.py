"""Language identification with character models, one per language.

Each model is an interpolated Kneser-Ney model of the characters of single words, learned
from all labelled documents.  Spark counts character groups; their hashes, cut to
``HASH_BITS`` bits so that a model's size is bounded, are kept in sorted arrays.  A text
belongs to the language whose model needs the fewest bits per character.  How far the
runner-up lies behind is turned into a probability by documents that the models have not seen.
"""

from __future__ import annotations

import itertools
import re
import sys
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questlake.llm.batches import Words, map_pieces, mix
from questlake.llm.span_memory import SpanMemory

#: Characters in the longest groups; more do not fit a 64-bit key of 16 bits each.
ORDER = 4
HASH_BITS = 24
DISCOUNT = 0.75
BEGIN, END = "\x02" * (ORDER - 1), "\x03"

#: Words whose costs a Python worker remembers; beyond it, it starts afresh.
REMEMBERED = 400_000

#: What is not learned: such a text, or any text if no language was learned.
UNKNOWN = "und"

#: Numerals that are neither letters nor decimal digits, such as fractions and superscripts.
_NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_LETTERS = re.compile(rf"[^\W\d_{_NUMERALS}]+")
_IN_WORD = np.array([c > 127 or chr(c).isalpha() for c in range(256)])
#: Calibration classes by the lead over the runner-up, in bits for the whole text, on a log scale.
_CLASSES = 40


def _slots(keys: np.ndarray) -> np.ndarray:
    return mix(keys) >> np.uint64(64 - HASH_BITS)


def _words(texts: list[str]) -> Words:
    """Runs of ASCII letters and of bytes of other characters in the texts in lower case; no run of letters goes beyond one."""
    return Words([t.lower().encode() for t in texts], _IN_WORD)


def _letter_runs(words: Words, which: np.ndarray) -> list[list[str]]:
    """The runs of letters in some of the words."""
    data, start = words.data.tobytes(), words.start[which]
    found = [data[a:b].decode() for a, b in zip(start.tolist(), (start + words.length[which]).tolist())]
    return [[w] if w.isalpha() else _LETTERS.findall(w) for w in found]


def _groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The key of the group that ends in each character of each word, and characters per word."""
    padded = "".join([BEGIN + w + END for w in words])
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    keys = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        keys = keys << np.uint64(16) | codes[i:i + len(keys)]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes + ORDER - 1)
    first = ends - sizes - (ORDER - 1)
    keep = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    return keys[keep], sizes


@dataclass
class LanguageModels:
    """``levels[m - 1]``: sorted slots of m characters and of their contexts, with a column per language."""

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    right: np.ndarray = field(default_factory=lambda: np.full(_CLASSES, 0.5))  # by class of lead
    groups: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.float32))  # sorted keys and their bits

    @classmethod
    def from_counts(cls, counts: pa.Table) -> LanguageModels:
        """From rows (size, lang, slot, context, n)."""
        languages = sorted(set(counts.column("lang").to_pylist()))
        lang = np.searchsorted(languages, counts.column("lang").to_numpy()) if languages else np.zeros(0, int)
        size, slot, context, n = (counts.column(c).to_numpy() for c in ("size", "slot", "context", "n"))
        levels = []
        for m in range(1, ORDER + 1):
            own = size == m
            slots, at = np.unique(slot[own], return_inverse=True)
            contexts, above = np.unique(context[own], return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, (above, lang[own]), n[own])
            np.add.at(kinds, (above, lang[own]), 1)
            part = np.zeros((len(slots), len(languages)))
            part[at, lang[own]] = (n[own] - DISCOUNT) / total[above, lang[own]]
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            levels.append((slots.astype(np.uint64), part.astype(np.float32), contexts.astype(np.uint64), rest.astype(np.float32)))
        return cls(languages, levels)

    def group_bits(self, keys: np.ndarray) -> np.ndarray:
        """Bits that each model needs for the last character of each group."""
        chance = np.full((len(keys), len(self.languages)), 1 / 65536, np.float32)
        for m, (slots, part, contexts, rest) in enumerate(self.levels, 1):
            group = keys & np.uint64(2**(16 * m) - 1)
            for table, values, own, add in ((contexts, rest, group >> np.uint64(16), False), (slots, part, group, True)):
                if not len(table):
                    continue
                wanted = _slots(own)
                at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
                known = (table[at] == wanted)[:, None]
                chance = chance + np.where(known, values[at], 0) if add else chance * np.where(known, values[at], 1)
        return -np.log2(chance)

    def bits(self, words: list[str]) -> np.ndarray:
        """Bits that each model needs for each word, and in the last column its characters.

        The bits of groups met before are remembered, as words share most of their groups.
        """
        keys, sizes = _groups(words)
        if len(self.groups[0]) > REMEMBERED:
            self.groups = self.groups[0][:1], self.groups[1][:1]
        known, bits = self.groups
        at = np.searchsorted(known, keys)
        new = np.unique(keys[np.append(known, np.uint64(0))[at] != keys] if len(known) else keys)
        if len(new):
            where = np.searchsorted(known, new)
            own = self.group_bits(new)
            known, bits = self.groups = np.insert(known, where, new), np.insert(bits, where, own, 0) if len(known) else own
            at = np.searchsorted(known, keys)
        return np.column_stack([np.add.reduceat(bits[at], np.cumsum(sizes) - sizes), sizes])


class Scorer:
    """Adds up the costs of texts; remembers those of the words it has seen."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.memory = SpanMemory()
        self.cost = np.zeros((0, len(models.languages) + 1))

    def totals(self, texts: list[str]) -> np.ndarray:
        """Per text: bits by language, then characters."""
        if len(self.memory) > REMEMBERED:
            self.cost = self.cost[self.memory.forget()]
        words = _words(texts)
        rows, new = self.memory.find(words.data, words.start, words.length)
        parts = _letter_runs(words, new)
        own = np.zeros((len(new), self.cost.shape[1]))
        flat = list(itertools.chain.from_iterable(parts))
        if flat:
            np.add.at(own, np.repeat(np.arange(len(new)), [len(p) for p in parts]), self.models.bits(flat))
        self.cost = np.concatenate([self.cost, own])
        out, some = np.zeros((len(texts), self.cost.shape[1])), words.count > 0
        if len(rows):
            out[some] = np.add.reduceat(self.cost[rows], words.first[:-1][some])
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its class of lead, -1 where none was found."""
        if not self.models.languages:
            return [UNKNOWN] * len(texts), np.full(len(texts), -1)
        totals = self.totals(texts)
        bits, size = totals[:, :-1], totals[:, -1]
        found = size > 0
        best = bits.argmin(1)
        ordered = np.sort(bits, 1)
        lead = ordered[:, 1] - ordered[:, 0] if bits.shape[1] > 1 else size
        classes = np.clip(4 * np.log2(1 + lead), 0, _CLASSES - 1).astype(int)
        return [self.models.languages[b] if f else UNKNOWN for b, f in zip(best.tolist(), found.tolist())], np.where(found, classes, -1)


_scorers: dict[str, Scorer] = {}


def _scorer(key: str, models) -> Scorer:
    """This Python worker's scorer for one broadcast."""
    if key not in _scorers:
        _scorers.clear()
        _scorers[key] = Scorer(models.value)
    return _scorers[key]


def count_groups(docs: DataFrame, text_col: str, lang_col: str) -> pa.Table:
    """Kneser-Ney counts of all texts with a language, by hash slot.

    The longest groups count how often they occur; a shorter one counts the different
    characters that come before it.
    """

    def count(piece: pa.RecordBatch) -> pa.RecordBatch:
        out = {"lang": [], "gram": [], "n": []}
        words, langs = _words(piece.column("text").to_pylist()), piece.column("lang").to_pylist()
        rows, one = SpanMemory().find(words.data, words.start, words.length)
        runs = _letter_runs(words, one)
        place = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        of_word = np.repeat([place[lang] for lang in langs], words.count)
        for lang, i in place.items():
            times = np.bincount(rows[of_word == i], minlength=len(runs))
            pairs = [(w, n) for own, n in zip(runs, times.tolist()) if n for w in own]
            if pairs:
                keys, sizes = _groups([w for w, _ in pairs])
                grams, at = np.unique(keys, return_inverse=True)
                out["lang"] += [lang] * len(grams)
                out["gram"].append(grams)
                out["n"].append(np.bincount(at, np.repeat([n for _, n in pairs], sizes)).astype(np.int64))
        join = lambda x, kind: np.concatenate(x).astype(kind) if x else np.zeros(0, kind)
        return pa.record_batch({"lang": pa.array(out["lang"], pa.string()), "gram": join(out["gram"], np.uint64).view(np.int64),
                                "n": join(out["n"], np.int64)})

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    level = map_pieces(rows, "text", count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    every = level.withColumn("size", F.lit(ORDER))
    for size in range(ORDER - 1, 0, -1):
        level = level.groupBy("lang", F.col("gram").bitwiseAND(F.lit(2**(16 * size) - 1)).alias("gram")).agg(F.count("*").alias("n"))
        every = every.union(level.select("lang", "gram", "n", F.lit(size)))

    def hashed(batches):
        for batch in batches:
            gram = batch.column("gram").to_numpy().view(np.uint64)
            yield pa.record_batch({"size": batch.column("size"), "lang": batch.column("lang"), "slot": _slots(gram).view(np.int64),
                                   "context": _slots(gram >> np.uint64(16)).view(np.int64), "n": batch.column("n")})

    return (every.mapInArrow(hashed, "size int, lang string, slot long, context long, n long")
            .groupBy("size", "lang", "slot").agg(F.min("context").alias("context"), F.sum("n").alias("n")).toArrow())


def learn(docs: DataFrame, calibration: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Models of every language in ``docs``, calibrated on other labelled documents."""
    models = LanguageModels.from_counts(count_groups(docs, text_col, lang_col))
    known = calibration.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    seen = (_scored(known.select(F.col(lang_col).alias("row"), F.col(text_col).alias("text")), models)
            .where("lead >= 0").groupBy("lead").agg(F.count("*").alias("n"), F.sum((F.col("row") == F.col("lang")).cast("int")).alias("right")))
    total, right = np.full((2, _CLASSES), [[2.0], [1.0]])
    for lead, n, own in seen.collect():
        total[lead] += n
        right[lead] += own
    # A larger lead is never less certain: pool neighbours that are out of order.
    pools: list[list[float]] = []
    for n, own in zip(total, right):
        pools.append([n, own, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][0] > pools[-1][1] / pools[-1][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    models.right = np.concatenate([np.full(int(size), own / n) for n, own, size in pools])
    return models


def _scored(rows: DataFrame, models: LanguageModels) -> DataFrame:
    """(row, lang, lead) for rows (row, text)."""
    shared = rows.sparkSession.sparkContext.broadcast(models)
    key = uuid.uuid4().hex

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        langs, leads = _scorer(key, shared).predict([t or "" for t in piece.column("text").to_pylist()])
        return pa.record_batch([piece.column("row"), pa.array(langs, pa.string()), pa.array(leads, pa.int32())], ["row", "lang", "lead"])

    return map_pieces(rows, "text", run, StructType([rows.schema["row"], *StructType.fromDDL("lang string, lead int").fields]))


def identify(docs: DataFrame, models: LanguageModels, least_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """(row, lang_pred, score, accepted): ``row`` holds the input columns.

    ``score`` is the chance that the prediction is right; below ``least_score`` it is not
    accepted.  A text that is null or has no letter is ``und`` with score 0.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    chances = F.array(*[F.lit(float(x)) for x in models.right])
    score = F.when(F.col("lead") < 0, 0.0).otherwise(F.get(chances, F.col("lead")))
    return (_scored(rows, models)
            .select("row", F.col("lang").alias("lang_pred"), score.alias("score"))
            .withColumn("accepted", (F.col("score") >= least_score) & (F.col("lang_pred") != UNKNOWN)))


def fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """A row's fold by its id; a null id counts as empty text."""
    return (F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


def held_out_predictions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict every row with models of folds 2 to 4, calibrated on fold 1; fold 0 is held out."""
    own = fold(id_col)
    models = learn(docs.where(own > 1), docs.where(own == 1), text_col, lang_col)
    return (identify(docs.select(id_col, text_col), models, text_col=text_col)
            .select(F.col(f"row.`{id_col}`").alias(id_col), (fold(f"row.`{id_col}`") == 0).alias("held_out"), "lang_pred", "score", "accepted"))
