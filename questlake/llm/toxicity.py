"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another.  Each category's model sees the words of a
text and the probabilities of the categories before it.  In training, these probabilities
come from models that have not seen the row (out-of-fold predictions), as they will not have
seen the documents scored later.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.llm.batches import map_pieces, with_row

#: The models are fitted on at most this many labelled texts, chosen by hash.
TRAINING_ROWS = 8000
FOLDS = 3

#: A word counts by its beginnings of these lengths, so that inflected forms are learned together.
BEGINNINGS = (4, 5, 6)

#: Besides, all groups of neighbouring characters count, so that every part of a long run is read:
#: groups as long as the longest beginning or, in scripts without spaces between words, pairs.
PAIR = 2

#: Stems in fewer training texts than this are not learned; of the others, those tell most
#: whose texts differ most in their labels from what the average text would make expect.
LEAST_TEXTS = 5
STEMS = 1024

_WORD = re.compile(r"[^\W_]+")
#: Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _stems(text: str) -> Iterator[str]:
    """Beginnings and character groups of the words; some come several times."""
    for word in set(_WORD.findall(text.lower())):
        for n in BEGINNINGS:
            yield word[:n]
        size = BEGINNINGS[-1] if word.isascii() or not _UNSPACED.search(word) else PAIR
        for i in range(len(word) - size + 1):
            yield word[i:i + size]


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_logistic(words: np.ndarray, known: np.ndarray, label: np.ndarray, penalty: float = 0.1, steps: int = 200) -> np.ndarray:
    """Weights of the columns of ``words`` and ``known``, by accelerated gradient steps.

    ``known`` starts with the constant column; its weights have next to no penalty.
    """
    both = np.hstack([words, known.astype(np.float32)])
    penalties = np.repeat([penalty, 1e-3], [words.shape[1], known.shape[1]])
    # A column's curvature is at most a quarter of its entries' sum, each times its row's sum.
    pace = 1 / (penalties + both.T @ both.sum(1) / 4)
    weight = ahead = np.zeros(both.shape[1])
    t = 1.0
    for _ in range(steps):
        error = _chance(both @ ahead.astype(np.float32)) - label
        new = ahead - pace * (both.T @ error.astype(np.float32) + penalties * ahead)
        next_t = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = new + (t - 1) / next_t * (new - weight)
        weight, t = new, next_t
    return weight


class ToxicityChain:
    """``categories`` in the order of the chain, and each one's weights."""

    def __init__(self, categories: list[str], vocabulary: dict[str, int], weights: np.ndarray, extra: list[np.ndarray]):
        self.categories, self.vocabulary, self.weights, self.extra = categories, vocabulary, weights, extra

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, categories: list[str]) -> ToxicityChain:
        """``labels`` has a column of 0 and 1 per category.  Without texts, all probabilities are next to 0."""
        if not texts:
            return cls(categories, {}, np.zeros((0, len(categories))), [np.array([-np.inf] + [0.0] * k) for k in range(len(categories))])
        place: dict[str, int] = {}
        found = [np.array([place.setdefault(w, len(place)) for w in set(_stems(t))], np.int32) for t in texts]
        row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(own) for own in found])
        column = np.concatenate([np.empty(0, np.int32), *found])
        total = np.bincount(column, minlength=len(place))
        tells = np.zeros(len(place))
        for label in labels.T:
            expected = total * label.mean()
            tells = np.maximum(tells, (np.bincount(column, label[row], len(place)) - expected) ** 2 / (expected + 1))
        tells[total < LEAST_TEXTS] = -1
        new = np.full(len(place), -1)
        chosen = np.lexsort((np.array(list(place)), -tells))[:STEMS]
        chosen = chosen[tells[chosen] >= 0]
        new[chosen] = np.arange(len(chosen))
        words = np.zeros((len(texts), len(chosen)), np.float32)
        keep = new[column] >= 0
        words[row[keep], new[column[keep]]] = 1

        fold = np.arange(len(texts)) % FOLDS
        known = np.ones((len(texts), 1))  # the constant, then the probabilities of earlier categories
        fitted = []
        for label in labels.T:
            fitted.append(fit_logistic(words, known, label))
            unseen = np.zeros(len(texts))
            for k in range(FOLDS):
                rest, own = fold != k, fold == k
                weight = fit_logistic(words[rest], known[rest], label[rest])
                unseen[own] = _chance(np.hstack([words[own], known[own]]) @ weight)
            known = np.column_stack([known, unseen])
        return cls(categories, {w: int(new[i]) for w, i in place.items() if new[i] >= 0},
                   np.array([w[:len(chosen)] for w in fitted]).reshape(len(categories), -1).T, [w[len(chosen):] for w in fitted])

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of every category for each text."""
        place = self.vocabulary.get
        sums = np.zeros((len(texts), len(self.categories)))
        for i, text in enumerate(texts):
            own = {*map(place, _stems(text))} - {None}
            if own:
                sums[i] = self.weights[list(own)].sum(0)
        known = np.ones((len(texts), 1))
        for k, extra in enumerate(self.extra):
            known = np.column_stack([known, _chance(sums[:, k] + known @ extra)])
        return known[:, 1:]


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> ToxicityChain:
    """Fit the chain on labelled documents; ``labels`` has ``id_col`` and a 0/1 column per category.

    Rows with a null among text and labels are left out, and each text is used once.  A category
    applies to a document if any of its label rows says so.  If no document is labelled, nothing
    is learned, and the chain finds every text next to impossible in all categories.
    """
    marks = [F.max(F.col(c).cast("double")).alias(f"label{i}") for i, c in enumerate(categories)]
    known = labels.dropna(subset=[id_col, *categories]).groupBy(F.col(id_col).alias("id")).agg(*marks)
    # Only ids and hashes are sorted; the texts of the chosen rows follow.
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    chosen = texts.select("id", "key").join(known, "id").dropDuplicates(["key"]).orderBy("key").limit(TRAINING_ROWS)
    rows = texts.join(F.broadcast(chosen), ["id", "key"]).dropDuplicates(["key"]).orderBy("key").toArrow()
    marks = np.column_stack([rows.column(f"label{i}").to_numpy() for i in range(len(categories))])
    return ToxicityChain.fit(rows.column("text").to_pylist(), (marks > 0).astype(float), categories)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """(row, scores) for every row: ``row`` holds the input columns, ``scores`` a probability per category.

    A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        scores = shared.value.score([t or "" for t in piece.column("text").to_pylist()])
        return pa.record_batch([piece.column("row"), pa.array(scores.tolist(), pa.list_(pa.float64()))], ["row", "scores"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return map_pieces(rows, "text", run, with_row(docs, "scores array<double>"))
