"""Exact search for the vectors with the highest inner products, by three-phase thresholds.

The components of all vectors are divided among a few lists.  A list can score a pair of
vectors only in part; a pair's score is the sum over lists.

1. Each list names its best pairs for every query.  Their full scores give each query a
   cutoff: the k-th best score will not be lower.
2. The cutoffs go back to the lists.  A pair that reaches a query's cutoff must reach an
   equal part of it in at least one list, so each list hands in all pairs that do.
3. The scores of these pairs are completed and the k best are kept.

Queries and vectors meet in blocks of bounded size, each pair of blocks once per phase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlake.session import shared_dir

QUERY_BLOCK, VECTOR_BLOCK = 512, 2048

#: Inner products below this are exact in floating point.
EXACT = 2.0**53

_LONG = np.iinfo(np.int64)


def _blocks(vectors: DataFrame, most: int, scale: float) -> DataFrame:
    """(width, block, ids, parts): up to about ``most`` vectors of one width each, as packed numbers."""

    def pack(batches):
        for batch in batches:
            lists = batch.column("vector").combine_chunks() if isinstance(batch.column("vector"), pa.ChunkedArray) else batch.column("vector")
            widths = np.diff(lists.offsets.to_numpy())
            ids = batch.column("id").to_numpy()
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                for part in range(0, len(rows), most):
                    own = rows[part:part + most]
                    values = lists.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).astype(float)
                    packed, data = ids[own].tobytes(), np.floor(scale * values).tobytes()
                    yield pa.record_batch({"width": pa.array([width], pa.int32()), "block": [xxhash.xxh64_intdigest(packed + data[:4096]) >> 1],
                                           "ids": [packed], "data": [data]})

    parts = max(1, -(-vectors.count() // most))
    return vectors.repartition(parts).mapInArrow(pack, "width int, block long, ids binary, data binary").checkpoint()


def _matrix(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row[f"{side}_ids"], np.int64), np.frombuffer(row[f"{side}_data"]).reshape(-1, row["width"])


def _large(a: np.ndarray, b: np.ndarray) -> bool:
    return a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= EXACT


def _best(query: np.ndarray, score: np.ndarray, vector_id: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best entries, ties to smaller ids."""
    order = np.lexsort((vector_id, -score, query))
    own = query[order]
    first = np.searchsorted(own, own)
    return order[np.arange(len(own)) - first < k]


def search(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: float = 256.0, lists: int = 2) -> DataFrame:
    """(query_id, rank, id_col, score): the ``k`` vectors with the highest scores for every query.

    A component x counts as floor(scale * x); the score is the exact inner product, held
    within the range of a long.  Ties go to the smaller id.  A query is not compared with
    vectors of its own id, nor with vectors of another length.  Rows with a null id, a null
    vector or a null or non-finite component take no part; repeated rows count once.
    """
    shared_dir(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)).where(~bad).distinct())

    asked = _blocks(usable(queries), QUERY_BLOCK, scale).select(
        "width", F.col("block").alias("q"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    stored = _blocks(usable(vectors), VECTOR_BLOCK, scale).select(
        "width", F.col("block").alias("v"), F.col("ids").alias("v_ids"), F.col("data").alias("v_data"))
    lanes = max(1, stored.count())
    lane = F.row_number().over(Window.orderBy("v")) - 1
    stored = stored.join(stored.select("v").distinct().withColumn("lane", lane), "v").checkpoint()

    def met(asked: DataFrame) -> DataFrame:
        """Every block of queries beside every block of vectors of the same width."""
        spread = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
        return spread.join(stored, ["width", "lane"])

    def partial_scores(row: dict):
        (q_ids, q), (v_ids, v) = _matrix(row, "q"), _matrix(row, "v")
        for part in range(lists):
            scores = q[:, part::lists] @ v[:, part::lists].T
            scores[q_ids[:, None] == v_ids] = -np.inf
            yield scores

    def name_best(row: dict):
        (_, q), (_, v) = _matrix(row, "q"), _matrix(row, "v")
        if _large(q, v):
            return
        for scores in partial_scores(row):
            most = min(k, scores.shape[1])
            yield np.repeat(np.arange(len(scores)), most), np.argpartition(-scores, most - 1, axis=1)[:, :most].ravel()

    def hand_in(row: dict):
        (_, q), (_, v) = _matrix(row, "q"), _matrix(row, "v")
        if _large(q, v):  # sums may be rounded, so every pair is completed
            yield tuple(x.ravel() for x in np.indices((len(q), len(v))))
            return
        cutoff = np.frombuffer(row["cutoffs"]) / lists
        for scores in partial_scores(row):
            yield np.nonzero(scores >= cutoff[:, None])

    def complete(row: dict, pairs: np.ndarray) -> pa.RecordBatch:
        """Full scores of the pairs; per query, the best ``k`` in this block."""
        (q_ids, q), (v_ids, v) = _matrix(row, "q"), _matrix(row, "v")
        pairs = np.unique(pairs)
        a, b = pairs // len(v_ids), pairs % len(v_ids)
        keep = q_ids[a] != v_ids[b]
        a, b = a[keep], b[keep]
        if _large(q, v):
            exact = lambda x, y: min(_LONG.max, max(_LONG.min, sum(int(i) * int(j) for i, j in zip(x, y))))
            score = np.array([exact(q[i], v[j]) for i, j in zip(a, b)], np.int64)
        else:
            score = np.concatenate([np.einsum("ij,ij->i", q[a[i:i + 65536]], v[b[i:i + 65536]])
                                    for i in range(0, len(a), 65536)] or [np.empty(0)]).astype(np.int64)
        best = _best(a, score, v_ids[b], k)
        return pa.record_batch({"q": np.full(len(best), row["q"]), "at": a[best].astype(np.int32), "query_id": q_ids[a[best]],
                                "id": v_ids[b[best]], "score": score[best]})

    def scored(asked: DataFrame, choose) -> DataFrame:
        """Let each list choose pairs, then complete them where both blocks are at hand."""

        def run(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    width = len(row["v_ids"]) // 8
                    chosen = [a * width + b for a, b in choose(row)]
                    if chosen:
                        yield complete(row, np.concatenate(chosen))

        found = met(asked).mapInArrow(run, "q long, at int, query_id long, id long, score long")
        order = Window.partitionBy("q", "at").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    cutoff = (scored(asked, name_best).groupBy("q", "at").agg(
                  F.when(F.count("*") == k, F.min("score")).cast("double").alias("cutoff"))
              .groupBy("q").agg(F.collect_list(F.struct("at", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff"))).alias("known")))

    def pack_cutoffs(batches):
        for batch in batches:
            packed = []
            for ids, known in zip(batch.column("q_ids").to_pylist(), batch.column("known").to_pylist()):
                own = np.full(len(ids) // 8, -np.inf)
                for x in known or ():
                    own[x["at"]] = x["cutoff"]
                packed.append(own.tobytes())
            yield pa.record_batch([*(batch.column(c) for c in ("width", "q", "q_ids", "q_data")), pa.array(packed, pa.binary())],
                                  ["width", "q", "q_ids", "q_data", "cutoffs"])

    ready = asked.join(cutoff, "q", "left").mapInArrow(
        pack_cutoffs, "width int, q long, q_ids binary, q_data binary, cutoffs binary").checkpoint()
    return scored(ready, hand_in).select("query_id", "rank", F.col("id").alias(id_col), "score")
