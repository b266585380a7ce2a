"""Approximate search for the vectors with the largest inner products, by multiprobe p-stable hashing.

A hash projects a vector onto random directions with normally distributed components (the
normal distribution is 2-stable) and cuts each projection into cells of one width; the cells
together name a bucket.  In every table of such hashes, a query visits buckets in the order of
their estimated chance to hold a near vector, until these chances add up to what the wanted
recall needs.  The buckets' vectors are compared with the query exactly, and the tables'
candidates are merged.

Hashes find vectors that are close, so vectors are first scaled to at most length one and get
a further component that completes them to length one; the largest inner products with a
query are then the smallest distances.  If q and x have the inner product c at length one and
q's projection is p, then x's is distributed normally around c * p with variance 1 - c * c.
This gives a cell's chance.  For c, a bounded sample of the queries is compared with all
vectors (``SAMPLE``, ``CAUTION``); everything else covers all rows.

Equal vectors are searched as one, which stands for its smallest ids.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlake.llm.numbering import numbered
from questlake.session import shared_dir
from questlake.sources.parquet import stored

TABLES = 2

#: Width of the cells, in standard deviations of a projection.
WIDTH = 2.0

#: Share of the nearest vectors that a query should find.
RECALL = 0.95

#: So many queries, chosen by hash, tell how near the sought vectors are.  Of their figures, the one that this share stays below counts.
SAMPLE, CAUTION = 256, 0.1

#: Rows of the matrices that are multiplied with each other.
#: There are about as many buckets as a bucket has matrices of vectors, so both the buckets that a
#: query visits and the vectors in a bucket grow slower than the input.
QUERY_ROWS, VECTOR_ROWS = 256, 1024

#: Pairs of a query matrix and a bucket of which a task holds the best candidates before it hands them on.
HELD = 256

_ROUNDING = 1e-12


def _chance_below(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(z / math.sqrt(2)))


class Hashes:
    """``TABLES`` tables of p-stable hashes for vectors of length one."""

    def __init__(self, width: int, vectors: int, nearness: float):
        # A cut projection tells about as much as one of three equal choices.
        count = max(1, round(math.log(max(1, math.sqrt(vectors / VECTOR_ROWS)), 3)))
        rng = np.random.default_rng(7)
        self.directions = rng.standard_normal((TABLES, width, count))
        self.shift = rng.uniform(0, WIDTH, (TABLES, count))
        self.nearness = min(max(nearness, 0.0), 0.999)
        self.enough = 1 - (1 - RECALL) ** (1 / TABLES)

    def buckets(self, unit: np.ndarray, table: int) -> np.ndarray:
        """The cells of each vector, as a matrix."""
        return np.floor((unit @ self.directions[table] + self.shift[table]) / WIDTH).astype(np.int64)

    def visits(self, unit: np.ndarray, table: int) -> Iterator[list[tuple[int, ...]]]:
        """For each query, the buckets to visit, likeliest first."""
        c = self.nearness
        spread = math.sqrt(1 - c * c)
        around = np.arange(-5, 6)
        middle = unit @ self.directions[table] * c + self.shift[table]
        cells = np.floor(middle / WIDTH).astype(np.int64)[..., None] + around
        chances = np.diff(_chance_below((np.concatenate([cells, cells[..., -1:] + 1], -1) * WIDTH - middle[..., None]) / spread), axis=-1)
        order = np.argsort(-chances, axis=-1)
        cells, chances = np.take_along_axis(cells, order, -1).tolist(), np.take_along_axis(chances, order, -1).tolist()
        for cell, chance in zip(cells, chances):
            yield list(self._likeliest(cell, chance))

    def _likeliest(self, cells: list[list[int]], chances: list[list[float]]) -> Iterator[tuple[int, ...]]:
        """Combinations of one cell per direction by falling chance, until enough is covered.

        ``at`` counts how far each direction has moved down its list.  A combination is reached
        only by moving its last moved direction, or one after it, so each comes once.
        """
        first = (0,) * len(cells)
        ahead = [(-math.prod(c[0] for c in chances), first, 0)]
        covered = 0.0
        while ahead and covered < self.enough:
            chance, at, last = heapq.heappop(ahead)
            covered -= chance
            yield tuple(own[i] for own, i in zip(cells, at))
            for d in range(last, len(at)):
                moved = at[:d] + (at[d] + 1,) + at[d + 1:]
                if moved[d] < len(cells[d]) and chances[d][moved[d]] > 0:
                    heapq.heappush(ahead, (-math.prod(c[i] for c, i in zip(chances, moved)), moved, d))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """(bucket, keys, data): the rows (bucket, key, vector) of each bucket as matrices of at most ``most`` rows.

    Rebalancing lets Spark split a large bucket among tasks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, keys, vectors = batch.column(0).to_pylist(), batch.column(1).to_numpy(), _matrix(batch.column(2))
            starts = [i for i in range(len(buckets)) if not i or buckets[i] != buckets[i - 1]]
            for start, stop in zip(starts, [*starts[1:], len(buckets)]):
                for i in range(start, stop, most):
                    own = slice(i, min(i + most, stop))
                    yield pa.record_batch({"bucket": pa.array([buckets[i]], pa.binary()), "keys": [keys[own].tobytes()], "data": [vectors[own].tobytes()]})

    return stored(rows.hint("rebalance", "bucket").sortWithinPartitions("bucket").mapInArrow(pack, "bucket binary, keys binary, data binary"), "buckets")


def _nearest_of(queries: np.ndarray, vectors: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query's row, vector's key, exact score) of each query's ``k`` best vectors and those as good but for rounding."""
    rough = queries @ vectors.T
    most = min(k, len(vectors))
    least = np.partition(rough, len(vectors) - most, axis=1)[:, len(vectors) - most]
    size = np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    row, column = np.nonzero(rough >= (least - _ROUNDING * size)[:, None])
    # Equal vectors get equal scores, as each pair is summed up in the same way.
    return row, keys[column], (queries[row] * vectors[column]).sum(1)


def _best(candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of (query's row, vector's key, score), each query's ``k`` best, ties to smaller keys."""
    row, key, score = map(np.concatenate, zip(*candidates))
    order = np.lexsort((key, -score, row))
    own = row[order]
    order = order[np.arange(len(own)) - np.searchsorted(own, own) < k]
    return row[order], key[order], score[order]


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where("id IS NOT NULL AND vector IS NOT NULL").where(~bad & F.exists("vector", lambda x: x != 0)).distinct())


def _length() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))


def _nearness(queries: DataFrame, vectors: DataFrame, longest: float, k: int) -> float:
    """How near, as an inner product at length one, the ``k`` nearest vectors of a cautious query are."""
    sample = queries.orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
    asked = _matrix(sample.column("vector").combine_chunks())
    asked /= np.linalg.norm(asked, axis=1)[:, None]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((len(asked), k + 1), -1.0)
        for batch in batches:
            for i in range(0, batch.num_rows, VECTOR_ROWS):
                scores = asked @ _matrix(batch.column(0).slice(i, VECTOR_ROWS)).T / longest
                top = -np.partition(-np.hstack([top, scores]), k, axis=1)[:, :k + 1]
        yield pa.record_batch({"query": np.repeat(np.arange(len(asked)), k + 1), "score": top.ravel()})

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    # The best one is the query itself, most often.
    last = (vectors.select("vector").mapInArrow(best, "query long, score double").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") == k + 1).agg(F.percentile("score", F.lit(CAUTION))).first()[0])
    return last if last is not None else 0.0


def search(queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id_col, score): for every query about ``RECALL`` of the ``k`` vectors with the largest inner products.

    ``score`` is the inner product of the original vectors.  Ties go to the smaller id.  A query
    is not compared with vectors of its own id, nor with vectors of another length.  Rows with a
    null id, and vectors that are null, zero or hold a null or non-finite component, take no
    part; repeated rows count once.  Without usable queries or vectors the result is empty.
    """
    shared_dir(vectors.sparkSession)
    by_id = Window.partitionBy("vector").orderBy("id")
    known = stored(_usable(vectors, id_col, vector_col), "vectors")
    # Of equal vectors, k ids and the query's own are the most that can be asked for.
    ids = (known.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
           .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    # Numbered by their smallest ids, so that the number settles ties.
    ids = numbered(ids.withColumn("first_id", F.col("ids")[0]), [], ["first_id", "vector"])
    distinct = stored(ids.select("vector", "ids", F.col("nth").alias("key"), F.size("vector").alias("width")), "distinct-vectors")
    asked = stored(_usable(queries, id_col, vector_col), "queries")
    distinct_asked = stored(asked.select("vector").distinct().withColumn("key", F.monotonically_increasing_id())
                            .withColumn("width", F.size("vector")), "distinct-queries")
    kinds = distinct.groupBy("width").agg(F.count("*").alias("vectors"), F.max(_length()).alias("longest")).join(
        distinct_asked.select("width").distinct(), "width").collect()
    found = [_search_width(distinct_asked.where(F.col("width") == kind.width), distinct.where(F.col("width") == kind.width), kind, k) for kind in kinds]
    empty = vectors.sparkSession.createDataFrame([], "query long, key long, score double")
    found = functools.reduce(DataFrame.union, found, empty)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    # Tables may find the same vector.
    best = (found.groupBy("query", "key").agg(F.max("score").alias("score"))
            .withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= k + 1).join(distinct.select("key", "ids"), "key"))
    of_query = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = stored(best.select("query", "score", F.explode("ids").alias("id")).withColumn("nth", F.row_number().over(of_query))
                  .where(F.col("nth") <= k + 1).select("query", "score", "id", "nth"), "nearest")
    # Each query leaves out its own id, if it is there, and moves up what follows.
    wanted = asked.join(distinct_asked.select("vector", F.col("key").alias("query")), "vector").select("query", F.col("id").alias("query_id"))
    own = best.select("query", F.col("id").alias("query_id"), F.col("nth").alias("own"))
    ranked = (wanted.join(own, ["query", "query_id"], "left").join(best, "query").where("own IS NULL OR nth != own")
              .withColumn("rank", (F.col("nth") - F.coalesce((F.col("own") < F.col("nth")).cast("int"), F.lit(0))).cast("int")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _search_width(queries: DataFrame, vectors: DataFrame, kind, k: int) -> DataFrame:
    """(query, key, score): candidates for the nearest vectors, all vectors being of one width."""
    longest = kind.longest
    hashes = vectors.sparkSession.sparkContext.broadcast(
        Hashes(kind.width + 1, kind.vectors, _nearness(queries, vectors, longest, k)))

    def named(table: int, cells) -> bytes:
        return np.array([table, *cells], np.int64).tobytes()

    def list_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _matrix(batch.column("vector")) / longest
            unit = np.column_stack([unit, np.sqrt(np.maximum(0, 1 - (unit * unit).sum(1)))])
            for table in range(TABLES):
                buckets = [named(table, c) for c in hashes.value.buckets(unit, table)]
                yield pa.record_batch([pa.array(buckets, pa.binary()), batch.column("key"), batch.column("vector")], ["bucket", "key", "vector"])

    def list_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                unit = _matrix(part.column("vector"))
                unit = np.column_stack([unit / np.linalg.norm(unit, axis=1)[:, None], np.zeros(len(unit))])
                for table in range(TABLES):
                    visits = list(hashes.value.visits(unit, table))
                    row = pa.array(np.repeat(np.arange(len(visits)), list(map(len, visits))))
                    buckets = [named(table, c) for own in visits for c in own]
                    yield pa.record_batch([pa.array(buckets, pa.binary()), part.column("key").take(row), part.column("vector").take(row)],
                                          ["bucket", "key", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bytes, bytes], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

        def hand_on(pair: tuple[bytes, bytes]) -> pa.RecordBatch:
            query, key, score = held.pop(pair)
            return pa.record_batch({"query": np.frombuffer(pair[1], np.int64)[query], "key": key, "score": score})

        for batch in batches:
            for i in range(batch.num_rows):
                q_keys, q_data, keys, data = (batch.column(c)[i].as_buffer() for c in ("q_keys", "q_data", "keys", "data"))
                found = _nearest_of(np.frombuffer(q_data).reshape(-1, kind.width), np.frombuffer(data).reshape(-1, kind.width),
                                    np.frombuffer(keys, np.int64), k + 1)
                pair = batch.column("bucket")[i].as_py(), q_keys.to_pybytes()
                held[pair] = _best([found, *([held.pop(pair)] if pair in held else [])], k + 1)
                if len(held) > HELD:
                    yield hand_on(next(iter(held)))
        for pair in list(held):
            yield hand_on(pair)

    listed = "bucket binary, key long, vector array<double>"
    stored_blocks = _packed(vectors.select("key", "vector").mapInArrow(list_vectors, listed), VECTOR_ROWS)
    asked_blocks = _packed(queries.select("key", "vector").mapInArrow(list_queries, listed), QUERY_ROWS).withColumnsRenamed(
        {"keys": "q_keys", "data": "q_data"})
    return asked_blocks.join(stored_blocks, "bucket").mapInArrow(compare, "query long, key long, score double")
