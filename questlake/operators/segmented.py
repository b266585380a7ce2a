"""Skew-safe ordered computations: running totals, next rows and exact percentiles.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one
task.  When one player or game holds a large share of all rows, that task
dominates the job.  These helpers split each key into buckets (an hour or
day of ``t``, or a value range), do the ordered work inside each
``(key, bucket)`` and stitch buckets together with a small per-bucket table
whose size is bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (a NULL group is a group).

    The right side's key columns are dropped, like ``join(..., on=keys)``.
    """
    if not keys:
        raise ValueError("join_on needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def running_total(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                  bucket: Column, out_col: str = "running") -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows of the same keys up to this row.

    Rows are ordered by ``order_col`` (unique within ``keys``); ``bucket``
    must be monotone in ``order_col``.  Inside each ``(keys, bucket)`` a
    window computes the local total; bucket totals give each bucket its
    offset.  With no keys, the offset window spans the bucket table only.
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    local_w = (Window.partitionBy(*keys, b).orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = with_bucket.withColumn("_local", F.sum(value_col).over(local_w))
    totals = with_bucket.groupBy(*keys, b).agg(F.sum(value_col).alias("_bt"))
    offset_w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bt").over(offset_w), F.lit(0))) \
        .drop("_bt")
    return (join_on(local, offsets, [*keys, b])
            .withColumn(out_col, F.col("_local") + F.col("_offset"))
            .drop("_local", "_offset", b))


def with_next(df: DataFrame, key: str, order: list[str], carry: list[str],
              bucket: Column, prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>`` for each carried column: the following row of the same key.

    Rows of a key are ordered by ``order`` (a unique order, e.g. start time
    then id).  The following row is found inside the row's bucket, or else
    is the first row of the key's next non-empty bucket.
    """
    b = "_bucket"
    cols = list(dict.fromkeys(order + carry))
    x = df.withColumn(b, bucket)
    w = Window.partitionBy(key, b).orderBy(*order)
    x = x.withColumn("_pos", F.row_number().over(w))
    for c in cols:
        x = x.withColumn(f"_lead_{c}", F.lead(c).over(w))
    x = x.withColumn("_has_lead", F.lead(F.lit(True)).over(w).isNotNull())
    firsts = x.filter(F.col("_pos") == 1).select(key, b, *[F.col(c).alias(f"_first_{c}") for c in cols])
    bw = Window.partitionBy(key).orderBy(b)
    following = firsts.select(key, b, *[F.lead(f"_first_{c}").over(bw).alias(f"_follow_{c}")
                                        for c in cols])
    joined = join_on(x, following, [key, b], "left")
    out = joined
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_has_lead"), F.col(f"_lead_{c}"))
                             .otherwise(F.col(f"_follow_{c}")))
    drop = [b, "_pos", "_has_lead"] + [f"_lead_{c}" for c in cols] + [f"_follow_{c}" for c in cols]
    return out.drop(*drop)


def exact_percentiles(df: DataFrame, keys: list[str], value_col: str, qs: dict[str, float],
                      bucket: Column) -> DataFrame:
    """Exact q-percentiles per key with linear interpolation at position q*(n-1).

    Equal values are first counted per ``(keys, value)``; a segmented
    running count then gives every distinct value its rank range, and one
    aggregation picks the values at the ranks that the percentiles need.
    No task ever holds all values of a key.  ``bucket`` is a monotone
    function of the value used to split hot keys.
    """
    v = value_col
    counts = df.filter(F.col(v).isNotNull()).groupBy(*keys, v).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(counts, keys, v, "_c", bucket, "_upto")  # ranks [_upto-_c, _upto)
    placed = join_on(ranked, counts.groupBy(*keys).agg(F.sum("_c").alias("_n")), keys)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_upto") - F.col("_c")) & (rank < F.col("_upto")), F.col(v)))

    picked = [F.max("_n").alias("_count")]
    for name, q in qs.items():
        place = (F.col("_n") - 1) * F.lit(float(q))
        low, high = at(F.floor(place)), at(F.ceil(place))
        picked.append((low + (high - low) * F.max(place - F.floor(place))).alias(name))
    return placed.groupBy(*keys).agg(*picked)
