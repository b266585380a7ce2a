"""Numbering the rows of each group in order, however large a group is."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlake.sources.parquet import stored


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", also: Column | None = None) -> DataFrame:
    """Join on ``keys``, null agreeing with null, and on the condition ``also``; the keys of ``left`` stay."""
    right = right.withColumnsRenamed({k: f"other {k}" for k in keys})
    agree = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"other {k}")) for k in keys])
    return left.join(right, agree if also is None else agree & also, how).drop(*[f"other {k}" for k in keys])


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``nth``, their place in their group from 0 in ascending ``order``, and ``total``, its size.

    Nulls come first, and a null group is a group; without ``group``, all rows are one.  The rows are sorted across all tasks and
    stored with their place in the whole; a table of one row for each group and task tells
    where each group begins.  So a group is never gathered in one task.  Rows equal in
    ``group`` and ``order`` are numbered in any order.
    """
    placed = stored(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                    .withColumn("place", F.monotonically_increasing_id()).withColumn("task", F.shiftright("place", 33)), "ordered")
    runs = placed.groupBy("task", *group).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy(*group)
    before = F.sum("size").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    runs = runs.select("task", *group, (F.col("first") - before).alias("origin"), F.sum("size").over(whole).alias("total"))
    return join_null_safe(placed, runs, ["task", *group]).withColumn("nth", F.col("place") - F.col("origin")).select(*rows.columns, "nth", "total")
