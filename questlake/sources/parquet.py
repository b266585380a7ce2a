"""Reading the landed tables kept as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questlake.session import run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (column pruning and filters reach the scan)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, written to a fresh folder under the shared one and read from there.

    Cuts lineage like a checkpoint, in less space.  It also gives Spark the true
    size; a checkpoint keeps the estimate of its plan, which explodes in loops.
    """
    path = run_folder(rows.sparkSession, purpose)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
