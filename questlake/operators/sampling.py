"""Repeatable stratified sampling for development extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, key: str, seed: int = 42,
                      fractions: dict | None = None, default_fraction: float = 0.01) -> DataFrame:
    """Keep each row independently with its stratum's fraction.

    The keep decision is a hash of (seed, key), so the same seed and input
    give the same sample under any partitioning, with no per-stratum state.
    The key None in ``fractions`` sets the fraction of rows without a stratum.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)).cast("double") / float(1 << 40)
    p = F.lit(default_fraction)
    for value, frac in (fractions or {}).items():
        p = F.when(F.col(stratum).eqNullSafe(F.lit(value)), F.lit(frac)).otherwise(p)
    return df.filter(u < p)
