"""Reproducible stratified sampling.

Each row is kept independently with the fraction of its stratum. The coin is a
hash of the seed and the row's key columns, so the same seed draws the same
sample however the data is partitioned, and no row is seen twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def row_uniform(key_columns, seed: int):
    """A deterministic uniform number in [0, 1) per distinct key."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_columns])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / _SCALE


def stratified_sample(df: DataFrame, stratum: str, key_columns, fraction: float = 0.01,
                      fractions: dict | None = None, seed: int = 0) -> DataFrame:
    """Keep each row with its stratum's fraction (``fractions`` overrides ``fraction``).

    ``key_columns`` must identify a row, so that the per-row coin is independent.
    """
    if fractions:
        rate = F.lit(float(fraction))
        for value, p in fractions.items():
            cond = F.col(stratum).isNull() if value is None else (F.col(stratum) == value)
            rate = F.when(cond, F.lit(float(p))).otherwise(rate)
    else:
        rate = F.lit(float(fraction))
    return df.where(row_uniform(key_columns, seed) < rate)
