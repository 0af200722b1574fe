"""Size-checked broadcasting of dimension tables.

A dimension is broadcast only after a bounded count proves it small; a larger
one falls back to an ordinary shuffle join. The check reads at most
``max_rows + 1`` rows, so it stays cheap however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it is proven small, else ``df`` unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
