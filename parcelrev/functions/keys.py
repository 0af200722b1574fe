"""Dimension keys for the fact: calendar date keys, minute-of-day time keys and
surrogate keys of dimension members. All are native expressions; NULL in gives NULL out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(name_or_col) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def date_key(ts) -> Column:
    """Integer yyyyMMdd of a zone-less timestamp."""
    t = _c(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def time_key(ts) -> Column:
    """Integer HHmm (0-2359) of a zone-less timestamp; seconds are dropped."""
    t = _c(ts)
    return (F.hour(t) * 100 + F.minute(t)).cast("int")


def surrogate_key(dimension: str, value) -> Column:
    """Lower-case hex MD5 of '<dimension>:<value>', value exactly as stored."""
    return F.md5(F.concat(F.lit(f"{dimension}:"), _c(value)))
