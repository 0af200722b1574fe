"""Helpers shared by the tests: order-insensitive comparison of result tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("shipments", "weight_profiles", "shipment_routes", "geo", "rate_card", "shipment_events")


def data_root(sf: str) -> str:
    """Folder of the Parquet tables at scale ``sf`` (e.g. 'sf0.01' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str, views: dict[str, str] | None = None):
    """Run ``sql`` in DuckDB over the Parquet tables of ``root`` and the files of ``views`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "NaN"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df):
    """Rows of a Spark DataFrame as normalized tuples."""
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_multiset(got, expected, limit: int = 10):
    g, e = Counter(tuple(_norm(x) for x in r) for r in got), Counter(
        tuple(_norm(x) for x in r) for r in expected)
    if g != e:
        missing = list((e - g).elements())[:limit]
        extra = list((g - e).elements())[:limit]
        raise AssertionError(
            f"{sum(g.values())} rows vs {sum(e.values())} expected\n"
            f"missing: {missing}\nextra: {extra}")
