"""Exact search for the vectors with the largest inner products, by statistics at several resolutions.

A vector is cut into segments, and each segment is described by its mean and deviation. For two
vectors ``x`` and ``y``, a segment of ``n`` numbers adds at least ``n * ((mean x - mean y)^2 +
(deviation x - deviation y)^2)`` to their squared distance, and so at most ``n * (mean x * mean y +
deviation x * deviation y)`` to their inner product. Vectors that can't reach a query's k-th best
score by the coarse statistics are dropped, the others are tested on finer ones, and what is left is
scored exactly. How many are dropped depends on the data; the result never does.

All queries meet all rows in blocks of bounded size. A first search among the queries alone gives each
of them a score to beat, so the large search passes few rows on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrev.llm.storage import stored

SEGMENTS = (1, 4, 16)
NUMBERS_PER_BLOCK = 4_000_000
ROWS_AT_ONCE = 4096
ASKS_AT_ONCE = 1024
SCALE = 256
LARGEST = 2 ** 63 - 1


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments of each row, scaled so that products of two rows bound their inner product."""
    starts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    size = np.diff(starts, append=vectors.shape[1])
    mean = np.add.reduceat(vectors, starts, axis=1) / size
    rest = vectors - np.repeat(mean, size, axis=1)
    return np.hstack([mean * np.sqrt(size), np.sqrt(np.add.reduceat(rest * rest, starts, axis=1))])


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; those beyond 64 bits become the largest number of their sign."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -LARGEST, LARGEST).astype(np.int64)


def _best(ask: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, ties to the smaller id; an id counts once, with its best score."""
    order = np.lexsort((-score, ids, ask))
    ask, ids, score = ask[order], ids[order], score[order]
    once = np.append(True, (ask[1:] != ask[:-1]) | (ids[1:] != ids[:-1]))[:len(ask)]
    ask, ids, score = ask[once], ids[once], score[once]
    order = np.lexsort((ids, -score, ask))
    ask, ids, score = ask[order], ids[order], score[order]
    first = np.arange(len(ask)) - np.searchsorted(ask, ask) < k
    return ask[first], ids[first], score[first]


def search_block(ask_ids: np.ndarray, asks: np.ndarray, limit: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, id, score)`` of each query's ``k`` best rows that reach its ``limit``, a query given by its place."""
    found = (np.empty(0, np.int64), np.empty(0, ids.dtype), np.empty(0, np.int64))
    limit = limit.copy()
    levels = [n for n in SEGMENTS if n <= rows.shape[1]]
    of_asks = [segment_statistics(asks, n) for n in levels]
    slack = 1 + 1e-9 * np.linalg.norm(asks, axis=1).max(initial=0) * np.linalg.norm(rows, axis=1).max(initial=0)
    # A small part first, so that scores to beat are known before most rows are tested.
    edges = [0, *range(min(256, len(rows)), len(rows), ROWS_AT_ONCE), len(rows)]
    for at, end in zip(edges, edges[1:], strict=False):
        left, open_asks = np.arange(at, end), np.arange(len(asks))
        for n, statistics in zip(levels, of_asks, strict=True):
            possible = statistics[open_asks] @ segment_statistics(rows[left], n).T + slack >= limit[open_asks, None]
            left, open_asks = left[possible.any(0)], open_asks[possible.any(1)]
        score = inner_products(asks[open_asks], rows[left])
        a, b = np.nonzero((score >= limit[open_asks, None]) & (ask_ids[open_asks, None] != ids[left]))
        found = _best(*(np.concatenate(x) for x in zip(found, (open_asks[a], ids[left[b]], score[a, b]), strict=True)), k)
        place, count = np.unique(found[0], return_counts=True)
        last = np.cumsum(count) - 1
        full = count == k
        limit[place[full]] = np.maximum(limit[place[full]], found[2][last[full]])
    return found


def _search(asks: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``(query_id, vec_id, score)``: the best rows of each query, at most ``k`` of each block of rows."""
    def blocks(side: DataFrame) -> int:
        return (side.agg(F.sum(F.size("v"))).first()[0] or 0) // NUMBERS_PER_BLOCK + 1

    # A small table is still dealt to all tasks.
    row_blocks = max(blocks(rows), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ask_blocks = blocks(asks)

    def other(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    width = F.size("v").alias("width")
    left = asks.select("id", "v", "limit", width, (F.col("place") % ask_blocks).cast("int").alias("i"), other(row_blocks).alias("j"))
    right = rows.select(F.col("id").alias("row_id"), F.col("v").alias("row_v"), width, (F.col("place") % row_blocks).cast("int").alias("j"), other(ask_blocks).alias("i"))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(queries) and len(block):
            own, theirs = (np.floor(SCALE * np.stack(v).astype(np.float64)) for v in (queries["v"], block["row_v"]))
            # Numbers so large that products need more than 53 bits are rare and slow, so they are kept apart.
            most = np.sqrt(2.0 ** 52 / max(own.shape[1], 1))
            asks_large, rows_large = np.abs(own).max(1, initial=0) > most, np.abs(theirs).max(1, initial=0) > most
            limit = queries["limit"].fillna(-LARGEST).to_numpy(np.int64)
            ask_ids, ids = queries["id"].to_numpy(), block["row_id"].to_numpy()
            for some in (~asks_large, asks_large):
                for of in (~rows_large, rows_large):
                    for at in range(0, int(some.sum()) if of.any() else 0, ASKS_AT_ONCE):
                        which = np.flatnonzero(some)[at:at + ASKS_AT_ONCE]
                        ask, found, score = search_block(ask_ids[which], own[which], limit[which], ids[of], theirs[of], k)
                        out.append(pd.DataFrame({"query_id": ask_ids[which][ask], "vec_id": found, "score": score}))
        return pd.concat(out)

    cell = ["width", "i", "j"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def largest_products(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products for each row that ``queries`` selects, its own id left out.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. Each component ``x`` counts as
    ``floor(256 * x)``. Ties go to the smaller id. A query with fewer than ``k`` partners gets them all.

    Vectors that are null or hold null or non-finite components take no part, and vectors of different lengths
    don't meet. A repeated id counts once, with its best score. An empty table gives no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col(key).isNotNull() & finite)
                  .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"),
                          F.monotonically_increasing_id().alias("row")), "search-rows")
    # Rows are dealt out by number, so copies of one vector spread like all others.
    rows = rows.withColumn("place", F.pmod(F.xxhash64("row"), F.lit(2 ** 31)))
    asks = rows.where("asks").withColumn("limit", F.lit(None).cast("long"))
    known = _search(asks, asks, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("limit"))
    return _search(asks.drop("limit").join(stored(known, "search-limits"), "id", "left"), rows, k).select(
        "query_id", "rank", "vec_id", "score")
