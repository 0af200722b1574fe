"""Approximate nearest neighbours with an adaptive scan over dimensions.

Vectors are put into lists by their nearest centre, and a query looks only at its
nearest lists. All vectors are rotated at random first, so any block of their columns
carries about its share of a distance. Within a list, distances grow block by block;
after each block a hypothesis test compares the distance projected from the columns
seen so far with the query's tenth best, and drops the candidates that are almost
surely further away. What is left is measured exactly, on the original vectors.

Rows and queries of a list meet in blocks of bounded size, so neither a list that holds
a third of all vectors nor one that most queries probe ends up in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrev.llm.storage import DRAWS, draws_to_pick, stored

COLUMNS_AT_ONCE = 16
FIRST_ROWS = 256


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cluster_centres(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centres of ``sample`` by k-means; copies of one vector count once."""
    sample = np.unique(sample, axis=0)
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = _squared(sample, centres).argmin(1)
        size = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many lists a query must probe to find ``recall`` of its ``k`` nearest within ``sample``.

    In the whole table neighbours are closer than in a sample, so the number errs on the safe side.
    Copies of one vector count once, as they would hide how far other vectors' neighbours are.
    """
    sample = np.random.default_rng(4).permutation(np.unique(sample, axis=0))
    asks = sample[:500]
    distance = _squared(asks, sample)
    distance[np.arange(len(asks)), np.arange(len(asks))] = np.inf
    near = distance.argsort(1)[:, :k]
    home = _squared(sample, centres).argmin(1)
    turn = _squared(asks, centres).argsort(1).argsort(1)  # of each list, for each query
    needed = np.sort(np.take_along_axis(turn, home[near], 1), axis=None)
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def scan_list(query: np.ndarray, rows: np.ndarray, limit: float, doubt: float) -> np.ndarray:
    """Which of the rotated ``rows`` may lie within ``limit`` of the rotated ``query``."""
    width = rows.shape[1]
    alive, partial = np.arange(len(rows)), np.zeros(len(rows))
    for at in range(0, width, COLUMNS_AT_ONCE):
        seen = min(at + COLUMNS_AT_ONCE, width)
        partial = partial + ((rows[alive, at:seen] - query[at:seen]) ** 2).sum(1)
        slack = 1 + doubt / np.sqrt(seen) if seen < width else 1 + 1e-9
        near = np.sqrt(partial * width / seen) <= limit * slack
        alive, partial = alive[near], partial[near]
    return alive


def nearest_rows(query_id, query: np.ndarray, turned: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                 rows_turned: np.ndarray, k: int, doubt: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest rows, nearest first, ties to the smaller id."""
    def best(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        which = which[ids[which] != query_id]
        distance = np.sqrt(((rows[which] - query) ** 2).sum(1))
        order = np.lexsort((ids[which], distance))
        which, distance = which[order], distance[order]
        _, once = np.unique(ids[which], return_index=True)
        once = np.sort(once)[:k]
        return which[once], distance[once]

    found, distance = best(np.arange(min(FIRST_ROWS, len(ids))))
    if len(ids) > FIRST_ROWS:
        limit = distance[-1] if len(found) == k else np.inf
        rest = FIRST_ROWS + scan_list(turned, rows_turned[FIRST_ROWS:], limit, doubt)
        found, distance = best(np.concatenate([found, rest]))
    return ids[found], distance


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding", recall: float = 0.97, train_rows: int = 20_000,
                       rows_per_block: int = 20_000, doubt: float = 2.1) -> DataFrame:
    """The ``k`` nearest other rows of every row that the condition ``queries`` selects.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (Euclidean distance in double
    precision). Vectors that are null, zero or have null or non-finite components take no part,
    nor do those of another length than most. A query with fewer than ``k`` others gets them all.
    Where an id repeats, the nearest of its rows counts. ``key`` must be an integer.

    About the square root of the number of rows gives the number of lists, 4,096 at most. Their
    centres are learnt from at most about ``train_rows`` rows, picked by a hash of the id; every
    row is then indexed. A query probes as many lists as it took to reach ``recall`` on those
    rows, and more while they hold few rows.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, total = widths["width"], widths["count"]
    rows = rows.where(F.size("v") == width)
    draw = F.pmod(F.xxhash64(F.lit("centres"), "id"), F.lit(DRAWS))
    sample = rows.where(draw < draws_to_pick(train_rows, total)).select("v").toPandas()
    if not len(sample):
        sample = rows.select("v").limit(1).toPandas()
    sample = np.stack(sample["v"])
    centres = cluster_centres(sample, min(4096, int(np.sqrt(total)) + 1))
    probes = lists_to_probe(sample, centres, k, recall)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(width, width)))[0]

    @F.pandas_udf("int")
    def home(v: pd.Series) -> pd.Series:
        return pd.Series(_squared(np.stack(v), centres).argmin(1).astype(np.int32)) if len(v) else pd.Series([], dtype="int32")

    indexed = stored(rows.withColumn("list", home(F.col("v"))), "vector-lists")
    sizes = np.zeros(len(centres), np.int64)
    for row in indexed.groupBy("list").count().collect():  # one row for each list
        sizes[row["list"]] = row["count"]

    @F.pandas_udf("array<int>")
    def probed(v: pd.Series) -> pd.Series:
        order = _squared(np.stack(v), centres).argsort(1) if len(v) else []
        # As many lists as hold well over k rows, if the nearest ones are small.
        return pd.Series([o[:max(probes, int(np.searchsorted(sizes[o].cumsum(), 4 * k)) + 1)] for o in order], dtype=object)

    asked = stored(indexed.where("asks").select("id", "v", F.explode(probed(F.col("v"))).alias("list")), "vector-queries")
    demand = np.zeros(len(centres), np.int64)
    for row in asked.groupBy("list").count().collect():
        demand[row["list"]] = row["count"]
    row_blocks = F.array(*(F.lit(int(n) // rows_per_block + 1) for n in sizes))[F.col("list")]
    ask_blocks = F.array(*(F.lit(int(n) // rows_per_block + 1) for n in demand))[F.col("list")]

    def dealt(side: DataFrame, own: Column, other: Column, row_first: bool) -> DataFrame:
        """Each row of one side goes to its own block, once for every block of the other side."""
        mine = F.pmod(F.xxhash64("id"), own).cast("int")
        side = side.withColumn("mine", mine).withColumn("theirs", F.explode(F.sequence(F.lit(0), other - 1)))
        names = ("row_block", "ask_block") if row_first else ("ask_block", "row_block")
        return side.select("id", "v", "list", F.col("mine").alias(names[0]), F.col("theirs").alias(names[1]))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            ids, own = left["id"].to_numpy(), np.stack(left["v"])
            asks = np.stack(right["v"])
            own_turned, asks_turned = own @ turn, asks @ turn
            for query_id, query, turned in zip(right["id"], asks, asks_turned, strict=True):
                found, distance = nearest_rows(query_id, query, turned, ids, own, own_turned, k, doubt)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": distance}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    cell = ["list", "row_block", "ask_block"]
    found = (dealt(indexed, row_blocks, ask_blocks, True).groupBy(*cell)
             .cogroup(dealt(asked, ask_blocks, row_blocks, False).groupBy(*cell))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    # A query has at most k rows from each block that it probes.
    ranked = best.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("near"))
    return (ranked.select("query_id", F.posexplode("near").alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", "n.score"))
