"""Largest inner products against a comparison with every row."""

import math

import numpy as np
from pyspark.sql import functions as F

from compare import data_root
from parcelrev.llm import exact_search, queries
from parcelrev.llm.storage import read_table


def expected(rows, every=50, k=5):
    whole = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, query in whole:
        if i % every == 0:
            best = {}
            for j, v in whole:
                if j != i and len(v) == len(query):
                    best[j] = max(best.get(j, -math.inf), sum(a * b for a, b in zip(query, v, strict=True)))
            ranked = sorted((-score, j) for j, score in best.items())[:k]
            out |= {(i, rank, j, -score) for rank, (score, j) in enumerate(ranked, 1)}
    return out


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, None), (4, [math.nan, 1.0]), (5, [None, 1.0]), (6, [1e6, -1e7]),
            (50, [3e7, 1.0]), (50, [3e7, 1.0]), (7, [1.0, 2.0, 3.0]), (100, [1.0, 0.0, 0.0]), (8, []), (150, []),
            (9, [1.0, 2.0]), (9, [-1.0, 2.0]), (10, [-5.0, -5.0]), (11, [2.0, 1.0]), (12, [1.5, 1.5]), (200, [math.inf, 0.0])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, score string")
    got = exact_search.largest_products(df, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == expected(rows)
    assert exact_search.largest_products(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_bounds_hold_and_drop_distant_rows():
    rng = np.random.default_rng(1)
    rows = np.floor(256 * np.vstack([rng.normal(1, .01, (500, 24)), rng.normal(-1, .01, (5000, 24))]))
    for n in exact_search.SEGMENTS:
        a, b = exact_search.segment_statistics(rows[:9], n), exact_search.segment_statistics(rows, n)
        assert (a @ b.T + 1e-3 >= rows[:9] @ rows.T).all()
        assert ((a[:, :n] @ b[500:, :n].T) < 0).all()
    ids = np.arange(len(rows))
    ask, found, score = exact_search.search_block(ids[:9], rows[:9], np.full(9, -2 ** 62), ids, rows, 5)
    for i in range(9):
        exact = sorted((-int(s), j) for j, s in enumerate(rows @ rows[i]) if j != i)[:5]
        assert [(-int(s), int(j)) for j, s in zip(found[ask == i], score[ask == i], strict=True)] == exact


def test_largest_inner_products(spark):
    root = data_root("odd")
    got = queries.largest_inner_products(spark, root)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == expected(read_table(spark, root, "embeddings").select("vec_id", "embedding").collect())
