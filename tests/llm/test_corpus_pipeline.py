"""Stages of the corpus pipeline on small rows made up here."""

import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def test_one_row_of_each_group_of_similar_documents_stays(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, a), (1, a), (2, a + " end"),     # a source loaded twice, and a near copy
            (None, b), (None, b), (7, b),        # copies without an id
            (3, c), (3, d + " end"), (0, d),     # two texts under one id, one of them a near copy
            (None, None), (9, "")]
    docs = spark.createDataFrame([(*row, "en") for row in rows], DOCS).repartition(3)
    out = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted(
        [(1, a), (7, b), (3, c), (0, d), (None, None), (9, "")], key=str)


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "etwas Text", None), (3, None, None)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2, 3]


def test_last_stages_clean_and_pack_what_is_left(spark, tmp_path):
    # The benchmark item and the credential are made up for the test.
    passage = " ".join(f"question{i}" for i in range(12))
    texts = ["clean words", f"before {passage} after", "api_key = Abcdef123456 here", None, "", "clean words"]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    clean = corpus_pipeline.without_secrets(spark, kept, str(tmp_path))
    assert clean.columns == docs.columns
    rows = {r.doc_id: (r.text, r.n_chars) for r in clean.collect()}
    assert rows == {0: ("clean words", 11), 2: ("[assign] here", 13), 3: (None, None), 4: ("", 0), 5: ("clean words", 11)}
    pieces = corpus_pipeline.packed(spark, clean, str(tmp_path)).collect()
    assert sorted(p.doc_id for p in pieces) == [0, 2, 3, 4, 5] and len({p.sequence_id for p in pieces}) == 1


def test_python_gets_long_texts_in_small_batches(spark):
    @F.pandas_udf("long")
    def batch_chars(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 100_000).alias("text"),
                                           F.lit(500_000).alias("n_chars"))
    for stage in (corpus_pipeline.without_secrets, corpus_pipeline.known_language):
        spark.conf.unset(corpus_pipeline.BATCH_BYTES)
        stage(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
        assert docs.agg(F.max(batch_chars("text"))).first()[0] <= 5_000_000
