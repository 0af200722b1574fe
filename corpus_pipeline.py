"""Prepares the documents of a corpus for training, stage by stage.

Each stage is a function of ``(spark, docs, root)`` that returns a DataFrame;
``run`` writes each stage's result to the shared checkpoint folder and reads it
back for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrev.llm import benchmark_overlap as overlap
from parcelrev.llm import jaccard_join, language_id, packing, secret_scan
from parcelrev.llm.storage import read_table, stored
from parcelrev.operators.dimensions import bounded_broadcast

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(stage: Stage) -> Stage:
    """Let Python get the texts of ``stage`` in batches of about 4 MB, however long they are.

    Executors and their Python workers hold several copies of a batch, and keep that memory for
    later stages. The session keeps the setting, as a stage's result is computed when it is
    written; a value that the session has already stays.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set(BATCH_BYTES, spark.conf.get(BATCH_BYTES, None) or "4m")
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language is unknown or ambiguous; the model learns from their labels.

    Without any label no language can be told, and every document stays.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("_language", language_id.language_of(F.col("text"), model))
    keep = (F.col("_language.lang") != language_id.UNKNOWN) & ~F.col("_language.ambiguous")
    return found.where(keep).select(*docs.columns)


@in_small_batches
def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of similar documents, keep one row: the one with the smallest id, null ids last.

    Groups are found on a number of each row, so ids may repeat or be null. Texts without
    words are similar to nothing and stay.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = stored(jaccard_join.similar_documents(rows, key="_row").join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("_row"))
    extra = groups.select("_row").join(kept, "_row", "left_anti")
    return rows.join(bounded_broadcast(stored(extra, "near-duplicates")), "_row", "left_anti").select(*docs.columns)


@in_small_batches
def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop every document that repeats a passage of the benchmark; null and empty texts repeat nothing and stay."""
    found = overlap.benchmark_overlap(docs, read_table(spark, root, "benchmark"), into="_overlap")
    return found.where(F.col("_overlap.n_hit") == 0).select(*docs.columns)


@in_small_batches
def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace each secret in the texts by its kind; every document stays, null and repeated ones too."""
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences of 2,048 tokens, one row per piece; a null text is one token."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
