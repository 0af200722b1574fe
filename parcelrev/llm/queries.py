"""Jobs over a folder of Parquet tables, one function of ``(spark, root)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrev.llm import benchmark_overlap as overlap
from parcelrev.llm import (
    dataset_manifest,
    exact_search,
    html_text,
    jaccard_join,
    language_id,
    packing,
    personal_data,
    secret_scan,
    sharding,
    source_divergence,
    vector_search,
    web_archive,
)
from parcelrev.llm.storage import read_table


def joined_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the basic kinds' spans."""
    basic = ("assign", "access", "hex")
    spans = F.col("found")
    return (read_table(spark, root, "documents")
            .select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
            .select("doc_id", *(count_of(spans, kind).alias(f"n_{kind}") for kind in basic),
                    F.sha2(joined_spans(F.filter(spans, lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                    joined_spans(spans).alias("spans")))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's shard by its key, its slot there, and its shard if one more were added."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of a benchmark item."""
    found = overlap.benchmark_overlap(read_table(spark, root, "documents").select("doc_id", "text"),
                                      read_table(spark, root, "benchmark"))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit",
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
                        (F.col("overlap.n_hit") > 0).alias("contaminated"), "overlap.matches")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = language_id.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("_l"))
            .select("doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), "_l.score", "_l.ambiguous"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of near duplicates, at a shingle similarity of 0.75 or more."""
    return jaccard_join.similar_documents(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all rows."""
    return vector_search.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those that pass their rules."""
    valid = F.filter("spans", lambda s: s["valid"])
    return personal_data.personal_data(read_table(spark, root, "documents")).select(
        "doc_id", *(count_of(valid, kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(joined_spans(valid), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's capture, written to web archives and read back in index order."""
    return web_archive.archived(read_table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "range", "place")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.main_text(read_table(spark, root, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def manifest_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof in a manifest by language, checked against a copy with some texts tampered with.

    Where 3 divides the checksum of the id, the copy has its capital letters A-Z turned into small ones.
    """
    docs = read_table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                      F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    return dataset_manifest.proofs(
        docs, key="doc_id", group="lang", leaf=dataset_manifest.digest(*fields, F.col("text")),
        found=dataset_manifest.digest(*fields, tampered)).withColumnRenamed("proof", "proof_sha256")


def divergence_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's most telling words."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))


def largest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth one, searched exactly among all rows."""
    return exact_search.largest_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
