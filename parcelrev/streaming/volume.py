"""Seller-day first-mile volume maintained continuously from the shipment feed.

Each micro-batch appends its partial counts per seller-day to a batch log;
the current volume is their sum. Rows arriving late for an old day simply add
to that day, and no state store grows with the number of seller-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelrev.operators.enrich import seller_daily_volume
from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy
from parcelrev.sources.sinks import commit_batch, compact_batches, first_batch_id, read_batches
from parcelrev.streaming.feeds import run_available, shipment_feed

VOLUME_SCHEMA = T.StructType([
    T.StructField("seller_id", T.StringType()),
    T.StructField("received_at_origin_facility_date", T.DateType()),
    T.StructField("no_of_daily_first_mile_shipments", T.LongType()),
])


def merge_volume(partials: DataFrame) -> DataFrame:
    """One row per seller-day, in the partials' own schema."""
    return (partials.groupBy("seller_id", "received_at_origin_facility_date")
            .agg(F.sum("no_of_daily_first_mile_shipments").cast("bigint")
                 .alias("no_of_daily_first_mile_shipments")))


def read_seller_volume(spark: SparkSession, log: str) -> DataFrame:
    """Current seller-day volume: the sum of all committed partial counts."""
    return merge_volume(read_batches(spark, log, VOLUME_SCHEMA))


def run_seller_volume(spark: SparkSession, feed: str, log: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the feed's new rows to the volumes in ``log``, then fold the log into one row per seller-day.

    Shipment rows have no id to tell a repeated file by, so a log accepts only the
    checkpoint that it was begun with; another one would count the whole feed again.
    """
    shipments = shipment_feed(spark, feed, max_files_per_trigger)
    if first_batch_id(spark, log, checkpoint):
        raise ValueError(f"{log} was written under another checkpoint than {checkpoint}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        commit_batch(seller_daily_volume(batch, policy), log, batch_id)

    run_available(shipments, each_batch, checkpoint)
    compact_batches(spark, log, VOLUME_SCHEMA, merge_volume)
    return read_seller_volume(spark, log)
