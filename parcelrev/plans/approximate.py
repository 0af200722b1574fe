"""Approximate summaries, the audit sample and the pincode network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrev.operators import shipments as S
from parcelrev.operators.components import connected_components
from parcelrev.operators.sampling import stratified_sample
from parcelrev.plans import steps
from parcelrev.schemas import FACT_KEYS
from parcelrev.session import checkpoint_dir
from parcelrev.sources.tables import read_input


def approx_distinct_sellers_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sellers per origin-facility day (HyperLogLog++, ``rsd`` error)."""
    shipments = read_input(spark, root, "shipments", ["seller_id", "received_at_origin_facility_datetime"])
    return (shipments.where(F.col("seller_id").isNotNull()
                            & F.col("received_at_origin_facility_datetime").isNotNull())
            .groupBy(F.to_date("received_at_origin_facility_datetime")
                     .alias("received_at_origin_facility_date"))
            .agg(F.approx_count_distinct("seller_id", rsd).cast("double").alias("sellers_estimate")))


def approx_sla_quantiles_by_zone(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile SLA days per pricing zone (rank error 1/accuracy)."""
    zoned = steps.zoned_shipments(spark, root).where(F.col("sla").isNotNull())
    q = F.percentile_approx("sla", [0.5, 0.9, 0.99], accuracy)
    return (zoned.groupBy("pricing_zone")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("pricing_zone", "rows",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def approx_top_hubs(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Hubs handling at least ``share`` of all distinct status events, by estimate.

    Each task sketches the event ids of its hubs, so redelivered copies count once and
    no single event is shuffled. With 2^21 registers a count is off by about 0.07%.
    """
    events = read_input(spark, root, "shipment_events", ["event_id", "hub_id"])
    per_hub = (events.where(F.col("hub_id").isNotNull()).groupBy("hub_id")
               .agg(F.hll_sketch_estimate(F.hll_sketch_agg("event_id", 21)).alias("events")))
    total = per_hub.agg(F.sum("events").alias("total")).withColumn("_one", F.lit(1))
    return (per_hub.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("events") >= F.lit(share) * F.col("total"))
            .select("hub_id", F.col("events").cast("double").alias("events_estimate")))


def stratified_fact_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                           seed: int = 7) -> DataFrame:
    """A reproducible sample of fact rows, ``fraction`` of each pricing zone."""
    return stratified_sample(steps.revenue_fact(spark, root), "lzn", FACT_KEYS, fraction, seed=seed)


def pincode_lane_components(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes grouped into networks connected by eligible shipments."""
    checkpoint_dir(spark)
    shipments = read_input(spark, root, "shipments", [
        "vendor_tracking_id", "shipment_carrier", "source_address_pincode",
        "destination_address_pincode"])
    eligible = S.eligible_shipments(shipments)
    nodes = (eligible.select(F.col("source_address_pincode").alias("node"))
             .unionByName(eligible.select(F.col("destination_address_pincode").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    comps = connected_components(
        eligible.select("source_address_pincode", "destination_address_pincode").distinct(),
        "source_address_pincode", "destination_address_pincode")
    # Nodes that appear only on rows missing the other pincode form components of their own.
    alone = (nodes.join(comps, "node", "left_anti")
             .select("node", F.col("node").alias("component"), F.lit(1).cast("bigint").alias("component_size")))
    return comps.unionByName(alone).select(F.col("node").alias("pincode"), "component", "component_size")
