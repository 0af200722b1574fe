"""Row-level selections over the raw inputs: eligibility, profiled weight, air routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrev.functions import attributes as A
from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy


def eligibility(policy: RevenuePolicy = DEFAULT_POLICY):
    """Predicate of the shipments the revenue job prices (NULL fails)."""
    tid = F.col("vendor_tracking_id")
    return (
        (F.length(tid) > policy.min_tracking_id_length)
        & (tid != policy.unassigned_tracking_id)
        & F.col("shipment_carrier").isin(policy.own_carrier, policy.third_party_carrier)
    )


def eligible_shipments(shipments: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Keep real tracking ids carried by the own network or the third party.

    Repeated rows stay repeated. The carrier and placeholder tests are pushed
    into the Parquet scan; the length test runs right after it.
    """
    return shipments.where(eligibility(policy))


def profiled_weight(weight_profiles: DataFrame) -> DataFrame:
    """``(vendor_tracking_id, profiled_weight)`` per measured parcel, repeats kept."""
    return weight_profiles.select("vendor_tracking_id", A.profiled_weight().alias("profiled_weight"))


def air_flag(shipment_routes: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """``(vendor_tracking_id, air_flag)`` for own-network routes: 1 if any air hop, else 0."""
    return (
        shipment_routes.where(F.col("shipment_carrier") == policy.own_carrier)
        .select("vendor_tracking_id",
                F.when(F.col("number_of_air_hops") > 0, F.lit(1)).otherwise(F.lit(0))
                .cast("int").alias("air_flag"))
    )


def latest_weight_profile(weight_profiles: DataFrame) -> DataFrame:
    """One current measurement per tracking id, with the number of measurements.

    The latest ``profiled_at`` wins (NULL counts as earliest); ties go to the
    larger dead weight, then the larger volumetric weight. A single
    ``max(struct)`` aggregation keeps this a partial-then-final hash
    aggregate, so a tracking id measured millions of times is reduced on the
    map side instead of being gathered into one task.
    """
    best = F.max(F.struct(
        F.col("profiled_at"), F.col("shipment_dead_weight"), F.col("volumetric_weight"),
    )).alias("best")
    return (
        weight_profiles.groupBy("vendor_tracking_id")
        .agg(best, F.count(F.lit(1)).alias("measurements"))
        .select(
            "vendor_tracking_id",
            F.col("best.shipment_dead_weight").alias("shipment_dead_weight"),
            F.col("best.volumetric_weight").alias("volumetric_weight"),
            F.col("best.profiled_at").alias("profiled_at"),
            "measurements",
        )
    )
