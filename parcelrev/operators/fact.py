"""Pricing of matched rows and the rollup into the revenue fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrev.functions import attributes as A
from parcelrev.functions import charges as C
from parcelrev.functions import keys as K
from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy
from parcelrev.schemas import CHARGE_SUM, FACT_COLUMNS, FACT_KEYS


def price_rows(matched: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the thirteen charges and the first-mile tier label to every matched row."""
    cols = C.charge_columns(policy)
    cols["first_mile_revenue_flag"] = C.first_mile_flag(policy)
    return matched.withColumns(cols)


def fact_key_columns(policy: RevenuePolicy = DEFAULT_POLICY) -> dict:
    """The dimension keys and labels the fact groups by, as ``{name: Column}``."""
    return {
        "shipment_dispatch_date_key": K.date_key("shipment_dispatch_datetime"),
        "shipment_dispatch_time_key": K.time_key("shipment_dispatch_datetime"),
        "shipment_received_at_date_key": K.date_key("shipment_first_received_at_datetime"),
        "shipment_received_at_time_key": K.time_key("shipment_first_received_at_datetime"),
        "shipment_received_at_origin_facility_date_key": K.date_key("received_at_origin_facility_datetime"),
        "shipment_received_at_origin_facility_time_key": K.time_key("received_at_origin_facility_datetime"),
        "billable_weight": (F.col("billable_weight_grams") / 1000).cast("double"),
        "sla_bucket": A.sla_bucket(policy=policy),
        "weight_bucket": A.slab_label(policy=policy),
        "source_pincode_key": K.surrogate_key("pincode", "source_pincode"),
        "destination_pincode_key": K.surrogate_key("pincode", "destination_pincode"),
    }


def with_fact_keys(priced: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the dimension keys and labels the fact groups by."""
    return priced.withColumns(fact_key_columns(policy))


def priced_with_keys(matched: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Charges, tier label and fact keys added in one projection."""
    cols = C.charge_columns(policy)
    cols["first_mile_revenue_flag"] = C.first_mile_flag(policy)
    cols.update(fact_key_columns(policy))
    return matched.withColumns(cols)


def vas_revenue_term():
    """Per-row value-added-service revenue: priority plus COD, added before summing."""
    return F.col("priority_shipment_revenue") + F.col("cod_revenue")


def rto_revenue_total_term():
    """Per-row forward + RTO + priority revenue, added before summing."""
    return F.col("forward_revenue") + F.col("rto_revenue") + F.col("priority_shipment_revenue")


def rollup_fact(keyed: DataFrame) -> DataFrame:
    """Group priced, keyed rows by the 21 fact keys and sum the charges.

    A plain GROUP BY: NULL keys group together, an all-NULL sum stays NULL,
    repeated rows are all summed. The two composite measures add their terms
    per row first, so one NULL term drops that row's contribution.
    """
    sums = [F.sum(name).cast(CHARGE_SUM).alias(name) for name in (
        "delivery_revenue", "forward_revenue", "rto_revenue", "cod_revenue",
        "priority_shipment_revenue", "priority_shipment_incremental_revenue",
        "rvp_revenue", "first_mile_revenue", "handover_revenue_3pl", "pos_revenue",
        "risk_surcharge", "return_processing_charges", "replacement_discount")]
    sums.append(F.sum(vas_revenue_term()).cast(CHARGE_SUM).alias("vas_revenue"))
    sums.append(F.sum(rto_revenue_total_term()).cast(CHARGE_SUM).alias("rto_revenue_total"))
    return keyed.groupBy(*FACT_KEYS).agg(*sums).select(*FACT_COLUMNS)
