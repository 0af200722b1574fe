"""Finance reports derived from the revenue fact and the priced rows.

All are grouped aggregations with partial (map-side) aggregation, so a hot
group (a big seller, the unmatched zone) is reduced inside each map task before
the shuffle. Distinct counts use Spark's two-level distinct aggregation, which
first groups by (group, tracking id) and so also spreads a hot group out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelrev.functions.charges import charge_columns
from parcelrev.plans import steps
from parcelrev.schemas import REPORT_SUM


def _sum(name: str, alias: str | None = None):
    return F.sum(name).cast(REPORT_SUM).alias(alias or name)


def _dispatch_month():
    return (F.col("shipment_dispatch_date_key") / 100).cast("int")


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def zone_delivery_revenue_from(fact: DataFrame) -> DataFrame:
    return fact.groupBy("lzn").agg(_sum("delivery_revenue"), F.count(F.lit(1)).alias("fact_rows"))


def zone_delivery_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivery revenue and fact rows per pricing zone (unmatched zone included)."""
    return zone_delivery_revenue_from(steps.revenue_fact(spark, root))


def monthly_revenue_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Main revenue lines per pricing zone and dispatch month (yyyyMM)."""
    fact = steps.revenue_fact(spark, root)
    return (fact.groupBy("lzn", _dispatch_month().alias("dispatch_month"))
            .agg(*[_sum(c) for c in ("forward_revenue", "rto_revenue", "cod_revenue",
                                     "first_mile_revenue", "handover_revenue_3pl")]))


SELLER_STATEMENT_LINES = (
    "delivery_revenue", "forward_revenue", "rto_revenue", "rvp_revenue", "cod_revenue",
    "pos_revenue", "risk_surcharge", "first_mile_revenue", "return_processing_charges",
    "replacement_discount", "handover_revenue_3pl",
)


def seller_revenue_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every charge line billed per seller, with the number of distinct shipments.

    The lines overlap (delivery is part of forward) and must not be added up.
    """
    fact = steps.revenue_fact(spark, root)
    return fact.groupBy("seller_id").agg(
        F.countDistinct("vendor_tracking_id").alias("shipments"),
        *[_sum(c) for c in SELLER_STATEMENT_LINES])


def top_sellers_by_forward_revenue(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` sellers by forward revenue, ranked 1..n (ties by seller id).

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of at most n rows per partition, so no task sees more than that.
    """
    fact = steps.revenue_fact(spark, root)
    totals = (fact.where(F.col("seller_id").isNotNull())
              .groupBy("seller_id").agg(_sum("forward_revenue"))
              .where(F.col("forward_revenue").isNotNull()))
    order = [F.col("forward_revenue").desc(), F.col("seller_id").asc()]
    best = totals.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "seller_id", "forward_revenue")


def carrier_revenue_split(spark: SparkSession, root: str) -> DataFrame:
    """Priced rows, distinct shipments and forward/handover charges per carrier."""
    charges = charge_columns()
    priced = steps.matched_shipments(spark, root).withColumns(
        {name: charges[name] for name in ("forward_revenue", "handover_revenue_3pl")})
    return priced.groupBy("shipment_carrier").agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.countDistinct("vendor_tracking_id").alias("shipments"),
        _sum("forward_revenue"), _sum("handover_revenue_3pl"))


def daily_dispatch_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and main revenue lines per dispatch day (yyyyMMdd)."""
    fact = steps.revenue_fact(spark, root)
    return fact.groupBy("shipment_dispatch_date_key").agg(
        F.count(F.lit(1)).alias("fact_rows"), _sum("forward_revenue"), _sum("cod_revenue"),
        _sum("handover_revenue_3pl"))


def cod_collection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cash and card-on-delivery fees per seller and dispatch month."""
    fact = steps.revenue_fact(spark, root)
    return fact.groupBy("seller_id", _dispatch_month().alias("dispatch_month")).agg(
        _sum("cod_revenue"), _sum("pos_revenue"),
        _count_if(F.col("cod_revenue").isNotNull() & (F.col("cod_revenue") != 0)).alias("cod_rows"))


def priority_uplift_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Priority revenue and its uplift over the forward rate per pricing zone."""
    fact = steps.revenue_fact(spark, root)
    return fact.groupBy("lzn").agg(
        _count_if(F.col("priority_shipment_revenue").isNotNull()
                  & (F.col("priority_shipment_revenue") != 0)).alias("priority_rows"),
        _sum("priority_shipment_revenue"), _sum("priority_shipment_incremental_revenue"))


def return_cost_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Return-related charges and the replacement discount per seller."""
    fact = steps.revenue_fact(spark, root)
    return fact.groupBy("seller_id").agg(
        *[_sum(c) for c in ("rto_revenue", "rvp_revenue", "return_processing_charges",
                            "replacement_discount")])


def first_mile_revenue_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and pickup revenue per seller-volume tier label."""
    fact = steps.revenue_fact(spark, root)
    return fact.groupBy("first_mile_revenue_flag").agg(
        F.count(F.lit(1)).alias("fact_rows"), _sum("first_mile_revenue"))


def air_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per pricing zone that flew, went by surface, or have no route."""
    fact = steps.revenue_fact(spark, root)
    air = F.col("air_flag")
    return fact.groupBy("lzn").agg(
        _count_if(air == 1).alias("air_rows"), _count_if(air == 0).alias("surface_rows"),
        _count_if(air.isNull()).alias("unrouted_rows"))


def sla_distribution_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct shipments per pricing zone and SLA day count."""
    zoned = steps.zoned_shipments(spark, root)
    return zoned.groupBy("pricing_zone", "sla").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("vendor_tracking_id").alias("shipments"))


def lane_volume_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct shipments per origin-state to destination-state lane."""
    zoned = steps.zoned_shipments(spark, root)
    return zoned.groupBy("source_state", "destination_state").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("vendor_tracking_id").alias("shipments"))


def first_mile_tier_daily(spark: SparkSession, root: str, low: int = 70, high: int = 300) -> DataFrame:
    """Each seller-day's volume with the tier label it gets and the tier it is charged."""
    vol = steps.seller_daily_volume(spark, root)
    n = F.col("no_of_daily_first_mile_shipments")
    return vol.select(
        "seller_id", "received_at_origin_facility_date", "no_of_daily_first_mile_shipments",
        F.when(n >= high, "GTE_300").when((n < high) & (n > low), "BW_70_300")
        .otherwise("LTE_70").alias("tier_label"),
        F.when(n > high, "rate_300").when((n < high) & (n > low), "rate_70_300")
        .otherwise("rate_70").alias("charged_tier"))
