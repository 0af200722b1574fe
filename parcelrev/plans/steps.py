"""Each step of the revenue job as a runnable query over a folder of input tables.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet folder
per input table, and returns a lazy DataFrame. They expose the intermediate
tables of the job so that each rule can be inspected, tested and reused on its
own; :mod:`parcelrev.plans.revenue` composes the same operators into the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrev.functions import attributes as A
from parcelrev.functions import keys as K
from parcelrev.functions.charges import charge_columns
from parcelrev.operators import enrich as E
from parcelrev.operators import shipments as S
from parcelrev.operators.fact import priced_with_keys, rto_revenue_total_term, vas_revenue_term
from parcelrev.plans.revenue import enriched_shipments, load_inputs, matched_parts, priced_rows
from parcelrev.plans.revenue import revenue_fact as fact_of_inputs
from parcelrev.schemas import CHARGE_SUM, FACT_KEYS
from parcelrev.sources.tables import read_input, revenue_shipments

PRICED_ROW_COLUMNS = ("vendor_tracking_id", "lzn", "min_promised_sla", "max_promised_sla")


def scan_source(spark: SparkSession, root: str) -> DataFrame:
    """The raw shipment rows, schema-checked, with the 22 revenue columns."""
    return revenue_shipments(spark, root)


def eligible_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows the revenue job prices."""
    df = S.eligible_shipments(revenue_shipments(spark, root))
    return df.select("vendor_tracking_id", "seller_id", "shipment_carrier", "shipment_type")


def profiled_weight(spark: SparkSession, root: str) -> DataFrame:
    """Profiled weight of every parcel measurement."""
    return S.profiled_weight(read_input(spark, root, "weight_profiles"))


def air_flag(spark: SparkSession, root: str) -> DataFrame:
    """Air flag of every own-network route row."""
    return S.air_flag(read_input(spark, root, "shipment_routes"))


def billing_month(spark: SparkSession, root: str) -> DataFrame:
    """Billing month (no year) of every shipment row."""
    return revenue_shipments(spark, root).select(
        "vendor_tracking_id", A.billing_month().alias("actual_month"))


def sla_days(spark: SparkSession, root: str) -> DataFrame:
    """Transit time in calendar days of every shipment row."""
    return revenue_shipments(spark, root).select("vendor_tracking_id", A.sla_days().alias("sla"))


def value_band(spark: SparkSession, root: str) -> DataFrame:
    """Selling-price band of every shipment row."""
    return revenue_shipments(spark, root).select(
        "vendor_tracking_id", "shipment_value", A.value_band().alias("asp_bucket"))


def sla_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Transit-time label of every shipment row."""
    return (revenue_shipments(spark, root)
            .select("vendor_tracking_id", A.sla_days().alias("sla"))
            .withColumn("sla_bucket", A.sla_bucket()))


def _weighted_eligible(spark: SparkSession, root: str) -> DataFrame:
    df = E.attach_weight(S.eligible_shipments(revenue_shipments(spark, root)),
                         read_input(spark, root, "weight_profiles"))
    return df.withColumn("billable_weight_grams", A.billable_grams())


def billable_weight(spark: SparkSession, root: str) -> DataFrame:
    """Billed weight in grams and kilograms of every eligible row and matching profile."""
    return _weighted_eligible(spark, root).select(
        "vendor_tracking_id", "billable_weight_grams",
        (F.col("billable_weight_grams") / 1000).alias("billable_weight"))


def weight_slab(spark: SparkSession, root: str) -> DataFrame:
    """500-gram rate slab and its label for every eligible row and matching profile."""
    return (_weighted_eligible(spark, root)
            .withColumn("weight_bucket_min", A.slab_min())
            .select("vendor_tracking_id", "weight_bucket_min",
                    A.slab_label().alias("weight_bucket")))


def attach_weight(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows with their profiled weights (one row per matching profile)."""
    return _weighted_eligible(spark, root).select("vendor_tracking_id", "profiled_weight")


def attach_air_flag(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows with the air flag of their own-network routes."""
    df = E.attach_air_flag(S.eligible_shipments(revenue_shipments(spark, root)),
                           read_input(spark, root, "shipment_routes"))
    return df.select("vendor_tracking_id", "shipment_carrier", "air_flag")


def attach_destination_geo(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows with delivery-side geography (pickup side for reverse pickups)."""
    df = E.attach_destination_geo(S.eligible_shipments(revenue_shipments(spark, root)),
                                  read_input(spark, root, "geo"))
    return df.select("vendor_tracking_id", "shipment_type", "destination_pincode",
                     "destination_city", "destination_state", "destination_zone")


def attach_source_geo(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows with origin-side geography (delivery side for reverse pickups)."""
    df = E.attach_source_geo(S.eligible_shipments(revenue_shipments(spark, root)),
                             read_input(spark, root, "geo"))
    return df.select("vendor_tracking_id", "shipment_type", "source_pincode",
                     "source_city", "source_state")


def zoned_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows with both geographies, transit time and pricing zone."""
    geo = read_input(spark, root, "geo")
    df = S.eligible_shipments(revenue_shipments(spark, root))
    df = E.attach_source_geo(E.attach_destination_geo(df, geo), geo)
    return df.withColumn("sla", A.sla_days()).withColumn("pricing_zone", A.pricing_zone())


def pricing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Pricing zone of every eligible row and geography match."""
    return zoned_shipments(spark, root).select(
        "vendor_tracking_id", "source_city", "destination_city", "destination_state",
        "destination_zone", "sla", "pricing_zone")


def matched_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Enriched eligible rows matched to every card row of their zone, month and slab."""
    inputs = load_inputs(spark, root)
    return E.match_rate_card(enriched_shipments(inputs, with_volume=False), inputs.rate_card)


def match_rate_card(spark: SparkSession, root: str) -> DataFrame:
    """The priced rows: shipment rows with the matched card row's keys and forward rate."""
    return matched_shipments(spark, root).select(
        "vendor_tracking_id", "pricing_zone", "actual_month", "weight_bucket_min", "lzn",
        "min_promised_sla", "max_promised_sla", "forward_rate")


def seller_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """First-mile volume per pickup seller and origin-facility day, from the raw table."""
    return E.seller_daily_volume(revenue_shipments(spark, root))


def attach_seller_volume(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows with their seller-day first-mile volume."""
    raw = revenue_shipments(spark, root)
    rows = S.eligible_shipments(raw).withColumn("_row", F.monotonically_increasing_id())
    df = E.attach_seller_volume(rows, E.seller_day_stats(raw)).drop("_row")
    return df.select("vendor_tracking_id", "seller_id", "received_at_origin_facility_date",
                     "no_of_daily_first_mile_shipments")


def latest_weight_profile(spark: SparkSession, root: str) -> DataFrame:
    """One current measurement per tracking id."""
    return S.latest_weight_profile(read_input(spark, root, "weight_profiles"))


def priced(spark: SparkSession, root: str) -> DataFrame:
    """All priced rows with charges and fact keys."""
    return priced_rows(load_inputs(spark, root))


def _charge(name: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        if name.startswith("first_mile"):
            return priced(spark, root).select(*PRICED_ROW_COLUMNS, name)
        # The other charges don't depend on the seller's daily volume, so it is not joined.
        return matched_shipments(spark, root).select(*PRICED_ROW_COLUMNS, charge_columns()[name].alias(name))
    query.__name__ = name
    query.__doc__ = f"Per priced row: the {name.replace('_', ' ')} charge."
    return query


delivery_revenue = _charge("delivery_revenue")
forward_revenue = _charge("forward_revenue")
rto_revenue = _charge("rto_revenue")
rvp_revenue = _charge("rvp_revenue")
return_processing_charges = _charge("return_processing_charges")
replacement_discount = _charge("replacement_discount")
cod_revenue = _charge("cod_revenue")
pos_revenue = _charge("pos_revenue")
risk_surcharge = _charge("risk_surcharge")
priority_shipment_revenue = _charge("priority_shipment_revenue")
priority_shipment_incremental_revenue = _charge("priority_shipment_incremental_revenue")
first_mile_revenue = _charge("first_mile_revenue")
first_mile_revenue_flag = _charge("first_mile_revenue_flag")
handover_revenue_3pl = _charge("handover_revenue_3pl")


def _composite(name: str, term):
    def query(spark: SparkSession, root: str) -> DataFrame:
        # Both parts are rolled up on their own, as no tracking id is in both.
        normal, heavy = (priced_with_keys(part).groupBy(*FACT_KEYS).agg(F.sum(term()).cast(CHARGE_SUM).alias(name))
                         for part in matched_parts(load_inputs(spark, root)))
        return normal.unionByName(heavy)
    query.__name__ = name
    return query


def vas_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per fact group: the sum of per-row priority plus COD revenue."""
    return _composite("vas_revenue", vas_revenue_term)(spark, root)


def rto_revenue_total(spark: SparkSession, root: str) -> DataFrame:
    """Per fact group: the sum of per-row forward plus RTO plus priority revenue."""
    return _composite("rto_revenue_total", rto_revenue_total_term)(spark, root)


def rollup(spark: SparkSession, root: str) -> DataFrame:
    """Priced rows grouped by the 21 fact keys with the charges summed."""
    return fact_of_inputs(load_inputs(spark, root))


def revenue_fact(spark: SparkSession, root: str) -> DataFrame:
    """The 36-column revenue fact over the whole input."""
    return fact_of_inputs(load_inputs(spark, root))


def _timestamps(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "shipments", [
        "vendor_tracking_id", "shipment_dispatch_datetime",
        "shipment_first_received_at_datetime", "received_at_origin_facility_datetime"])


def assign_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date keys of the dispatch, first-received and origin-facility times."""
    return _timestamps(spark, root).select(
        "vendor_tracking_id",
        K.date_key("shipment_dispatch_datetime").alias("shipment_dispatch_date_key"),
        K.date_key("shipment_first_received_at_datetime").alias("shipment_received_at_date_key"),
        K.date_key("received_at_origin_facility_datetime").alias(
            "shipment_received_at_origin_facility_date_key"))


def assign_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Minute-of-day keys of the dispatch, first-received and origin-facility times."""
    return _timestamps(spark, root).select(
        "vendor_tracking_id",
        K.time_key("shipment_dispatch_datetime").alias("shipment_dispatch_time_key"),
        K.time_key("shipment_first_received_at_datetime").alias("shipment_received_at_time_key"),
        K.time_key("received_at_origin_facility_datetime").alias(
            "shipment_received_at_origin_facility_time_key"))


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate key of every postal code of the geography dimension."""
    return read_input(spark, root, "geo").select(
        "pincode", K.surrogate_key("pincode", "pincode").alias("pincode_key"))

