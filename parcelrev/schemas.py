"""Declared schemas of the five revenue inputs, the event feed, and the fact table."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
CHARGE = T.DecimalType(24, 5)
CHARGE_SUM = T.DecimalType(34, 5)
REPORT_SUM = T.DecimalType(38, 5)


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHIPMENTS = _struct([
    ("vendor_tracking_id", S), ("merchant_reference_id", S), ("seller_id", S),
    ("shipment_current_status", S), ("payment_type", S), ("payment_mode", S),
    ("amount_collected", MONEY), ("seller_type", S), ("shipment_dg_flag", I),
    ("shipment_fragile_flag", I), ("shipment_priority_flag", S), ("service_tier", S),
    ("surface_mandatory_flag", I), ("shipment_type", S), ("reverse_shipment_type", S),
    ("fin_zone", S), ("lzn_flag", S), ("shipment_fa_flag", I), ("vendor_id", L),
    ("shipment_carrier", S), ("shipment_weight", D), ("sender_weight", D),
    ("system_weight", D), ("logistics_promise_datetime", TS),
    ("volumetric_weight_source", S), ("volumetric_weight", D), ("billable_weight", D),
    ("billable_weight_type", S), ("shipment_value", MONEY), ("cod_amount_to_collect", MONEY),
    ("shipment_charge", MONEY), ("source_address_pincode", S),
    ("destination_address_pincode", S), ("fsd_assigned_hub_id", L),
    ("reverse_pickup_hub_id", L), ("shipment_created_at_datetime", TS),
    ("shipment_dispatch_datetime", TS), ("vendor_dispatch_datetime", TS),
    ("shipment_first_received_at_datetime", TS), ("shipment_delivered_at_datetime", TS),
    ("received_at_origin_facility_datetime", TS), ("rto_create_datetime", TS),
    ("rto_complete_datetime", TS),
])

# The 22 shipment columns that influence revenue; everything else is carried but unused.
REVENUE_SHIPMENT_COLUMNS = (
    "vendor_tracking_id", "seller_id", "shipment_current_status", "payment_type",
    "payment_mode", "seller_type", "shipment_priority_flag", "shipment_type",
    "reverse_shipment_type", "fin_zone", "lzn_flag", "shipment_fa_flag", "shipment_carrier",
    "logistics_promise_datetime", "shipment_value", "source_address_pincode",
    "destination_address_pincode", "shipment_created_at_datetime",
    "shipment_dispatch_datetime", "shipment_first_received_at_datetime",
    "shipment_delivered_at_datetime", "received_at_origin_facility_datetime",
)

WEIGHT_PROFILES = _struct([
    ("vendor_tracking_id", S), ("shipment_dead_weight", D), ("volumetric_weight", D),
    ("profiled_at", TS),
])

SHIPMENT_ROUTES = _struct([
    ("vendor_tracking_id", S), ("shipment_carrier", S), ("number_of_air_hops", I),
])

GEO = _struct([("pincode", S), ("city", S), ("state", S), ("zone", S)])

RATE_COLUMNS = (
    "forward_rate", "rto_rate", "rvp_rate", "cod_collection_charge_lt_20k",
    "cod_collection_charge_gte_20k", "ndd_charge", "ndd_charge_air", "sdd_charge",
    "first_mile_rate_300", "first_mile_rate_70_300", "first_mile_rate_70",
)

RATE_CARD = _struct(
    [("lzn", S), ("rate_card_month", I), ("weight_bucket_min", L),
     ("min_promised_sla", I), ("max_promised_sla", I)]
    + [(name, MONEY) for name in RATE_COLUMNS]
)

SHIPMENT_EVENTS = _struct([
    ("event_id", L), ("vendor_tracking_id", S), ("event_status", S), ("hub_id", L),
    ("event_at", TS), ("ingested_at", TS), ("remarks", S),
])

INPUT_SCHEMAS = {
    "shipments": SHIPMENTS,
    "weight_profiles": WEIGHT_PROFILES,
    "shipment_routes": SHIPMENT_ROUTES,
    "geo": GEO,
    "rate_card": RATE_CARD,
    "shipment_events": SHIPMENT_EVENTS,
}

# The thirteen per-row charges, in the order the fact stores their sums.
CHARGE_COLUMNS = (
    "delivery_revenue", "forward_revenue", "rto_revenue", "cod_revenue",
    "priority_shipment_revenue", "priority_shipment_incremental_revenue",
    "rvp_revenue", "first_mile_revenue", "handover_revenue_3pl", "pos_revenue",
    "risk_surcharge", "return_processing_charges", "replacement_discount",
)

# The 21 grouping keys of the fact, in grouping order.
FACT_KEYS = (
    "vendor_tracking_id", "shipment_fa_flag", "seller_id", "lzn",
    "shipment_dispatch_date_key", "shipment_dispatch_time_key",
    "shipment_received_at_date_key", "shipment_received_at_time_key",
    "shipment_received_at_origin_facility_date_key",
    "shipment_received_at_origin_facility_time_key",
    "shipment_value", "billable_weight", "sla_bucket", "weight_bucket", "asp_bucket",
    "first_mile_revenue_flag", "source_pincode_key", "destination_pincode_key",
    "air_flag", "reverse_shipment_type", "lzn_flag",
)

# The 36 fact columns in stored (positional) order.
FACT_COLUMNS = (
    "vendor_tracking_id", "shipment_fa_flag", "seller_id", "lzn",
    "shipment_dispatch_date_key", "shipment_dispatch_time_key",
    "shipment_received_at_date_key", "shipment_received_at_time_key",
    "shipment_received_at_origin_facility_date_key",
    "shipment_received_at_origin_facility_time_key",
    "shipment_value", "billable_weight", "sla_bucket", "weight_bucket",
    "delivery_revenue", "forward_revenue", "rto_revenue", "cod_revenue",
    "priority_shipment_revenue", "priority_shipment_incremental_revenue", "vas_revenue",
    "rvp_revenue", "first_mile_revenue", "handover_revenue_3pl", "pos_revenue",
    "asp_bucket", "risk_surcharge", "rto_revenue_total", "first_mile_revenue_flag",
    "source_pincode_key", "destination_pincode_key", "air_flag", "reverse_shipment_type",
    "lzn_flag", "return_processing_charges", "replacement_discount",
)

FACT_KEY_TYPES = {
    "vendor_tracking_id": S, "shipment_fa_flag": I, "seller_id": S, "lzn": S,
    "shipment_dispatch_date_key": I, "shipment_dispatch_time_key": I,
    "shipment_received_at_date_key": I, "shipment_received_at_time_key": I,
    "shipment_received_at_origin_facility_date_key": I,
    "shipment_received_at_origin_facility_time_key": I,
    "shipment_value": MONEY, "billable_weight": D, "sla_bucket": S, "weight_bucket": S,
    "asp_bucket": S, "first_mile_revenue_flag": S, "source_pincode_key": S,
    "destination_pincode_key": S, "air_flag": I, "reverse_shipment_type": S, "lzn_flag": S,
}

FACT_SCHEMA = T.StructType([
    T.StructField(name, FACT_KEY_TYPES.get(name, CHARGE_SUM), True) for name in FACT_COLUMNS
])
