"""Plain-SQL statements (DuckDB dialect) of what single steps and reports return.

The tests compare each query with its statement, run over the input tables registered
as views under their own names. The pricing itself has no statement; its tests are
shipments priced by hand.
"""

from __future__ import annotations

ELIGIBLE = """
    SELECT * FROM shipments
    WHERE length(vendor_tracking_id) > 5 AND shipment_carrier IN ('3PL', 'FSD')
      AND vendor_tracking_id <> 'not_assigned'
"""
START = "coalesce(shipment_dispatch_datetime, shipment_first_received_at_datetime, shipment_created_at_datetime)"
END = "coalesce(shipment_delivered_at_datetime, logistics_promise_datetime)"
SLA = (f"CAST(CASE WHEN date_diff('day', CAST({START} AS DATE), CAST({END} AS DATE)) < 0 THEN 3 "
       f"ELSE date_diff('day', CAST({START} AS DATE), CAST({END} AS DATE)) END AS INTEGER)")
PROFILED = ("CASE WHEN shipment_dead_weight > volumetric_weight THEN shipment_dead_weight "
            "ELSE volumetric_weight END")
GRAMS = ("CAST(CASE WHEN pw IS NULL OR pw = 0 THEN CASE WHEN substr(e.vendor_tracking_id, 1, 3) = 'FMP' "
         "THEN 850 ELSE 1400 END WHEN pw <= 15000 THEN pw ELSE 10000 END AS DOUBLE)")


SCAN_SOURCE_SQL = """
SELECT vendor_tracking_id, seller_id, shipment_current_status, payment_type, payment_mode,
       seller_type, shipment_priority_flag, shipment_type, reverse_shipment_type, fin_zone,
       lzn_flag, shipment_fa_flag, shipment_carrier, logistics_promise_datetime, shipment_value,
       source_address_pincode, destination_address_pincode, shipment_created_at_datetime,
       shipment_dispatch_datetime, shipment_first_received_at_datetime,
       shipment_delivered_at_datetime, received_at_origin_facility_datetime
FROM shipments
"""

ELIGIBLE_SHIPMENTS_SQL = f"""
SELECT vendor_tracking_id, seller_id, shipment_carrier, shipment_type FROM ({ELIGIBLE})
"""

PROFILED_WEIGHT_SQL = f"SELECT vendor_tracking_id, {PROFILED} AS profiled_weight FROM weight_profiles"

AIR_FLAG_SQL = """
SELECT vendor_tracking_id, CASE WHEN number_of_air_hops > 0 THEN 1 ELSE 0 END AS air_flag
FROM shipment_routes WHERE shipment_carrier = 'FSD'
"""

BILLING_MONTH_SQL = f"SELECT vendor_tracking_id, CAST(month({START}) AS INTEGER) AS actual_month FROM shipments"

SLA_DAYS_SQL = f"SELECT vendor_tracking_id, {SLA} AS sla FROM shipments"

SLA_BUCKET_SQL = f"""
SELECT vendor_tracking_id, sla, CASE WHEN sla < 4 THEN '<= 3 Days' ELSE '> 3 Days' END AS sla_bucket
FROM (SELECT vendor_tracking_id, {SLA} AS sla FROM shipments)
"""

VALUE_BAND_SQL = """
SELECT vendor_tracking_id, shipment_value,
       CASE WHEN shipment_value > 20000 THEN 'ASP>20K' WHEN shipment_value > 15000 THEN 'ASP_15K_to_20K'
            WHEN shipment_value > 10000 THEN 'ASP_10K_to_15K' WHEN shipment_value > 5000 THEN 'ASP_5K_to_10K'
            ELSE 'ASP<5K' END AS asp_bucket
FROM shipments
"""

_WEIGHED = f"""
SELECT e.vendor_tracking_id, p.pw, {GRAMS} AS grams
FROM ({ELIGIBLE}) e
LEFT JOIN (SELECT vendor_tracking_id, {PROFILED} AS pw FROM weight_profiles) p
       ON p.vendor_tracking_id = e.vendor_tracking_id
"""

BILLABLE_WEIGHT_SQL = f"""
SELECT vendor_tracking_id, grams AS billable_weight_grams, grams / 1000 AS billable_weight FROM ({_WEIGHED})
"""

WEIGHT_SLAB_SQL = f"""
SELECT vendor_tracking_id, CAST(floor(grams / 500) AS BIGINT) * 500 AS weight_bucket_min,
       CAST(CAST(floor(grams / 500) AS BIGINT) * 500 AS VARCHAR) || '-'
       || CAST(CAST(floor(grams / 500) AS BIGINT) * 500 + 500 AS VARCHAR) AS weight_bucket
FROM ({_WEIGHED})
"""

ATTACH_WEIGHT_SQL = f"SELECT vendor_tracking_id, pw AS profiled_weight FROM ({_WEIGHED})"

ATTACH_AIR_FLAG_SQL = f"""
SELECT e.vendor_tracking_id, e.shipment_carrier, h.air_flag
FROM ({ELIGIBLE}) e LEFT JOIN ({AIR_FLAG_SQL}) h ON h.vendor_tracking_id = e.vendor_tracking_id
"""

_DEST_KEY = "CASE WHEN e.shipment_type = 'rvp' THEN e.source_address_pincode ELSE e.destination_address_pincode END"
_SRC_KEY = "CASE WHEN e.shipment_type = 'rvp' THEN e.destination_address_pincode ELSE e.source_address_pincode END"

ATTACH_DESTINATION_GEO_SQL = f"""
SELECT e.vendor_tracking_id, e.shipment_type, u.pincode AS destination_pincode,
       u.city AS destination_city, u.state AS destination_state, u.zone AS destination_zone
FROM ({ELIGIBLE}) e LEFT JOIN geo u ON {_DEST_KEY} = u.pincode
"""

ATTACH_SOURCE_GEO_SQL = f"""
SELECT e.vendor_tracking_id, e.shipment_type, v.pincode AS source_pincode,
       v.city AS source_city, v.state AS source_state
FROM ({ELIGIBLE}) e LEFT JOIN geo v ON {_SRC_KEY} = v.pincode
"""

_ZONED = f"""
SELECT e.vendor_tracking_id, v.city AS source_city, u.city AS destination_city,
       u.state AS destination_state, u.zone AS destination_zone, v.state AS source_state, {SLA} AS sla,
       e.fin_zone, e.lzn_flag
FROM ({ELIGIBLE}) e
LEFT JOIN geo u ON {_DEST_KEY} = u.pincode
LEFT JOIN geo v ON {_SRC_KEY} = v.pincode
"""
LANE_VOLUME_MATRIX_SQL = f"""
SELECT source_state, destination_state, count(*) AS rows, count(DISTINCT vendor_tracking_id) AS shipments
FROM ({_ZONED}) GROUP BY 1, 2
"""

SELLER_DAILY_VOLUME_SQL = """
SELECT seller_id, CAST(received_at_origin_facility_datetime AS DATE) AS received_at_origin_facility_date,
       count(vendor_tracking_id) AS no_of_daily_first_mile_shipments
FROM shipments WHERE seller_type = 'Non-FA' AND shipment_carrier = 'FSD'
GROUP BY 1, 2
"""

ATTACH_SELLER_VOLUME_SQL = f"""
SELECT e.vendor_tracking_id, e.seller_id,
       CAST(e.received_at_origin_facility_datetime AS DATE) AS received_at_origin_facility_date,
       z.no_of_daily_first_mile_shipments
FROM ({ELIGIBLE}) e
LEFT JOIN ({SELLER_DAILY_VOLUME_SQL}) z
       ON z.seller_id = e.seller_id
      AND z.received_at_origin_facility_date = CAST(e.received_at_origin_facility_datetime AS DATE)
"""

FIRST_MILE_TIER_DAILY_SQL = f"""
SELECT *, CASE WHEN no_of_daily_first_mile_shipments >= 300 THEN 'GTE_300'
               WHEN no_of_daily_first_mile_shipments > 70 THEN 'BW_70_300' ELSE 'LTE_70' END AS tier_label,
          CASE WHEN no_of_daily_first_mile_shipments > 300 THEN 'rate_300'
               WHEN no_of_daily_first_mile_shipments < 300 AND no_of_daily_first_mile_shipments > 70
                   THEN 'rate_70_300' ELSE 'rate_70' END AS charged_tier
FROM ({SELLER_DAILY_VOLUME_SQL})
"""

LATEST_WEIGHT_PROFILE_SQL = """
SELECT vendor_tracking_id, shipment_dead_weight, volumetric_weight, profiled_at, measurements
FROM (SELECT *, row_number() OVER (PARTITION BY vendor_tracking_id
                                   ORDER BY profiled_at DESC NULLS LAST, shipment_dead_weight DESC NULLS LAST,
                                            volumetric_weight DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY vendor_tracking_id) AS measurements
      FROM weight_profiles)
WHERE rn = 1
"""

ASSIGN_DATE_KEYS_SQL = """
SELECT vendor_tracking_id,
  CAST(year(shipment_dispatch_datetime) * 10000 + month(shipment_dispatch_datetime) * 100 + day(shipment_dispatch_datetime) AS INTEGER) AS shipment_dispatch_date_key,
  CAST(year(shipment_first_received_at_datetime) * 10000 + month(shipment_first_received_at_datetime) * 100 + day(shipment_first_received_at_datetime) AS INTEGER) AS shipment_received_at_date_key,
  CAST(year(received_at_origin_facility_datetime) * 10000 + month(received_at_origin_facility_datetime) * 100 + day(received_at_origin_facility_datetime) AS INTEGER) AS shipment_received_at_origin_facility_date_key
FROM shipments
"""

ASSIGN_TIME_KEYS_SQL = """
SELECT vendor_tracking_id,
  CAST(hour(shipment_dispatch_datetime) * 100 + minute(shipment_dispatch_datetime) AS INTEGER) AS shipment_dispatch_time_key,
  CAST(hour(shipment_first_received_at_datetime) * 100 + minute(shipment_first_received_at_datetime) AS INTEGER) AS shipment_received_at_time_key,
  CAST(hour(received_at_origin_facility_datetime) * 100 + minute(received_at_origin_facility_datetime) AS INTEGER) AS shipment_received_at_origin_facility_time_key
FROM shipments
"""

ASSIGN_SURROGATE_KEYS_SQL = "SELECT pincode, md5('pincode:' || pincode) AS pincode_key FROM geo"


def _sum(c: str) -> str:
    return f"CAST(sum({c}) AS DECIMAL(38, 5)) AS {c}"


# Over the input tables alone.
ORACLE_SQL = {
    "scan_source": SCAN_SOURCE_SQL,
    "assign_date_keys": ASSIGN_DATE_KEYS_SQL,
    "assign_time_keys": ASSIGN_TIME_KEYS_SQL,
    "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
    "eligible_shipments": ELIGIBLE_SHIPMENTS_SQL,
    "profiled_weight": PROFILED_WEIGHT_SQL,
    "air_flag": AIR_FLAG_SQL,
    "billing_month": BILLING_MONTH_SQL,
    "sla_days": SLA_DAYS_SQL,
    "billable_weight": BILLABLE_WEIGHT_SQL,
    "weight_slab": WEIGHT_SLAB_SQL,
    "value_band": VALUE_BAND_SQL,
    "sla_bucket": SLA_BUCKET_SQL,
    "attach_weight": ATTACH_WEIGHT_SQL,
    "attach_air_flag": ATTACH_AIR_FLAG_SQL,
    "attach_destination_geo": ATTACH_DESTINATION_GEO_SQL,
    "attach_source_geo": ATTACH_SOURCE_GEO_SQL,
    "seller_daily_volume": SELLER_DAILY_VOLUME_SQL,
    "attach_seller_volume": ATTACH_SELLER_VOLUME_SQL,
    "latest_weight_profile": LATEST_WEIGHT_PROFILE_SQL,
    "lane_volume_matrix": LANE_VOLUME_MATRIX_SQL,
    "first_mile_tier_daily": FIRST_MILE_TIER_DAILY_SQL,
    "shipment_validation_report": """
        SELECT reason, count(*) AS rows FROM (
          SELECT CASE WHEN vendor_tracking_id IS NULL THEN 'null_tracking_id'
                      WHEN length(vendor_tracking_id) <= 5 THEN 'short_tracking_id'
                      WHEN vendor_tracking_id = 'not_assigned' THEN 'not_assigned'
                      WHEN shipment_carrier IS NULL THEN 'null_carrier'
                      WHEN shipment_carrier NOT IN ('FSD', '3PL') THEN 'other_carrier'
                      ELSE 'eligible' END AS reason
          FROM shipments) GROUP BY reason""",
    "duplicate_shipment_report": """
        SELECT vendor_tracking_id, count(*) AS rows,
               count(DISTINCT shipments) AS distinct_rows,
               count(DISTINCT shipment_current_status) AS statuses
        FROM shipments WHERE vendor_tracking_id IS NOT NULL
        GROUP BY vendor_tracking_id HAVING count(*) > 1""",
    "geo_integrity": """
        SELECT pincode, count(*) AS geo_rows, count(DISTINCT geo) AS distinct_rows,
               count(DISTINCT city) AS cities,
               count(*) FILTER (WHERE city IS NULL OR state IS NULL OR zone IS NULL) AS null_rows
        FROM geo GROUP BY pincode
        HAVING count(*) > 1 OR count(*) FILTER (WHERE city IS NULL OR state IS NULL OR zone IS NULL) > 0""",
    "seller_class_mismatch_report": f"""
        SELECT seller_id, count(*) AS own_rows,
               count(*) FILTER (WHERE seller_type = 'Non-FA' AND shipment_fa_flag IS DISTINCT FROM 0) AS type_only_rows,
               count(*) FILTER (WHERE shipment_fa_flag = 0 AND seller_type IS DISTINCT FROM 'Non-FA') AS flag_only_rows,
               count(*) FILTER (WHERE (seller_type = 'Non-FA') IS DISTINCT FROM (shipment_fa_flag = 0)
                                  AND (seller_type = 'Non-FA' OR shipment_fa_flag = 0)) AS mismatched_rows
        FROM ({ELIGIBLE}) WHERE shipment_carrier = 'FSD'
        GROUP BY seller_id
        HAVING count(*) FILTER (WHERE (seller_type = 'Non-FA') IS DISTINCT FROM (shipment_fa_flag = 0)
                                  AND (seller_type = 'Non-FA' OR shipment_fa_flag = 0)) > 0""",
    "weight_discrepancy_by_seller": f"""
        SELECT e.seller_id, count(*) AS compared_rows, sum(e.shipment_weight) AS declared_weight,
               sum(p.pw) AS profiled_weight,
               count(*) FILTER (WHERE p.pw > e.shipment_weight) AS under_declared_rows
        FROM ({ELIGIBLE}) e
        JOIN (SELECT vendor_tracking_id, {PROFILED} AS pw FROM weight_profiles) p
          ON p.vendor_tracking_id = e.vendor_tracking_id
        WHERE e.shipment_weight IS NOT NULL AND p.pw IS NOT NULL
        GROUP BY e.seller_id""",
}

# Over the input tables and a view ``fact`` that holds the revenue fact.
FACT_SQL = {
    "revenue_fact_by_dispatch_month": "SELECT *, CAST(shipment_dispatch_date_key // 100 AS INTEGER) AS dispatch_month FROM fact",
    # Over the view ``zones``, every eligible row with its pricing zone and transit time.
    "sla_distribution_by_zone": "SELECT pricing_zone, sla, count(*) AS rows, count(DISTINCT vendor_tracking_id) AS shipments FROM zones GROUP BY 1, 2",
    "zone_delivery_revenue": f"SELECT lzn, {_sum('delivery_revenue')}, count(*) AS fact_rows FROM fact GROUP BY lzn",
    "monthly_revenue_by_zone": ("SELECT lzn, CAST(shipment_dispatch_date_key // 100 AS INTEGER) AS dispatch_month, "
        + ", ".join(_sum(c) for c in ("forward_revenue", "rto_revenue", "cod_revenue",
                                      "first_mile_revenue", "handover_revenue_3pl"))
        + " FROM fact GROUP BY 1, 2"),
    "seller_revenue_statement": ("SELECT seller_id, count(DISTINCT vendor_tracking_id) AS shipments, "
        + ", ".join(_sum(c) for c in (
            "delivery_revenue", "forward_revenue", "rto_revenue", "rvp_revenue", "cod_revenue",
            "pos_revenue", "risk_surcharge", "first_mile_revenue", "return_processing_charges",
            "replacement_discount", "handover_revenue_3pl"))
        + " FROM fact GROUP BY seller_id"),
    "top_sellers_by_forward_revenue": """
        SELECT CAST(row_number() OVER (ORDER BY forward_revenue DESC, seller_id) AS INTEGER) AS rank,
               seller_id, forward_revenue
        FROM (SELECT seller_id, CAST(sum(forward_revenue) AS DECIMAL(38, 5)) AS forward_revenue
              FROM fact WHERE seller_id IS NOT NULL GROUP BY seller_id)
        WHERE forward_revenue IS NOT NULL
        ORDER BY forward_revenue DESC, seller_id LIMIT 20""",
    "daily_dispatch_revenue": (f"SELECT shipment_dispatch_date_key, count(*) AS fact_rows, {_sum('forward_revenue')}, "
        f"{_sum('cod_revenue')}, {_sum('handover_revenue_3pl')} FROM fact GROUP BY 1"),
    "cod_collection_summary": ("SELECT seller_id, CAST(shipment_dispatch_date_key // 100 AS INTEGER) AS dispatch_month, "
        f"{_sum('cod_revenue')}, {_sum('pos_revenue')}, "
        "count(*) FILTER (WHERE cod_revenue IS NOT NULL AND cod_revenue <> 0) AS cod_rows "
        "FROM fact GROUP BY 1, 2"),
    "priority_uplift_by_zone": ("SELECT lzn, count(*) FILTER (WHERE priority_shipment_revenue IS NOT NULL "
        "AND priority_shipment_revenue <> 0) AS priority_rows, "
        f"{_sum('priority_shipment_revenue')}, {_sum('priority_shipment_incremental_revenue')} "
        "FROM fact GROUP BY lzn"),
    "return_cost_by_seller": ("SELECT seller_id, " + ", ".join(_sum(c) for c in (
            "rto_revenue", "rvp_revenue", "return_processing_charges", "replacement_discount"))
        + " FROM fact GROUP BY seller_id"),
    "first_mile_revenue_by_tier": (f"SELECT first_mile_revenue_flag, count(*) AS fact_rows, {_sum('first_mile_revenue')} "
        "FROM fact GROUP BY 1"),
    "air_share_by_zone": ("SELECT lzn, count(*) FILTER (WHERE air_flag = 1) AS air_rows, "
        "count(*) FILTER (WHERE air_flag = 0) AS surface_rows, "
        "count(*) FILTER (WHERE air_flag IS NULL) AS unrouted_rows FROM fact GROUP BY lzn"),
    "fact_fanout_audit": f"""
        SELECT f.vendor_tracking_id, f.fact_rows, coalesce(e.eligible_rows, 0) AS eligible_rows, f.flags, f.lzns
        FROM (SELECT vendor_tracking_id, count(*) AS fact_rows,
                     count(DISTINCT first_mile_revenue_flag) AS flags, count(DISTINCT lzn) AS lzns
              FROM fact GROUP BY 1 HAVING count(*) > 1) f
        LEFT JOIN (SELECT vendor_tracking_id, count(*) AS eligible_rows FROM ({ELIGIBLE}) GROUP BY 1) e
               ON e.vendor_tracking_id = f.vendor_tracking_id""",
}

_EVENTS_ONCE = """
SELECT event_id, vendor_tracking_id, event_status, hub_id, event_at, ingested_at, remarks
FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS copy_no FROM shipment_events)
WHERE copy_no = 1
"""

ORACLE_SQL.update({
    "shipment_events_dedup_stream": _EVENTS_ONCE,
    "hub_hourly_event_counts_stream": f"""
        SELECT hub_id, date_trunc('hour', event_at) AS window_start, count(*) AS events,
               count(*) FILTER (WHERE lower(trim(event_status)) = 'delivered') AS delivered_events
        FROM ({_EVENTS_ONCE}) GROUP BY 1, 2""",
    "late_event_quarantine": f"""
        SELECT event_id, vendor_tracking_id, event_at, ingested_at,
               (epoch_us(ingested_at) - epoch_us(event_at)) // 1000000 AS lateness_seconds
        FROM ({_EVENTS_ONCE}) WHERE ingested_at > event_at + INTERVAL 24 HOURS""",
    "shipment_current_status": f"""
        SELECT vendor_tracking_id, event_status AS current_status, event_at AS status_at, hub_id, events
        FROM (SELECT *, row_number() OVER (PARTITION BY vendor_tracking_id
                                           ORDER BY event_at DESC, ingested_at DESC, event_id DESC) AS rn,
                     count(*) OVER (PARTITION BY vendor_tracking_id) AS events
              FROM ({_EVENTS_ONCE}))
        WHERE rn = 1""",
    "seller_daily_volume_stream": SELLER_DAILY_VOLUME_SQL,
})
