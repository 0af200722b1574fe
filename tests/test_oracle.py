"""Every query with a SQL statement of its result matches DuckDB running that statement."""

import pytest

from compare import assert_same_multiset, data_root, duck, rows_of
from parcelrev.plans import outputs, quality, reports, steps
from parcelrev.plans.oracle import FACT_SQL, ORACLE_SQL

QUERIES = {
    **{name: getattr(steps, name) for name in (
        "scan_source", "assign_date_keys",
        "assign_time_keys", "assign_surrogate_keys", "eligible_shipments", "profiled_weight",
        "air_flag", "billing_month", "sla_days", "billable_weight", "weight_slab", "value_band",
        "sla_bucket", "attach_weight", "attach_air_flag", "attach_destination_geo",
        "attach_source_geo", "seller_daily_volume", "attach_seller_volume", "latest_weight_profile")},
    "revenue_fact_by_dispatch_month": outputs.revenue_fact_by_dispatch_month,
    **{name: getattr(reports, name) for name in (
        "zone_delivery_revenue", "monthly_revenue_by_zone", "seller_revenue_statement",
        "top_sellers_by_forward_revenue", "daily_dispatch_revenue",
        "cod_collection_summary", "priority_uplift_by_zone", "return_cost_by_seller",
        "first_mile_revenue_by_tier", "air_share_by_zone", "sla_distribution_by_zone",
        "lane_volume_matrix", "first_mile_tier_daily")},
    **{name: getattr(quality, name) for name in (
        "shipment_validation_report", "duplicate_shipment_report", "geo_integrity",
        "fact_fanout_audit", "weight_discrepancy_by_seller", "seller_class_mismatch_report")},
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, tmp_path_factory):
    """A folder of tables, with the revenue fact over them as the view ``fact`` and their pricing zones as ``zones``."""
    root = data_root(request.param)
    fact = str(tmp_path_factory.mktemp("fact") / "fact.parquet")
    steps.revenue_fact(spark, root).write.parquet(fact)
    zones = str(tmp_path_factory.mktemp("zones") / "zones.parquet")
    steps.pricing_zone(spark, root).write.parquet(zones)
    return root, {"fact": f"{fact}/*.parquet", "zones": f"{zones}/*.parquet"}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, name, tables):
    root, views = tables
    df = QUERIES[name](spark, root)
    cols, expected = duck(root, {**ORACLE_SQL, **FACT_SQL}[name], views)
    assert cols == df.columns
    assert_same_multiset(rows_of(df), expected)
