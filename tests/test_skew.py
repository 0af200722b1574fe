"""Hot seller-days and hot tracking ids are salted across tasks without changing any result."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_multiset, data_root, rows_of
from parcelrev.operators import enrich as E
from parcelrev.operators.fact import priced_with_keys, rollup_fact
from parcelrev.operators.shipments import eligible_shipments
from parcelrev.plans.revenue import (enriched_parts, enriched_shipments, load_inputs, priced_rows,
                                     revenue_fact)
from parcelrev.sources.tables import revenue_shipments


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_salted_volume_join_equals_plain_join(spark, sf):
    raw = revenue_shipments(spark, data_root(sf))
    stats = E.seller_day_stats(raw)
    hot_days = stats.where(F.col("eligible_rows") > 3).count()
    assert hot_days > 0
    plain = E.attach_seller_volume(eligible_shipments(raw), stats, rows_per_task=10**12)
    salted = E.attach_seller_volume(eligible_shipments(raw), stats, rows_per_task=3)
    assert_same_multiset(rows_of(salted.select(*plain.columns)), rows_of(plain))


def test_salted_fact_equals_plain_fact(spark):
    inputs = load_inputs(spark, data_root("sf0.01"))
    plain = rollup_fact(priced_rows(inputs))
    salted_rows = E.match_rate_card(enriched_shipments(inputs, rows_per_task=5), inputs.rate_card)
    salted = rollup_fact(priced_with_keys(salted_rows))
    assert_same_multiset(rows_of(salted), rows_of(plain))


def test_volume_stats_agree_with_seller_daily_volume(spark):
    raw = revenue_shipments(spark, data_root("odd"))
    stats = (E.seller_day_stats(raw).where(F.col("no_of_daily_first_mile_shipments").isNotNull())
             .select("seller_id", "received_at_origin_facility_date", "no_of_daily_first_mile_shipments"))
    assert_same_multiset(rows_of(stats), rows_of(E.seller_daily_volume(raw)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hot_tracking_ids_take_the_salted_path_with_the_same_fact(spark, sf):
    inputs = load_inputs(spark, data_root(sf))
    eligible = eligible_shipments(inputs.shipments)
    repeated = eligible.groupBy("vendor_tracking_id").count().where(F.col("count") > 1).count()
    assert repeated > 0
    hot = E.hot_tracking_ids(eligible, rows_per_task=1)
    assert hot.count() == repeated
    assert hot.agg(F.min("_salts")).first()[0] >= 2
    normal, heavy = enriched_parts(inputs, rows_per_task=1)
    plain_normal, plain_heavy = enriched_parts(inputs)
    assert plain_heavy.count() == 0
    assert heavy.count() > 0
    assert_same_multiset(rows_of(normal.unionByName(heavy)), rows_of(plain_normal))
    assert_same_multiset(rows_of(revenue_fact(inputs, rows_per_task=1)), rows_of(revenue_fact(inputs)))


def test_exact_copies_of_one_shipment_are_priced_once_each(spark):
    from parcelrev.plans.revenue import RevenueInputs
    inputs = load_inputs(spark, data_root("sf0.01"))
    # Made-up skew for the test: one own-network shipment row copied 300 more times.
    one = eligible_shipments(inputs.shipments).where(F.col("shipment_carrier") == "FSD").limit(1)
    copies = one.crossJoin(spark.range(300).select()).select(*inputs.shipments.columns)
    skewed = RevenueInputs(inputs.shipments.unionByName(copies), inputs.weight_profiles,
                           inputs.shipment_routes, inputs.geo, inputs.rate_card)
    normal, heavy = enriched_parts(skewed, rows_per_task=40)
    assert heavy.count() == 301
    assert_same_multiset(rows_of(revenue_fact(skewed, rows_per_task=40)), rows_of(revenue_fact(skewed)))
