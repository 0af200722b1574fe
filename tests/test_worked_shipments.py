"""Shipments followed by hand from the raw tables to their weight, zone and rate-card rows."""

from datetime import datetime
from decimal import Decimal

import pytest

from parcelrev.functions import keys as K
from parcelrev.functions.attributes import pricing_zone
from parcelrev.operators.enrich import match_rate_card
from parcelrev.plans.quality import revenue_reconciliation
from parcelrev.plans.revenue import RevenueInputs, enriched_shipments, revenue_fact
from parcelrev.schemas import INPUT_SCHEMAS
from parcelrev.sources.sinks import overwrite_fact

DELHI, CHENNAI, TOWN, REMOTE, EAST = "110001", "600001", "560999", "781001", "800001"
GEO = [dict(pincode=DELHI, city="NEW DELHI", state="DELHI", zone="NORTH"),
       dict(pincode=CHENNAI, city="CHENNAI", state="TAMIL NADU", zone="SOUTH"),
       dict(pincode=TOWN, city="SOMETOWN", state="KARNATAKA", zone="SOUTH"),
       dict(pincode=REMOTE, city="GUWAHATI", state="ASSAM", zone="EAST"),
       dict(pincode=EAST, city="PATNA", state="BIHAR", zone="EAST")]
BASE = dict(shipment_carrier="FSD", shipment_type="forward", seller_id="s1", seller_type="Non-FA", shipment_fa_flag=0,
            fin_zone="INTERZONE", lzn_flag="ROI", source_address_pincode=DELHI, destination_address_pincode=TOWN,
            shipment_created_at_datetime=datetime(2016, 1, 9), shipment_dispatch_datetime=datetime(2016, 1, 10, 23),
            shipment_delivered_at_datetime=datetime(2016, 1, 12, 1), shipment_value=Decimal("1000.00"),
            received_at_origin_facility_datetime=datetime(2016, 1, 10, 8))
SLOW = dict(shipment_delivered_at_datetime=datetime(2016, 1, 15))

ZONES = {
    "ZONE01": (dict(fin_zone="INTRACITY"), "LOCAL"),
    "ZONE02": (dict(fin_zone="Missing"), "ZONAL"),
    "ZONE03": (dict(fin_zone="intrazone"), "ROI_EXPRESS"),
    "ZONE04": (dict(destination_address_pincode=CHENNAI), "METRO_EXPRESS"),
    "ZONE05": (dict(destination_address_pincode=CHENNAI, **SLOW), "METRO_NONEXPRESS"),
    "ZONE06": (dict(destination_address_pincode=DELHI), "ROI_BLENDED"),
    "ZONE07": (dict(destination_address_pincode=REMOTE), "JK_NE"),
    "ZONE08": ({}, "ROI_EXPRESS"),
    "ZONE09": (SLOW, "ROI_STANDARD"),
    "ZONE10": (dict(shipment_delivered_at_datetime=None), "ROI_STANDARD"),
    "ZONE11": (dict(lzn_flag="METRO"), "ROI_BLENDED"),
    "ZONE12": (dict(destination_address_pincode=EAST), "ROI_BLENDED"),
    # A reverse pickup swaps its addresses; only the lower-case type counts as one.
    "ZONE13": (dict(shipment_type="rvp", source_address_pincode=TOWN, destination_address_pincode=DELHI), "ROI_EXPRESS"),
    "ZONE14": (dict(shipment_type="RVP", source_address_pincode=TOWN, destination_address_pincode=DELHI), "ROI_BLENDED"),
    "ZONE15": (dict(destination_address_pincode=None), "ROI_BLENDED"),
}
# Dead and volumetric grams, then the billed grams and their slab.
WEIGHTS = {
    "GRAMS1": ((15000.0, 1.0), 15000, 15000), "GRAMS2": ((15001.0, 1.0), 10000, 10000),
    "GRAMS3": ((-100.0, -200.0), -100, -500), "GRAMS4": ((0.0, 0.0), 1400, 1000),
    "GRAMS5": ((700.0, None), 1400, 1000), "GRAMS6": ((499.0, 500.0), 500, 500),
    "FMPP01": (None, 850, 500), "FMPP02": ((None, 1200.0), 1200, 1000), "GRAMS7": (None, 1400, 1000),
}
CARD = dict(lzn="ROI_EXPRESS", rate_card_month=1, weight_bucket_min=1000, min_promised_sla=0, max_promised_sla=7,
            forward_rate=Decimal("40.00"))


def table(spark, name, rows):
    schema = INPUT_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def inputs(spark):
    shipments = [{**BASE, "vendor_tracking_id": i, **changes} for i, (changes, _) in ZONES.items()]
    shipments += [{**BASE, "vendor_tracking_id": i} for i in WEIGHTS]
    shipments += [{**BASE, "vendor_tracking_id": i} for i in (None, "SHORT", "not_assigned")]
    shipments.append({**BASE, "vendor_tracking_id": "DIRECT1", "shipment_carrier": "DIRECT"})
    profiles = [dict(vendor_tracking_id=i, shipment_dead_weight=w[0], volumetric_weight=w[1])
                for i, (w, _, _) in WEIGHTS.items() if w]
    return RevenueInputs(
        shipments=table(spark, "shipments", shipments), weight_profiles=table(spark, "weight_profiles", profiles),
        shipment_routes=table(spark, "shipment_routes", [
            dict(vendor_tracking_id="ZONE01", shipment_carrier="FSD", number_of_air_hops=2),
            dict(vendor_tracking_id="ZONE02", shipment_carrier="FSD", number_of_air_hops=0)]),
        geo=table(spark, "geo", GEO),
        # Two overlapping bands and a repeated row: each is a match of its own.
        rate_card=table(spark, "rate_card", [CARD, CARD, {**CARD, "min_promised_sla": 2}]))


def test_zone_weight_air_and_volume(inputs):
    rows = {r.vendor_tracking_id: r for r in enriched_shipments(inputs).withColumn("pricing_zone", pricing_zone()).collect()}
    assert set(rows) == set(ZONES) | set(WEIGHTS)
    assert {i: rows[i].pricing_zone for i in ZONES} == {i: zone for i, (_, zone) in ZONES.items()}
    assert {i: (rows[i].billable_weight_grams, rows[i].weight_bucket_min) for i in WEIGHTS} == {
        i: (grams, slab) for i, (_, grams, slab) in WEIGHTS.items()}
    assert (rows["ZONE01"].air_flag, rows["ZONE02"].air_flag, rows["ZONE03"].air_flag) == (1, 0, None)
    # All own-network rows of the seller's day with an id count, also those that are not priced.
    assert {r.no_of_daily_first_mile_shipments for r in rows.values()} == {len(rows) + 2}
    assert (rows["ZONE08"].sla, rows["ZONE09"].sla, rows["ZONE10"].sla) == (2, 5, None)


def test_every_matching_card_row_is_kept(inputs):
    matched = match_rate_card(enriched_shipments(inputs, with_volume=False), inputs.rate_card).collect()
    cards = {}
    for r in matched:
        cards.setdefault(r.vendor_tracking_id, []).append(r.lzn)
    assert cards["ZONE08"] == ["ROI_EXPRESS"] * 3
    assert cards["ZONE09"] == [None]
    assert cards["GRAMS1"] == [None]


def test_keys(spark, inputs):
    row = inputs.shipments.where("vendor_tracking_id = 'ZONE08'").select(
        K.date_key("shipment_dispatch_datetime"), K.time_key("shipment_dispatch_datetime"),
        K.surrogate_key("pincode", "source_address_pincode"),
        K.surrogate_key("pincode", "reverse_shipment_type")).first()
    assert tuple(row) == (20160110, 2300, "71f88ccffa0c86bb8e015f597888fb1f", None)


def test_reconciliation_notices_a_changed_fact(spark, inputs, tmp_path):
    for name in ("shipments", "weight_profiles", "shipment_routes", "geo", "rate_card"):
        getattr(inputs, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    fact, target = revenue_fact(inputs), str(tmp_path / "fact")
    overwrite_fact(fact, target)
    assert all(r.matches for r in revenue_reconciliation(spark, str(tmp_path), target).collect())
    overwrite_fact(fact.where("vendor_tracking_id != 'ZONE08'"), target)
    off = {r.charge for r in revenue_reconciliation(spark, str(tmp_path), target).collect() if not r.matches}
    assert off == {"risk_surcharge"}
