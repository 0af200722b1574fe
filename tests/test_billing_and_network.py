"""Settlements, credits, what-if pricing and network reports: by hand on small tables, and against plain SQL on whole ones."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_multiset, data_root, duck, rows_of
from parcelrev.plans import network, settlement, steps, whatif
from parcelrev.plans.revenue import RevenueInputs, revenue_fact
from parcelrev.schemas import INPUT_SCHEMAS
from test_worked_shipments import BASE as PARCEL
from test_worked_shipments import CARD, GEO, table

SQL = {network.hub_leg_times: network.HUB_LEG_TIMES_SQL, network.hub_backlog_daily: network.HUB_BACKLOG_DAILY_SQL,
       network.carrier_scorecard: network.CARRIER_SCORECARD_SQL,
       settlement.seller_settlement: settlement.SELLER_SETTLEMENT_SQL,
       settlement.duplicate_billing_credits: settlement.DUPLICATE_BILLING_CREDITS_SQL,
       settlement.cod_cash_outstanding: settlement.COD_CASH_OUTSTANDING_SQL,
       settlement.risk_surcharge_cover: settlement.RISK_SURCHARGE_COVER_SQL}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, tmp_path_factory):
    root, folder = data_root(request.param), tmp_path_factory.mktemp("views")
    steps.revenue_fact(spark, root).write.parquet(str(folder / "fact"))
    steps.priced(spark, root).write.parquet(str(folder / "priced"))
    return root, {name: f"{folder}/{name}/*.parquet" for name in ("fact", "priced")}


@pytest.mark.parametrize("query", SQL, ids=lambda q: q.__name__)
def test_matches_sql(spark, tables, query):
    root, views = tables
    columns, expected = duck(root, SQL[query], views)
    got = query(spark, root)
    assert got.columns == columns
    assert_same_multiset(rows_of(got), expected)


BASE = {**PARCEL, "shipment_current_status": "delivered"}
# Rates of 40 for a forward trip, and 5 for the pickup of a small seller.
RATES = dict(CARD, forward_rate=Decimal("40.00"), first_mile_rate_70=Decimal("5.00"))


def inputs_of(spark, shipments, card):
    return RevenueInputs(table(spark, "shipments", shipments), table(spark, "weight_profiles", []), table(spark, "shipment_routes", []),
                         table(spark, "geo", GEO), table(spark, "rate_card", card))


def row_by(df, *keys):
    return {tuple(r[k] for k in keys): tuple(v for k, v in r.asDict().items() if k not in keys) for r in df.collect()}


def test_missing_rates_come_from_the_nearest_earlier_month(spark):
    shipments = [{**BASE, "vendor_tracking_id": i} for i in ("PARCEL1", "PARCEL1", "PARCEL2")]
    no_day = dict.fromkeys(("shipment_created_at_datetime", "shipment_dispatch_datetime"))
    shipments += [{**BASE, "vendor_tracking_id": "LOCAL01", "fin_zone": "INTRACITY"}, {**BASE, **no_day, "vendor_tracking_id": "NODAY01"},
                  # In June there are rates of its own.
                  {**BASE, "vendor_tracking_id": "PRICED1", "shipment_dispatch_datetime": datetime(2016, 6, 1),
                   "shipment_delivered_at_datetime": datetime(2016, 6, 2)}]
    card = [{**RATES, "rate_card_month": month} for month in (2, 6, 11, 11)] + [{**RATES, "rate_card_month": 12, "weight_bucket_min": 500}]
    card[3] = {**card[3], "min_promised_sla": 3}  # of November's two rows, this band doesn't hold two days
    got = row_by(whatif.accrue_missing_rates(inputs_of(spark, shipments, card)), "pricing_zone", "actual_month", "weight_bucket_min")
    assert got == {("ROI_EXPRESS", 1, 1000): (11, 3, 120, 0, 0, 0, 0, 15), ("LOCAL", 1, 1000): (None, 1, 0, 0, 0, 0, 0, 0),
                   ("ROI_STANDARD", None, 1000): (None, 1, 0, 0, 0, 0, 0, 0)}


def test_each_month_borrows_from_another(spark):
    card = table(spark, "rate_card", [{**RATES, "rate_card_month": month} for month in (3, 3, 10)])
    months = {r.actual_month: r.borrowed_month for r in whatif.months_to_borrow(card).collect()}
    assert months == {**dict.fromkeys((4, 5, 6, 7, 8, 9, 10), 3), **dict.fromkeys((11, 12, 1, 2, 3), 10)}


def test_proposed_card(spark):
    shipments = [{**BASE, "vendor_tracking_id": "PARCEL1"}, {**BASE, "vendor_tracking_id": "PARCEL1"},
                 {**BASE, "vendor_tracking_id": "PARCEL2", "seller_id": None}, {**BASE, "vendor_tracking_id": "LOCAL01", "fin_zone": "INTRACITY"},
                 {**BASE, "vendor_tracking_id": "OTHER01", "seller_id": "s2", "shipment_carrier": "3PL"}]
    inputs = inputs_of(spark, shipments, [RATES])
    # A trip costs 45 instead of 40, and local trips get a rate of 30 that they didn't have.
    proposed = table(spark, "rate_card", [{**RATES, "forward_rate": Decimal("45.00")}, {**RATES, "lzn": "LOCAL", "forward_rate": Decimal("30.00")}])
    got = row_by(whatif.compare_rate_cards(inputs, proposed), "seller_id")
    # Each own-network row also pays a risk surcharge of 1, and each priced pickup 5.
    assert got == {("s1",): (2 * 46 + 1, 2 * 51 + 36, 45, 2), (None,): (46, 51, 5, 1), ("s2",): (10, 10, 0, 0)}
    same = whatif.compare_rate_cards(inputs, inputs.rate_card).collect()
    assert {(r.change, r.changed_shipments) for r in same} == {(0, 0)}


def test_charges_held_back_by_an_old_status(spark):
    cases = {"NULLST1": (None, " Delivered "), "PICKUP1": ("pickup_leg_complete", "in_transit"), "NOTREC1": ("not_received", "dispatched"),
             "EARLY01": (None, "picked_up"), "MOVED01": ("in_transit", "delivered"), "NOFEED1": (None, None)}
    shipments = [{**BASE, "vendor_tracking_id": i, "shipment_current_status": status} for i, (status, _) in cases.items()]
    day = datetime(2016, 1, 12)
    feed = spark.createDataFrame([(i, status, day) for i, (_, status) in cases.items() if status],
                                 "vendor_tracking_id string, current_status string, status_at timestamp_ntz")
    got = row_by(whatif.charges_held_back(inputs_of(spark, [*shipments, shipments[0]], [RATES]), feed), "vendor_tracking_id")
    assert got == {("NULLST1",): ("delivered", day, 80, 0, 10), ("PICKUP1",): ("in_transit", day, 40, 0, 0),
                   ("NOTREC1",): ("dispatched", day, 0, 0, 5)}


def test_a_shipment_owes_each_charge_once(spark):
    shipments = [{**BASE, "vendor_tracking_id": "PARCEL1"}, {**BASE, "vendor_tracking_id": "PARCEL1", "shipment_value": Decimal("3000.00")},
                 {**BASE, "vendor_tracking_id": "PARCEL1", "seller_id": "s2"}, {**BASE, "vendor_tracking_id": "PARCEL2"}]
    got = row_by(settlement.billing_credits(inputs_of(spark, shipments, [RATES])), "seller_id", "vendor_tracking_id", "charge")
    assert got == {("s1", "PARCEL1", "forward_revenue"): (2, 80, 40, 40), ("s1", "PARCEL1", "first_mile_revenue"): (2, 10, 5, 5),
                   ("s1", "PARCEL1", "risk_surcharge"): (2, 4, 3, 1)}


def test_payouts(spark):
    cash = [("PARCEL1", "s1", "100.00"), ("PARCEL1", "s1", "120.00"), ("PARCEL2", "s1", None), ("PARCEL3", None, "7.00"), ("NA", "s3", "9.00")]
    shipments = [{**BASE, "vendor_tracking_id": i, "seller_id": s, "amount_collected": a and Decimal(a)} for i, s, a in cash]
    inputs = inputs_of(spark, shipments, [RATES])
    got = row_by(settlement.settle_sellers(inputs.shipments, revenue_fact(inputs)), "seller_id")
    assert got == {("s1",): (2, 120, 3 * 46, 120 - 3 * 46), (None,): (1, 7, 46, -39)}


def test_cash_that_hubs_still_owe(spark):
    rows = [("PARCEL1", 7, 1, "100", "60", None), ("PARCEL1", 7, 1, "100", "80", "COD"), ("PARCEL2", 7, 1, "50", "90", "COD"),
            ("PARCEL3", 7, 3, "30", None, "COD"), ("PARCEL4", None, 3, "5", "5", "COD"), ("PARCEL5", 7, 3, "30", None, "POS"),
            ("PARCEL6", 7, 4, "0", "9", "COD")]
    shipments = [dict(vendor_tracking_id=i, fsd_assigned_hub_id=hub, shipment_delivered_at_datetime=datetime(2016, 1, day, 23), payment_mode=mode,
                      cod_amount_to_collect=Decimal(due), amount_collected=paid and Decimal(paid), payment_type="COD",
                      shipment_type="forward", shipment_carrier="FSD") for i, hub, day, due, paid, mode in rows]
    got = row_by(settlement.cash_outstanding(table(spark, "shipments", shipments)), "fsd_assigned_hub_id", "delivery_date")
    assert got == {(7, date(2016, 1, 1)): (2, 150, 170, 20, 20), (7, date(2016, 1, 3)): (1, 30, 0, 30, 50), (None, date(2016, 1, 3)): (1, 5, 5, 0, 0)}


def test_lost_parcels_against_the_risk_surcharge(spark):
    rows = [("PARCEL1", "s1", "lost", "2000"), ("PARCEL1", "s1", "delivered", "3000"), ("PARCEL2", "s1", "Lost", "1000"),
            ("PARCEL3", None, "lost", None), ("PARCEL4", "s2", None, "1000")]
    shipments = [{**BASE, "vendor_tracking_id": i, "seller_id": s, "shipment_current_status": status, "shipment_value": v and Decimal(v)}
                 for i, s, status, v in rows]
    shipments.append({**BASE, "vendor_tracking_id": "OTHER01", "seller_id": "s3", "shipment_carrier": "3PL"})
    got = row_by(settlement.risk_cover(inputs_of(spark, shipments, [RATES])), "seller_id")
    # The surcharge is a thousandth of the value.
    assert got == {("s1",): (2, 6, 1, 3000, -2994), (None,): (1, 0, 1, 0, 0), ("s2",): (1, 1, 0, 0, 1)}


def test_revenue_is_earned_on_delivery_or_return(spark):
    january, february, march = (datetime(2016, m, 1) for m in (1, 2, 3))
    rows = [("PARCEL1", february, march), ("PARCEL1", february, None), ("PARCEL2", None, march), ("PARCEL3", None, None)]
    shipments = [{**BASE, "vendor_tracking_id": i, "shipment_carrier": "3PL", "shipment_dispatch_datetime": january,
                  "shipment_delivered_at_datetime": delivered, "rto_complete_datetime": returned} for i, delivered, returned in rows]
    shipments.append({**shipments[-1], "shipment_dispatch_datetime": None, "shipment_first_received_at_datetime": february})
    got = row_by(settlement.recognised_revenue(inputs_of(spark, shipments, [RATES])), "billed_month", "earned_month")
    # Each row of another carrier's parcel is billed a handover fee of 10.
    assert got == {(201601, 201602): (1, 20), (201601, 201603): (1, 10), (201601, None): (1, 10), (201602, None): (1, 10)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_recognised_revenue_adds_up_to_the_settlement(spark, sf):
    root = data_root(sf)
    earned = settlement.revenue_recognition(spark, root).agg({"charges": "sum"}).first()[0]
    assert earned == settlement.seller_settlement(spark, root).agg({"charges": "sum"}).first()[0]


def test_legs_between_hubs(spark):
    start = datetime(2016, 1, 1)
    # (parcel, hub, hours after the start, event id); the event of parcel b without a hub is passed over.
    events = [("a", 1, 0, 1), ("a", 2, 3, 2), ("a", 2, 3, 2), ("a", 2, 4, 3), ("b", 1, 0, 4), ("b", None, 1, 5), ("b", 2, 6.5, 6), ("c", 9, 0, 7),
              ("d", 1, 5, 8), ("d", 2, 5, 9), ("d", 1, 6, 10), ("d", 2, 16, 11)]
    rows = [dict(vendor_tracking_id=p, hub_id=h, event_at=start + timedelta(hours=t), ingested_at=start, event_id=i, event_status="x")
            for p, h, t, i in reversed(events)]
    schema = INPUT_SCHEMAS["shipment_events"]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    got = row_by(network.leg_times(network.parcel_legs(df)), "from_hub_id", "to_hub_id")
    assert got == {(1, 2): (4, 3, 4.75, 10.0), (2, 2): (1, 1, 1.0, 1.0), (2, 1): (1, 1, 1.0, 1.0)}


def test_parcels_lying_at_hubs(spark):
    start = datetime(2016, 1, 1, 12)
    # (parcel, hub, status, days after the first noon, event id)
    events = [("a", 1, " Received_at_Origin", 0, 1), ("a", 1, " Received_at_Origin", 0, 1), ("a", None, "dispatched", 2, 2),
              ("b", 1, "received_at_destination", 1, 3), ("c", 2, "received_at_origin", 7, 4), ("c", 2, "received_at_origin", 7.5, 5),
              ("d", 1, "dispatched", 0, 6), ("e", 3, "received_at_origin", 8, 7), ("f", 1, "dispatched", 9, 8)]
    schema = INPUT_SCHEMAS["shipment_events"]
    rows = [dict(vendor_tracking_id=p, hub_id=h, event_status=s, event_at=start + timedelta(t), ingested_at=start, event_id=i)
            for p, h, s, t, i in events]
    feed = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    # Parcel e was delivered on the day that it arrived.
    shipments = table(spark, "shipments", [dict(vendor_tracking_id="e", rto_complete_datetime=start + timedelta(8.1)), dict(vendor_tracking_id="e")])
    got = row_by(network.backlog(network.hub_stays(feed, shipments), F.lit(date(2016, 1, 10))), "hub_id", "day")
    # At hub 1, a lies for two days and b from the second on, over a week from the ninth.
    assert got == {**{(1, date(2016, 1, d)): (2 if d == 2 else 1, int(d > 8)) for d in range(1, 11)},
                   **{(2, date(2016, 1, d)): (1, 0) for d in (8, 9, 10)}, **{(3, date(2016, 1, d)): (0, 0) for d in (9, 10)}}


def test_carriers_are_scored_by_merged_shipments(spark):
    promise, noon = datetime(2016, 1, 31, 9), datetime(2016, 1, 31, 12)
    rows = [("PARCEL1", promise, noon, "forward", None), ("PARCEL1", promise - timedelta(40), noon + timedelta(9), "forward", "lost"),
            ("PARCEL2", promise, noon + timedelta(1), "approved_RTO", None), ("PARCEL3", promise, None, None, "Lost"), ("PARCEL4", None, noon, "rto", "lost")]
    shipments = [dict(vendor_tracking_id=i, shipment_carrier="FSD", logistics_promise_datetime=p, shipment_delivered_at_datetime=d,
                      shipment_type=t, shipment_current_status=s) for i, p, d, t, s in rows]
    got = row_by(network.score_carriers(table(spark, "shipments", shipments)), "shipment_carrier", "vendor_id", "promise_month")
    assert got == {("FSD", None, 201601): (3, 1, 1, 1, 1, 1)}
