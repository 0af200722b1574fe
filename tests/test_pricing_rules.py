"""Hand-worked pricing cases.

Each case is one shipment, already matched to its rate-card rows, priced and
rolled up. Card A has one SLA band (0-7); card B has the same rates in two
bands (0-3 and 4-7). The expected sums were worked out by hand from the rules.
"""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from parcelrev.operators.fact import priced_with_keys, rollup_fact

RATES = dict(forward_rate=40, rto_rate=30, rvp_rate=50, cod_collection_charge_lt_20k=20,
             cod_collection_charge_gte_20k=60, ndd_charge=70, ndd_charge_air=90, sdd_charge=120,
             first_mile_rate_300=3, first_mile_rate_70_300=5, first_mile_rate_70=8)
CARD_A = [dict(lzn="ROI_BLENDED", min_promised_sla=0, max_promised_sla=7, **RATES)]
CARD_B = [dict(lzn="ROI_BLENDED", min_promised_sla=0, max_promised_sla=3, **RATES),
          dict(lzn="ROI_BLENDED", min_promised_sla=4, max_promised_sla=7, **RATES)]
NO_CARD = [dict(lzn=None, min_promised_sla=None, max_promised_sla=None, **{k: None for k in RATES})]

BASE = dict(shipment_carrier="FSD", shipment_type="forward", shipment_priority_flag="Normal",
            shipment_current_status="delivered", payment_type="PREPAID", payment_mode=None,
            seller_type="FA", shipment_fa_flag=1, shipment_value=1000, sla=2, air_flag=0,
            no_of_daily_first_mile_shipments=None, reverse_shipment_type=None)

SHIPMENT_FIELDS = [
    ("vendor_tracking_id", T.StringType()), ("seller_id", T.StringType()),
    ("shipment_carrier", T.StringType()), ("shipment_type", T.StringType()),
    ("shipment_priority_flag", T.StringType()), ("shipment_current_status", T.StringType()),
    ("payment_type", T.StringType()), ("payment_mode", T.StringType()),
    ("seller_type", T.StringType()), ("shipment_fa_flag", T.IntegerType()),
    ("shipment_value", T.DecimalType(18, 2)), ("sla", T.IntegerType()), ("air_flag", T.IntegerType()),
    ("no_of_daily_first_mile_shipments", T.LongType()), ("reverse_shipment_type", T.StringType()),
    ("lzn_flag", T.StringType()), ("asp_bucket", T.StringType()),
    ("billable_weight_grams", T.DoubleType()), ("weight_bucket_min", T.LongType()),
    ("source_pincode", T.StringType()), ("destination_pincode", T.StringType()),
    ("shipment_dispatch_datetime", T.TimestampNTZType()),
    ("shipment_first_received_at_datetime", T.TimestampNTZType()),
    ("received_at_origin_facility_datetime", T.TimestampNTZType()),
    ("lzn", T.StringType()), ("min_promised_sla", T.IntegerType()), ("max_promised_sla", T.IntegerType()),
] + [(name, T.DecimalType(18, 2)) for name in RATES]
SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SHIPMENT_FIELDS])

# case id: (changes from the base shipment, card rows)
CASES = {
    "G1": ({}, CARD_A),
    "G2": ({"payment_type": "COD"}, CARD_A),
    "G3": ({"payment_type": "COD", "shipment_value": 20000}, CARD_A),
    "G4": ({"payment_type": "COD", "shipment_value": None}, CARD_A),
    "G5": ({"payment_type": "COD", "payment_mode": "POS"}, CARD_A),
    "G6": ({"shipment_priority_flag": "NDD", "air_flag": 1}, CARD_A),
    "G7": ({"shipment_priority_flag": "SDD"}, CARD_A),
    "G8a": ({"shipment_priority_flag": "ndd"}, CARD_A),
    "G8b": ({"shipment_current_status": None}, CARD_A),
    "G8c": ({"sla": 9}, CARD_A),
    "G8d": ({"sla": None}, CARD_A),
    "G9": ({"shipment_type": "approved_rto"}, CARD_A),
    "G10": ({"shipment_type": "rvp", "reverse_shipment_type": "Replacement"}, CARD_A),
    "G11": ({"shipment_type": "RVP"}, CARD_A),
    "G12": ({"shipment_carrier": "3PL"}, CARD_A),
    "G14": ({"payment_type": "COD"}, NO_CARD),
    "G16": ({"payment_type": "COD"}, CARD_B),
    "G17": ({"shipment_type": "approved_rto", "sla": 5}, CARD_B),
    "G18": ({"seller_type": "Non-FA", "shipment_fa_flag": 0, "no_of_daily_first_mile_shipments": 10},
            CARD_B),
}
for volume in (70, 71, 299, 300, 301, None):
    CASES[f"G13_{volume}"] = ({"seller_type": "Non-FA", "shipment_fa_flag": 0,
                               "no_of_daily_first_mile_shipments": volume}, CARD_A)
G15_CARD = [dict(CARD_B[0], cod_collection_charge_lt_20k=None, cod_collection_charge_gte_20k=None), CARD_B[1]]
CASES["G15"] = ({"payment_type": "COD", "shipment_priority_flag": "SDD"}, G15_CARD)

MEASURES = ("delivery_revenue", "forward_revenue", "rto_revenue", "cod_revenue",
            "priority_shipment_revenue", "priority_shipment_incremental_revenue", "vas_revenue",
            "rvp_revenue", "first_mile_revenue", "handover_revenue_3pl", "pos_revenue",
            "risk_surcharge", "rto_revenue_total", "return_processing_charges", "replacement_discount")
SHORT = {"R1": "delivery_revenue", "R2": "forward_revenue", "R3": "rto_revenue", "R4": "rvp_revenue",
         "R5": "return_processing_charges", "R6": "replacement_discount", "R7": "cod_revenue",
         "R8": "pos_revenue", "R9": "risk_surcharge", "R10": "priority_shipment_revenue",
         "R11": "priority_shipment_incremental_revenue", "R12": "first_mile_revenue",
         "R14": "handover_revenue_3pl", "A3": "vas_revenue", "A4": "rto_revenue_total"}

# Expected fact rows per case: {tier label: {measure: amount}}; unlisted measures are 0.
EXPECTED = {
    "G1": {"NOT_APPLICABLE": dict(R1=40, R2=40, R9=1, A4=40)},
    "G2": {"NOT_APPLICABLE": dict(R1=40, R2=40, R9=1, A4=40, R7=20, A3=20)},
    "G3": {"NOT_APPLICABLE": dict(R1=40, R2=40, R7=60, R9=20, A3=60, A4=40)},
    "G4": {"NOT_APPLICABLE": dict(R1=40, R2=40, R7=60, R9=None, A3=60, A4=40)},
    "G5": {"NOT_APPLICABLE": dict(R1=40, R2=40, R9=1, A4=40, R8=12)},
    "G6": {"NOT_APPLICABLE": dict(R10=90, R11=50, R9=1, A3=90, A4=90)},
    "G7": {"NOT_APPLICABLE": dict(R10=120, R11=80, R9=1, A3=120, A4=120)},
    "G8a": {"NOT_APPLICABLE": dict(R9=1)},
    "G8b": {"NOT_APPLICABLE": dict(R9=1)},
    "G8c": {"NOT_APPLICABLE": dict(R9=1)},
    "G8d": {"NOT_APPLICABLE": dict(R9=1)},
    "G9": {"NOT_APPLICABLE": dict(R2=40, R3=30, R5=5, R9=1, A4=70)},
    "G10": {"NOT_APPLICABLE": dict(R4=50, R5=5, R6=10, R9=1)},
    "G11": {"NOT_APPLICABLE": dict(R2=40, R5=5, R9=1, A4=40)},
    "G12": {"NOT_APPLICABLE": dict(R14=10, R9=0)},
    "G14": {"NOT_APPLICABLE": dict(R7=None, A3=None, R9=1)},
    "G15": {"NOT_APPLICABLE": dict(R7=20, R10=120, R11=80, R9=2, A3=20, A4=120)},
    "G16": {"NOT_APPLICABLE": dict(R1=40, R2=40, R7=40, R9=2, A3=40, A4=40)},
    "G17": {"NOT_APPLICABLE": dict(R2=40, R3=60, R5=10, R9=2, A4=100)},
    "G18": {"LTE_70": dict(R1=40, R2=40, R9=1, A4=40, R12=8),
            "NOT_APPLICABLE": dict(R9=1)},
}
for volume, charge, label in ((70, 8, "LTE_70"), (71, 5, "BW_70_300"), (299, 5, "BW_70_300"),
                              (300, 8, "GTE_300"), (301, 3, "GTE_300"), (None, 8, "LTE_70")):
    EXPECTED[f"G13_{volume}"] = {label: dict(R1=40, R2=40, R9=1, A4=40, R12=charge)}


def _rows():
    rows = []
    for case, (changes, cards) in CASES.items():
        shipment = dict(BASE, **changes, vendor_tracking_id=case, seller_id="S1", lzn_flag="ROI",
                        asp_bucket="ASP<5K", billable_weight_grams=500.0, weight_bucket_min=500)
        for card in cards:
            row = {**shipment, **card}
            rows.append(tuple(
                Decimal(row[n]) if isinstance(t, T.DecimalType) and row.get(n) is not None else row.get(n)
                for n, t in SHIPMENT_FIELDS))
    return rows


@pytest.fixture(scope="module")
def fact(spark):
    matched = spark.createDataFrame(_rows(), SCHEMA)
    out = {}
    for r in rollup_fact(priced_with_keys(matched)).collect():
        out.setdefault(r.vendor_tracking_id, {})[r.first_mile_revenue_flag] = r
    return out


@pytest.mark.parametrize("case", sorted(EXPECTED))
def test_hand_worked_case(fact, case):
    got = fact[case]
    assert set(got) == set(EXPECTED[case])
    for label, amounts in EXPECTED[case].items():
        want = {SHORT[k]: v for k, v in amounts.items()}
        row = got[label]
        for measure in MEASURES:
            expected = want.get(measure, 0)
            value = getattr(row, measure)
            if expected is None:
                assert value is None, (measure, value)
            else:
                assert value == Decimal(expected), (measure, value, expected)


def test_card_miss_keeps_zone_null(fact):
    assert fact["G14"]["NOT_APPLICABLE"].lzn is None
