"""Per-row pricing rules.

Every charge is ``when(all gates, amount).otherwise(0)``: a gate that is false
or unknown (NULL) pays nothing, while the amount itself may be NULL when the
rate card did not match. Gates are written positively so that SQL's
three-valued logic sends unknown values to the zero arm.

Columns needed on the row: the shipment attributes (carrier, type, status,
priority, payment, seller class, value, ``sla``, ``air_flag``,
``no_of_daily_first_mile_shipments``) and the matched rate-card row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy
from parcelrev.schemas import CHARGE

_MOVED_EXCLUDED = ("pickup_leg_complete", "pickup_leg_completed")
_NOT_OUTBOUND = ("rvp", "merchant_return")


def _col(name: str) -> Column:
    return F.col(name)


class Gates:
    """Named predicates shared by the pricing rules."""

    def __init__(self, policy: RevenuePolicy = DEFAULT_POLICY):
        p = policy
        sla = _col("sla")
        stype = _col("shipment_type")
        status = _col("shipment_current_status")
        prio = _col("shipment_priority_flag")
        self.own = _col("shipment_carrier") == p.own_carrier
        self.third_party = _col("shipment_carrier") == p.third_party_carrier
        self.band = (sla >= _col("min_promised_sla")) & (sla <= _col("max_promised_sla"))
        self.open = (sla >= _col("min_promised_sla")) & (sla <= p.open_sla_max)
        self.normal = (prio == "Normal") | prio.isNull()
        self.moved = ~status.isin(*_MOVED_EXCLUDED)
        self.received = status != "not_received"
        self.outbound = ~stype.isin(*_NOT_OUTBOUND)
        self.forward = stype == "forward"
        self.reverse_pickup = stype == "rvp"
        self.mentions_rto = F.lower(stype).contains("rto")
        self.mentions_rvp = F.lower(stype).contains("rvp")
        self.cod = _col("payment_type") == "COD"
        self.ndd = prio.startswith("NDD")
        self.sdd = prio.startswith("SDD")


def _zero_else(gate: Column, amount: Column) -> Column:
    return F.when(gate, amount).otherwise(F.lit(0))


def priority_amount() -> Column:
    """Next-day rate (by air when flown) plus same-day rate, by priority prefix."""
    ndd = (
        F.when(_col("shipment_priority_flag").startswith("NDD"),
               F.when(_col("air_flag") == 1, _col("ndd_charge_air")).otherwise(_col("ndd_charge")))
        .otherwise(F.lit(0))
    )
    sdd = F.when(_col("shipment_priority_flag").startswith("SDD"), _col("sdd_charge")).otherwise(F.lit(0))
    return ndd + sdd


def charge_columns(policy: RevenuePolicy = DEFAULT_POLICY) -> dict:
    """The thirteen money charges as ``{name: Column}``, each DECIMAL(24,5)."""
    g = Gates(policy)
    p = policy
    n = _col("no_of_daily_first_mile_shipments")
    value = _col("shipment_value")
    pickup_seller = _col("seller_type") == p.pickup_seller_type
    first_mile_rate = (
        F.when(n > p.volume_high, _col("first_mile_rate_300"))
        .when((n < p.volume_high) & (n > p.volume_low), _col("first_mile_rate_70_300"))
        .otherwise(_col("first_mile_rate_70"))
    )
    cod_fee = (
        F.when(value < p.cod_fee_value_limit, _col("cod_collection_charge_lt_20k"))
        .otherwise(_col("cod_collection_charge_gte_20k"))
    )
    cod_mode = (_col("payment_mode") == "COD") | _col("payment_mode").isNull()
    charges = {
        "delivery_revenue": _zero_else(
            g.own & g.band & g.normal & g.forward & g.moved, _col("forward_rate")),
        "forward_revenue": _zero_else(
            g.own & g.band & g.normal & g.outbound & g.moved, _col("forward_rate")),
        "rto_revenue": _zero_else(g.own & g.open & g.mentions_rto, _col("rto_rate")),
        "cod_revenue": _zero_else(g.own & g.cod & cod_mode & g.forward & g.moved, cod_fee),
        "priority_shipment_revenue": _zero_else(g.own & g.band, priority_amount()),
        "priority_shipment_incremental_revenue": _zero_else(
            g.own & g.band & (g.ndd | g.sdd), priority_amount() - _col("forward_rate")),
        "rvp_revenue": _zero_else(g.own & g.reverse_pickup, _col("rvp_rate")),
        "first_mile_revenue": _zero_else(
            g.own & g.open & pickup_seller & g.received & g.outbound, first_mile_rate),
        "handover_revenue_3pl": _zero_else(g.third_party, F.lit(p.handover_fee)),
        "pos_revenue": _zero_else(
            g.own & g.cod & g.forward & (_col("payment_mode") == "POS"), F.lit(p.pos_rate) * value),
        "risk_surcharge": _zero_else(
            g.own & _col("seller_type").isin(*p.risk_seller_types), value * F.lit(p.risk_rate)),
        "return_processing_charges": _zero_else(
            g.own & g.open & (g.mentions_rto | g.mentions_rvp),
            F.when(pickup_seller, F.lit(p.processing_fee_pickup_seller))
            .otherwise(F.lit(p.processing_fee_other))),
        "replacement_discount": _zero_else(
            g.own & (F.lower(_col("reverse_shipment_type")) == "replacement") & g.reverse_pickup,
            F.lit(p.replacement_discount)),
    }
    return {name: col.cast(CHARGE) for name, col in charges.items()}


# What a seller is billed for a shipment. The other charges repeat parts of these.
BILLED_CHARGES = (
    "forward_revenue", "rto_revenue", "rvp_revenue", "cod_revenue", "pos_revenue", "priority_shipment_revenue",
    "first_mile_revenue", "risk_surcharge", "return_processing_charges", "handover_revenue_3pl",
)


def billed_amount() -> Column:
    """The billed charges of a row less its replacement discount; an unknown amount counts as 0."""
    def known(name: str) -> Column:
        return F.coalesce(_col(name), F.lit(0).cast(CHARGE))
    return sum((known(name) for name in BILLED_CHARGES[1:]), known(BILLED_CHARGES[0])) - known("replacement_discount")


def first_mile_flag(policy: RevenuePolicy = DEFAULT_POLICY) -> Column:
    """Seller-day volume tier label for eligible pickups, else 'NOT_APPLICABLE'.

    The label tests ``shipment_fa_flag`` where the charge tests the seller
    class, and labels a volume of exactly the upper tier 'GTE_300' while the
    charge bills it at the lowest-volume rate.
    """
    g = Gates(policy)
    p = policy
    n = _col("no_of_daily_first_mile_shipments")
    label = (
        F.when(n >= p.volume_high, F.lit("GTE_300"))
        .when((n < p.volume_high) & (n > p.volume_low), F.lit("BW_70_300"))
        .otherwise(F.lit("LTE_70"))
    )
    gate = g.own & g.open & (_col("shipment_fa_flag") == 0) & g.received & g.outbound
    return F.when(gate, label).otherwise(F.lit("NOT_APPLICABLE"))
