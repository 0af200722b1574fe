"""Pricing under other assumptions: another month's rates, a proposed rate card, an up-to-date status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelrev.functions.charges import billed_amount, charge_columns
from parcelrev.operators import enrich as E
from parcelrev.operators.dimensions import bounded_broadcast
from parcelrev.operators.fact import price_rows
from parcelrev.plans.revenue import RevenueInputs, enriched_parts, enriched_shipments, load_inputs, priced_by_shipment
from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy
from parcelrev.schemas import REPORT_SUM
from parcelrev.sources.tables import read_input
from parcelrev.streaming.events import current_status_from, status_partial

ACCRUED_CHARGES = ("forward_revenue", "rto_revenue", "rvp_revenue", "cod_revenue", "priority_shipment_revenue", "first_mile_revenue")

# Stored statuses that hold back charges, and statuses of the feed that prove them outdated.
HELD_STATUSES = ("pickup_leg_complete", "pickup_leg_completed", "not_received")
MOVING_STATUSES = ("dispatched", "in_transit", "received_at_destination", "out_for_delivery", "delivered")
STATUS_CHARGES = ("forward_revenue", "cod_revenue", "first_mile_revenue")


def _known_sum(column, name: str):
    return F.sum(F.coalesce(column, F.lit(0))).cast(REPORT_SUM).alias(name)


def months_to_borrow(rate_card: DataFrame) -> DataFrame:
    """``(pricing_zone, weight_bucket_min, actual_month, borrowed_month)``: the nearest earlier month with rates.

    Months form a circle, December before January. Each month of the card offers itself to the eleven that follow.
    """
    offers = (rate_card.select("lzn", "weight_bucket_min", "rate_card_month").distinct()
              .withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(11)))))
    month = (F.pmod(F.col("rate_card_month") - 1 + F.col("back"), F.lit(12)) + 1).cast("int")
    return (offers.groupBy(F.col("lzn").alias("pricing_zone"), "weight_bucket_min", month.alias("actual_month"))
            .agg(F.min_by("rate_card_month", "back").alias("borrowed_month")))


def accrue_missing_rates(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Charges of shipments without a rate-card row, estimated at the nearest earlier month's rates.

    One row per pricing zone, billing month and weight slab. Every card row of the borrowed month is priced, as
    it would be in the fact; ``unpriced_rows`` counts each shipment row once all the same.
    """
    cell = ["pricing_zone", "actual_month", "weight_bucket_min"]
    rows = enriched_shipments(inputs, policy)
    missed = E.match_rate_card(rows, inputs.rate_card, policy).where(F.col("lzn").isNull()).select(*rows.columns, "pricing_zone")
    within = Window.partitionBy("lzn", "rate_card_month", "weight_bucket_min").orderBy("min_promised_sla")
    card = bounded_broadcast(inputs.rate_card.withColumn("card_row", F.row_number().over(within))
                             .withColumnsRenamed({"weight_bucket_min": "card_slab"}))
    borrowed = (missed.join(bounded_broadcast(months_to_borrow(inputs.rate_card)), cell, "left")
                .join(card, (F.col("pricing_zone") == F.col("lzn")) & (F.col("borrowed_month") == F.col("rate_card_month"))
                      & (F.col("weight_bucket_min") == F.col("card_slab")), "left"))
    return price_rows(borrowed, policy).groupBy(*cell, "borrowed_month").agg(
        F.count_if(F.coalesce("card_row", F.lit(1)) == 1).alias("unpriced_rows"),
        *(_known_sum(F.col(name), name) for name in ACCRUED_CHARGES))


def missing_rate_accrual(spark: SparkSession, root: str) -> DataFrame:
    """The revenue that gaps in the rate card leave unbilled."""
    return accrue_missing_rates(load_inputs(spark, root))


def compare_rate_cards(inputs: RevenueInputs, proposed: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """What each seller is billed under the current rate card and under ``proposed``, a card with the same columns.

    Shipments are enriched once. Each row then meets both cards, side by side, and the sums per shipment need no
    further shuffle.
    """
    cards = (inputs.rate_card.withColumn("card", F.lit("current"))
             .unionByName(proposed.select(*inputs.rate_card.columns).withColumn("card", F.lit("proposed"))))
    cards = E.rate_card_dimension(cards)

    def charges(part: DataFrame) -> DataFrame:
        both = part.withColumn("card", F.explode(F.array(F.lit("current"), F.lit("proposed"))))
        priced = price_rows(E.match_rate_card(both, cards, policy, None, also_by=("card",)), policy)
        return priced.groupBy("seller_id", "vendor_tracking_id").agg(
            *(_known_sum(F.when(F.col("card") == card, billed_amount()), card) for card in ("current", "proposed")))

    normal, heavy = map(charges, enriched_parts(inputs, policy))
    totals = normal.unionByName(heavy).groupBy("seller_id").agg(
        F.sum("current").cast(REPORT_SUM).alias("current_charges"), F.sum("proposed").cast(REPORT_SUM).alias("proposed_charges"),
        F.count_if(F.col("current") != F.col("proposed")).alias("changed_shipments"))
    return totals.select("seller_id", "current_charges", "proposed_charges",
                         (F.col("proposed_charges") - F.col("current_charges")).cast(REPORT_SUM).alias("change"), "changed_shipments")


def charges_held_back(inputs: RevenueInputs, feed: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Charges that shipments miss because their stored status is behind the event feed.

    ``feed`` has ``vendor_tracking_id``, ``current_status`` and ``status_at``. A row whose stored status holds back
    charges, while the feed shows the parcel on its way, is priced a second time as if delivered.
    """
    status = F.col("shipment_current_status")
    held = status.isNull() | status.isin(*HELD_STATUSES)
    moving = (feed.select("vendor_tracking_id", F.lower(F.trim("current_status")).alias("feed_status"), "status_at")
              .where(F.col("feed_status").isin(*MOVING_STATUSES)))
    stale = moving.join(inputs.shipments.where(held).select("vendor_tracking_id"), "vendor_tracking_id", "left_semi")

    def missed(priced: DataFrame) -> DataFrame:
        stored = priced.where(held).withColumnsRenamed({name: f"stored_{name}" for name in STATUS_CHARGES})
        updated = charge_columns(policy)
        again = (stored.withColumn("shipment_current_status", F.lit("delivered"))
                 .withColumns({name: updated[name] for name in STATUS_CHARGES}))
        return again.groupBy("vendor_tracking_id").agg(*(
            _known_sum(F.coalesce(name, F.lit(0)) - F.coalesce(f"stored_{name}", F.lit(0)), f"missed_{name}") for name in STATUS_CHARGES))

    sums = priced_by_shipment(inputs, missed, policy, only_ids=stale)
    some = [f"missed_{name}" for name in STATUS_CHARGES]
    return (sums.where(" OR ".join(f"{name} != 0" for name in some)).join(moving, "vendor_tracking_id")
            .select("vendor_tracking_id", "feed_status", "status_at", *some))


def stale_status_unbilled(spark: SparkSession, root: str) -> DataFrame:
    """Shipments that the event feed shows on their way but whose stored status holds back charges."""
    events = read_input(spark, root, "shipment_events").dropDuplicates(["event_id"])
    return charges_held_back(load_inputs(spark, root), current_status_from(status_partial(events)))
