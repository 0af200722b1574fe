"""Joins that enrich eligible shipments: weight, air routing, geography, seller
volume and the rate card.

All joins preserve the shipment side and use plain equality, so NULL keys never
match, and duplicate keys on the other side multiply rows (the fact sums them).
Partitioning: the two per-shipment lookups (weight, routes) are shuffle joins on
the tracking id and share one partitioning; geography and the rate card are
size-checked broadcasts that keep it; the final rollup groups by keys that
include the tracking id, so it needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrev.functions import attributes as A
from parcelrev.operators.dimensions import bounded_broadcast
from parcelrev.operators.shipments import air_flag as air_flag_rows
from parcelrev.operators.shipments import eligibility
from parcelrev.operators.shipments import profiled_weight as profiled_weight_rows
from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy


def attach_weight(df: DataFrame, weight_profiles: DataFrame) -> DataFrame:
    """Add ``profiled_weight`` by tracking id; shipments without a profile keep NULL."""
    return df.join(profiled_weight_rows(weight_profiles), "vendor_tracking_id", "left")


def attach_air_flag(df: DataFrame, shipment_routes: DataFrame,
                    policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``air_flag`` of own-network routes; an unrouted shipment keeps NULL, not 0."""
    return df.join(air_flag_rows(shipment_routes, policy), "vendor_tracking_id", "left")


def hot_tracking_ids(df: DataFrame, rows_per_task: int = 2_000_000) -> DataFrame:
    """``(vendor_tracking_id, _salts)`` for ids with more than ``rows_per_task`` rows in ``df``.

    One partial-then-final count by tracking id. Each listed id holds more than
    ``rows_per_task`` rows, so the list has at most (rows / ``rows_per_task``)
    entries, which bounds its broadcast. ``_salts`` is
    ``ceil(rows / rows_per_task)``, the number of tasks its rows are spread over.
    """
    counts = df.groupBy("vendor_tracking_id").agg(F.count(F.lit(1)).alias("_rows"))
    return F.broadcast(counts.where(F.col("_rows") > rows_per_task).select(
        "vendor_tracking_id", F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_salts")))


def attach_weight_and_air_salted(df: DataFrame, hot: DataFrame, weight_profiles: DataFrame,
                                 shipment_routes: DataFrame,
                                 policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """:func:`attach_weight` and :func:`attach_air_flag` for the rows of hot tracking ids.

    ``hot`` comes from :func:`hot_tracking_ids` and lists every id of ``df``.
    Each row goes to one of its id's ``_salts`` parts by a deterministic hash of
    the row (a retried task routes rows the same way), and the id's profile and
    route rows are repeated once per part, so the join on (id, part) gives
    exactly the rows of the plain join while no task holds more than about
    ``rows_per_task`` rows of one id.
    """
    key = ["vendor_tracking_id", "_salt"]
    rows = df.join(hot, "vendor_tracking_id").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_salts")).cast("int"))

    def per_part(side: DataFrame) -> DataFrame:
        return (side.join(hot, "vendor_tracking_id")
                .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
                .drop("_salts"))

    weights = per_part(profiled_weight_rows(weight_profiles))
    routes = per_part(air_flag_rows(shipment_routes, policy))
    return (rows.join(weights, key, "left").join(routes, key, "left")
            .drop("_salt", "_salts"))


def _lookup_pincode(side: str):
    """Pincode to look up: reverse pickups swap the pickup and delivery addresses."""
    rvp = F.col("shipment_type") == "rvp"
    src, dst = F.col("source_address_pincode"), F.col("destination_address_pincode")
    return F.when(rvp, src if side == "destination" else dst).otherwise(
        dst if side == "destination" else src)


def geo_dimension(geo: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """``geo`` prepared for lookups: broadcast when a bounded count proves it small."""
    return bounded_broadcast(geo, max_broadcast_rows)


def attach_destination_geo(df: DataFrame, geo: DataFrame, max_broadcast_rows: int | None = 1_000_000) -> DataFrame:
    """Add destination pincode, city, state and zone from ``geo``.

    The key is the pickup address for reverse pickups (type exactly 'rvp'),
    otherwise the delivery address. Pass ``max_broadcast_rows=None`` when
    ``geo`` already went through :func:`geo_dimension`.
    """
    if max_broadcast_rows is not None:
        geo = geo_dimension(geo, max_broadcast_rows)
    dim = geo.select(
        F.col("pincode").alias("destination_pincode"), F.col("city").alias("destination_city"),
        F.col("state").alias("destination_state"), F.col("zone").alias("destination_zone"),
    )
    return df.join(dim, _lookup_pincode("destination") == dim["destination_pincode"], "left")


def attach_source_geo(df: DataFrame, geo: DataFrame, max_broadcast_rows: int | None = 1_000_000) -> DataFrame:
    """Add source pincode, city and state from ``geo`` (mirror of the destination lookup)."""
    if max_broadcast_rows is not None:
        geo = geo_dimension(geo, max_broadcast_rows)
    dim = geo.select(
        F.col("pincode").alias("source_pincode"), F.col("city").alias("source_city"),
        F.col("state").alias("source_state"),
    )
    return df.join(dim, _lookup_pincode("source") == dim["source_pincode"], "left")


def with_shipment_attributes(df: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Add billing month, SLA, billed weight, weight slab and value band."""
    return df.withColumns({
        "actual_month": A.billing_month(),
        "sla": A.sla_days(policy),
        "billable_weight_grams": A.billable_grams(policy=policy),
    }).withColumns({
        "weight_bucket_min": A.slab_min(policy=policy),
        "asp_bucket": A.value_band(policy=policy),
    })


def rate_card_dimension(rate_card: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """``rate_card`` prepared for matching: broadcast when a bounded count proves it small."""
    return bounded_broadcast(rate_card, max_broadcast_rows)


def match_rate_card(df: DataFrame, rate_card: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY,
                    max_broadcast_rows: int | None = 1_000_000, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Match each enriched shipment to every card row of its zone, month and slab.

    SLA is deliberately not a key: a cell with several SLA bands yields one row
    per band, and each pricing rule decides per row whether its band applies.
    A miss keeps the shipment with all card columns NULL. ``also_by`` names
    further columns that both sides have and that must agree. Pass
    ``max_broadcast_rows=None`` when the card already went through
    :func:`rate_card_dimension`.
    """
    priced = df.withColumn("pricing_zone", A.pricing_zone(policy))
    card = rate_card if max_broadcast_rows is None else rate_card_dimension(rate_card, max_broadcast_rows)
    cond = [
        priced["pricing_zone"] == card["lzn"],
        priced["actual_month"] == card["rate_card_month"],
        priced["weight_bucket_min"] == card["weight_bucket_min"],
        *(priced[name] == card[name] for name in also_by),
    ]
    return priced.join(card, cond, "left").drop(card["weight_bucket_min"], *(card[name] for name in also_by))


def seller_daily_volume(shipments: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Non-NULL tracking ids per own-network pickup seller and origin-facility date.

    Reads the raw table (before eligibility), so short ids, placeholders and
    returns all count. Partial aggregation runs before the shuffle, so a hot
    seller-day is reduced to one row per map task before it moves.
    """
    return (
        shipments.where((F.col("seller_type") == policy.pickup_seller_type)
                        & (F.col("shipment_carrier") == policy.own_carrier))
        .groupBy("seller_id",
                 F.to_date("received_at_origin_facility_datetime").alias("received_at_origin_facility_date"))
        .agg(F.count("vendor_tracking_id").alias("no_of_daily_first_mile_shipments"))
    )


def seller_day_stats(shipments: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per seller and origin-facility date: the first-mile volume and the eligible-row load.

    ``no_of_daily_first_mile_shipments`` equals :func:`seller_daily_volume`
    (NULL where the seller-day has no own-network pickup-seller row), and
    ``eligible_rows`` counts the rows that will look the volume up. One
    partial-then-final aggregation over the raw table computes both.
    """
    counted = (F.col("seller_type") == policy.pickup_seller_type) & (F.col("shipment_carrier") == policy.own_carrier)
    has_counted_rows = F.count(F.when(counted, F.lit(1))) > 0
    return (
        shipments.groupBy("seller_id",
                          F.to_date("received_at_origin_facility_datetime").alias("received_at_origin_facility_date"))
        .agg(F.when(has_counted_rows, F.count(F.when(counted, F.col("vendor_tracking_id"))))
             .alias("no_of_daily_first_mile_shipments"),
             F.count(F.when(eligibility(policy), F.lit(1))).alias("eligible_rows"))
    )


NULL_KEY_PARTS = 10_000


def attach_seller_volume(df: DataFrame, stats: DataFrame, rows_per_task: int = 2_000_000) -> DataFrame:
    """Add the seller-day volume to every shipment of that seller and origin-facility day.

    ``stats`` comes from :func:`seller_day_stats`; it has one row per
    seller-day, so the join never multiplies rows.

    Skew: a seller-day whose eligible rows exceed ``rows_per_task`` is hot.
    Its rows are spread over ``ceil(rows / rows_per_task)`` salt values (a
    deterministic hash of the row, so a retried task routes rows the same
    way), and only its volume row is repeated once per salt. Since every hot
    seller-day holds more than ``rows_per_task`` rows, there are at most
    (all rows / ``rows_per_task``) of them, which bounds the broadcast list.
    Adaptive execution broadcasts the whole volume table when it is small.
    """
    keys = ["seller_id", "received_at_origin_facility_date"]
    keyed = df.withColumn("received_at_origin_facility_date",
                          F.to_date("received_at_origin_facility_datetime"))
    hot = F.broadcast(
        stats.where(F.col("eligible_rows") > rows_per_task)
        .select(*keys, F.ceil(F.col("eligible_rows") / rows_per_task).cast("int").alias("_salts")))
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salted = (keyed.join(hot, keys, "left")
              # A row without a seller or day finds no volume, so any part will do for it.
              .withColumn("_salt", F.when(F.col(keys[0]).isNull() | F.col(keys[1]).isNull(),
                                          F.pmod(row_hash, F.lit(NULL_KEY_PARTS)).cast("int"))
                          .when(F.col("_salts").isNull(), F.lit(0))
                          .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int"))))
    volume = (stats.join(hot, keys, "left")
              .select(*keys, "no_of_daily_first_mile_shipments",
                      F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
                      .alias("_salt")))
    return salted.join(volume, keys + ["_salt"], "left").drop("_salt", "_salts")
