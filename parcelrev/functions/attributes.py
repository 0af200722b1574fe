"""Column builders for the per-shipment attributes used in pricing.

Each function returns a Spark ``Column`` made of built-in expressions only, so
everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy


def _c(name_or_col) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def billing_start() -> Column:
    """First known of dispatch, first-received and created times."""
    return F.coalesce(
        F.col("shipment_dispatch_datetime"),
        F.col("shipment_first_received_at_datetime"),
        F.col("shipment_created_at_datetime"),
    )


def billing_end() -> Column:
    """Delivered time, or else the promised time."""
    return F.coalesce(F.col("shipment_delivered_at_datetime"), F.col("logistics_promise_datetime"))


def billing_month() -> Column:
    """Month number (1-12, no year) of the billing start."""
    return F.month(billing_start())


def sla_days(policy: RevenuePolicy = DEFAULT_POLICY) -> Column:
    """Calendar days from billing start to end; negative counts become a fixed value."""
    days = F.datediff(F.to_date(billing_end()), F.to_date(billing_start()))
    return F.when(days < 0, F.lit(policy.negative_sla_days)).otherwise(days)


def sla_bucket(sla="sla", policy: RevenuePolicy = DEFAULT_POLICY) -> Column:
    """'<= 3 Days' for an express transit time, otherwise (unknown too) '> 3 Days'."""
    return F.when(_c(sla) < policy.express_sla_below, F.lit("<= 3 Days")).otherwise(F.lit("> 3 Days"))


def profiled_weight(dead="shipment_dead_weight", volumetric="volumetric_weight") -> Column:
    """Dead weight if strictly above the volumetric weight, else the volumetric weight.

    Deliberately not ``greatest``: an unknown volumetric weight yields NULL.
    """
    return F.when(_c(dead) > _c(volumetric), _c(dead)).otherwise(_c(volumetric))


def billable_grams(weight="profiled_weight", tracking_id="vendor_tracking_id",
                   policy: RevenuePolicy = DEFAULT_POLICY) -> Column:
    """Billed grams: defaults for a missing or zero weight, a replacement above the cap."""
    w = _c(weight)
    default = (
        F.when(F.substring(_c(tracking_id), 1, len(policy.default_prefix)) == policy.default_prefix,
               F.lit(policy.default_weight_prefixed))
        .otherwise(F.lit(policy.default_weight_other))
    )
    return (
        F.when(w.isNull() | (w == 0), default)
        .when(w <= policy.weight_cap, w)
        .otherwise(F.lit(policy.weight_over_cap))
    ).cast("double")


def slab_min(grams="billable_weight_grams", policy: RevenuePolicy = DEFAULT_POLICY) -> Column:
    """Largest multiple of the slab width not above the billed grams (BIGINT)."""
    return (F.floor(_c(grams) / policy.slab_grams) * policy.slab_grams).cast("bigint")


def slab_label(slab="weight_bucket_min", policy: RevenuePolicy = DEFAULT_POLICY) -> Column:
    """'<min>-<min+width>' label of a weight slab."""
    s = _c(slab)
    return F.concat(s.cast("string"), F.lit("-"), (s + policy.slab_grams).cast("string"))


def value_band(value="shipment_value", policy: RevenuePolicy = DEFAULT_POLICY) -> Column:
    """Selling-price band, first matching threshold wins; unknown values take the lowest."""
    v = _c(value)
    expr = None
    for bound, label in policy.value_bands:
        cond = v > bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(policy.lowest_value_band))


def pricing_zone(policy: RevenuePolicy = DEFAULT_POLICY) -> Column:
    """One of the eight rate-card zones, by the ordered routing rules.

    Needs ``fin_zone``, ``lzn_flag``, ``sla``, ``source_city``,
    ``destination_city``, ``destination_state`` and ``destination_zone``.
    """
    fin_zone = F.col("fin_zone")
    express = F.col("sla") < policy.express_sla_below
    src, dst = F.col("source_city"), F.col("destination_city")
    metro_lane = src.isin(*policy.metro_cities) & dst.isin(*policy.metro_cities) & (src != dst)
    return (
        F.when(fin_zone == "INTRACITY", F.lit("LOCAL"))
        .when(fin_zone.isin("INTRAZONE", "Missing"), F.lit("ZONAL"))
        .when(metro_lane,
              F.when(express, F.lit("METRO_EXPRESS")).otherwise(F.lit("METRO_NONEXPRESS")))
        .when(F.col("destination_state").isin(*policy.remote_states), F.lit("JK_NE"))
        .when((F.col("lzn_flag") == policy.national_lzn_flag)
              & F.col("destination_zone").isin(*policy.express_dest_zones),
              F.when(express, F.lit("ROI_EXPRESS")).otherwise(F.lit("ROI_STANDARD")))
        .otherwise(F.lit("ROI_BLENDED"))
    )
