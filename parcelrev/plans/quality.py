"""Data-quality checks on the inputs and on the revenue job's own output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelrev.operators import enrich as E
from parcelrev.operators import shipments as S
from parcelrev.plans import steps
from parcelrev.plans.revenue import fact_from_parts, load_inputs, matched_parts, revenue_fact
from parcelrev.operators.fact import priced_with_keys
from parcelrev.policy import DEFAULT_POLICY, PRICING_ZONES, RevenuePolicy
from parcelrev.schemas import CHARGE_COLUMNS, RATE_COLUMNS, REPORT_SUM, SHIPMENTS
from parcelrev.sources.sinks import write_snapshot
from parcelrev.sources.sinks import read_fact
from parcelrev.sources.tables import read_input
from parcelrev.session import work_dir


def rejection_reason(policy: RevenuePolicy = DEFAULT_POLICY):
    """First reason a shipment row is not priced, or 'eligible'."""
    tid, carrier = F.col("vendor_tracking_id"), F.col("shipment_carrier")
    return (
        F.when(tid.isNull(), "null_tracking_id")
        .when(F.length(tid) <= policy.min_tracking_id_length, "short_tracking_id")
        .when(tid == policy.unassigned_tracking_id, "not_assigned")
        .when(carrier.isNull(), "null_carrier")
        .when(~carrier.isin(policy.own_carrier, policy.third_party_carrier), "other_carrier")
        .otherwise("eligible")
    )


def classify_shipments(shipments: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Every shipment row, unchanged, with its validation ``reason``."""
    return shipments.withColumn("reason", rejection_reason(policy))


def quarantine_rejected(shipments: DataFrame, target: str,
                        policy: RevenuePolicy = DEFAULT_POLICY) -> str:
    """Write every non-eligible row, unchanged and with its reason, as a snapshot of ``target``."""
    rejected = classify_shipments(shipments, policy).where(F.col("reason") != "eligible")
    return write_snapshot(rejected, target)


def validation_counts(shipments: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Shipment rows per validation reason (the counts add up to the table)."""
    return (classify_shipments(shipments.select("vendor_tracking_id", "shipment_carrier"), policy)
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def shipment_validation_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Count shipment rows by reason, quarantining the rejected rows first."""
    shipments = read_input(spark, root, "shipments")
    quarantine_rejected(shipments, quarantine or work_dir(spark, "shipment-quarantine"))
    return validation_counts(shipments)


def duplicate_shipment_report(spark: SparkSession, root: str) -> DataFrame:
    """Tracking ids on several raw rows: all rows, distinct rows and distinct statuses.

    Exact repeats collapse in a first aggregation over all columns (with
    map-side partial aggregation), then a second one counts per id.
    """
    raw = read_input(spark, root, "shipments").where(F.col("vendor_tracking_id").isNotNull())
    distinct_rows = raw.groupBy(*SHIPMENTS.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))
    return (distinct_rows.groupBy("vendor_tracking_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("shipment_current_status").alias("statuses"))
        .where(F.col("rows") > 1))


def rate_card_cells(spark: SparkSession, months: int = 12, max_slab: int = 15000,
                    slab: int = 500) -> DataFrame:
    """The grid of expected rate-card cells: every zone, month and slab (2,976 by default)."""
    zones = F.array(*[F.lit(z) for z in PRICING_ZONES])
    return (spark.range(1)
            .select(F.explode(zones).alias("lzn"))
            .select("lzn", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("rate_card_month"))
            .select("lzn", "rate_card_month",
                    F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max_slab).cast("bigint"),
                                         F.lit(slab).cast("bigint"))).alias("weight_bucket_min")))


def rate_card_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Rate-card cells that are missing, repeated, overlapping or lack rates.

    Overlap is found without pairing rows: within a cell, distinct SLA bands
    sorted by lower bound overlap exactly when one starts on or before the
    highest upper bound of the bands before it.
    """
    card = read_input(spark, root, "rate_card")
    cell = ["lzn", "rate_card_month", "weight_bucket_min"]
    any_null_rate = None
    for c in RATE_COLUMNS:
        any_null_rate = F.col(c).isNull() if any_null_rate is None else any_null_rate | F.col(c).isNull()
    counts = card.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("card_rows"),
        F.count(F.when(any_null_rate, F.lit(1))).alias("null_rate_rows"))
    distinct = card.distinct().where(F.col("min_promised_sla") <= F.col("max_promised_sla"))
    w = Window.partitionBy(*cell).orderBy("min_promised_sla", "max_promised_sla") \
        .rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (distinct.withColumn("prev_max", F.max("max_promised_sla").over(w))
                .groupBy(*cell).agg(
                    F.count(F.lit(1)).alias("distinct_rows"),
                    F.max(F.coalesce(F.col("min_promised_sla") <= F.col("prev_max"), F.lit(False)))
                    .alias("overlapping")))
    all_distinct = card.distinct().groupBy(*cell).agg(F.count(F.lit(1)).alias("distinct_all"))
    cells = rate_card_cells(spark).unionByName(card.select(*cell)).distinct()
    out = (cells.join(counts, cell, "left").join(all_distinct, cell, "left")
           .join(overlaps, cell, "left")
           .select(*cell,
                   F.coalesce("card_rows", F.lit(0)).cast("bigint").alias("card_rows"),
                   (F.coalesce("card_rows", F.lit(0)) - F.coalesce("distinct_all", F.lit(0)))
                   .cast("bigint").alias("repeated_rows"),
                   F.coalesce("overlapping", F.lit(False)).alias("overlapping"),
                   F.coalesce("null_rate_rows", F.lit(0)).cast("bigint").alias("null_rate_rows")))
    return out.where((F.col("card_rows") == 0) | (F.col("repeated_rows") > 0)
                     | F.col("overlapping") | (F.col("null_rate_rows") > 0))


def geo_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes that are repeated or carry a NULL city, state or zone."""
    geo = read_input(spark, root, "geo")
    has_null = F.col("city").isNull() | F.col("state").isNull() | F.col("zone").isNull()
    per_row = geo.groupBy("pincode", "city", "state", "zone").agg(
        F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("pincode").agg(
        F.sum("copies").cast("bigint").alias("geo_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("city").alias("cities"),
        F.sum(F.when(has_null, F.col("copies")).otherwise(F.lit(0))).cast("bigint").alias("null_rows"))
        .where((F.col("geo_rows") > 1) | (F.col("null_rows") > 0)))


def rate_card_miss_report(spark: SparkSession, root: str) -> DataFrame:
    """Zone, month and slab combinations whose shipments found no rate-card row."""
    misses = steps.matched_shipments(spark, root).where(F.col("lzn").isNull())
    return misses.groupBy("pricing_zone", "actual_month", "weight_bucket_min").agg(
        F.count(F.lit(1)).alias("unpriced_rows"),
        F.countDistinct("vendor_tracking_id").alias("shipments"))


def fact_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tracking ids with more than one fact row, with the sources of the split."""
    inputs = load_inputs(spark, root)
    fact = revenue_fact(inputs)
    split = (fact.groupBy("vendor_tracking_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("first_mile_revenue_flag").alias("flags"),
        F.countDistinct("lzn").alias("lzns"))
        .where(F.col("fact_rows") > 1))
    eligible = (S.eligible_shipments(inputs.shipments).groupBy("vendor_tracking_id")
                .agg(F.count(F.lit(1)).alias("eligible_rows")))
    return split.join(eligible, "vendor_tracking_id", "left").select(
        "vendor_tracking_id", "fact_rows",
        F.coalesce("eligible_rows", F.lit(0)).cast("bigint").alias("eligible_rows"),
        "flags", "lzns")


def _totals_by_charge(df: DataFrame, alias: str) -> DataFrame:
    row = df.agg(*[F.sum(c).cast(REPORT_SUM).alias(c) for c in CHARGE_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in CHARGE_COLUMNS)
    return row.select(F.expr(f"stack({len(CHARGE_COLUMNS)}, {pairs}) AS (charge, {alias})"))


def revenue_reconciliation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per charge: total over the priced rows against total over the fact.

    With ``target``, the path or name of a stored fact, the table that people read is
    checked, and the shipments are priced once; without it, the fact is computed as well.
    """
    normal, heavy = matched_parts(load_inputs(spark, root))
    priced = priced_with_keys(normal).unionByName(priced_with_keys(heavy))
    fact = read_fact(spark, target) if target else fact_from_parts(normal, heavy)
    both = _totals_by_charge(priced, "priced_total").join(
        _totals_by_charge(fact, "fact_total"), "charge")
    return both.select("charge", "priced_total", "fact_total",
                       F.col("priced_total").eqNullSafe(F.col("fact_total")).alias("matches"))


def weight_discrepancy_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Declared against profiled weight per seller, to find under-declaring sellers."""
    shipments = read_input(spark, root, "shipments",
                           ["vendor_tracking_id", "seller_id", "shipment_carrier", "shipment_weight"])
    joined = E.attach_weight(S.eligible_shipments(shipments), read_input(spark, root, "weight_profiles"))
    compared = joined.where(F.col("shipment_weight").isNotNull() & F.col("profiled_weight").isNotNull())
    return compared.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("compared_rows"),
        F.sum("shipment_weight").alias("declared_weight"),
        F.sum("profiled_weight").alias("profiled_weight"),
        F.count(F.when(F.col("profiled_weight") > F.col("shipment_weight"), F.lit(1)))
        .alias("under_declared_rows"))


def seller_class_mismatch_report(spark: SparkSession, root: str,
                                 policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Sellers whose own-network shipments are classed differently by the two first-mile tests.

    The first-mile charge is paid when the seller type is the pickup type
    (``Non-FA``), while its tier label is given when ``shipment_fa_flag`` is 0.
    A row where exactly one of the two holds is billed without a tier label or
    labelled without a charge. Per seller: own-network eligible rows, rows
    where only the seller type qualifies, rows where only the flag qualifies,
    and their sum; sellers without such rows are left out. One partial and
    final aggregation by seller, so a seller holding a large share of the rows
    is reduced on the map side.
    """
    shipments = read_input(spark, root, "shipments", [
        "vendor_tracking_id", "seller_id", "seller_type", "shipment_fa_flag", "shipment_carrier"])
    own = S.eligible_shipments(shipments, policy).where(F.col("shipment_carrier") == policy.own_carrier)
    by_type = F.coalesce(F.col("seller_type") == policy.pickup_seller_type, F.lit(False))
    by_flag = F.coalesce(F.col("shipment_fa_flag") == 0, F.lit(False))
    report = own.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("own_rows"),
        F.count(F.when(by_type & ~by_flag, 1)).alias("type_only_rows"),
        F.count(F.when(by_flag & ~by_type, 1)).alias("flag_only_rows"))
    return (report.withColumn("mismatched_rows", F.col("type_only_rows") + F.col("flag_only_rows"))
            .where(F.col("mismatched_rows") > 0))


def rate_card_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per billing month, how many priced shipments found at least one rate-card row.

    A month with low coverage usually means its rates were not loaded, and
    every shipment of it would be billed without a rate. Counted per tracking
    id: first by (month, tracking id), so the many card rows one shipment can
    match collapse before the month totals, then by month. ``coverage`` is
    matched over all shipments of the month.
    """
    matched = steps.matched_shipments(spark, root)
    per_shipment = matched.groupBy("actual_month", "vendor_tracking_id").agg(
        F.count("lzn").alias("card_rows"))
    return (per_shipment.groupBy("actual_month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("card_rows") > 0, 1)).alias("matched_shipments"),
        F.sum("card_rows").alias("card_rows"))
        .withColumn("unmatched_shipments", F.col("shipments") - F.col("matched_shipments"))
        .withColumn("coverage", F.col("matched_shipments") / F.col("shipments")))
