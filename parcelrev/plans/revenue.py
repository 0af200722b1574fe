"""The revenue job as one lazy Catalyst plan.

``RevenueInputs`` holds the five inputs; :func:`priced_rows` enriches, matches
and prices every eligible shipment row; :func:`revenue_fact` rolls the priced
rows up into the 36-column fact.

Shuffle layout, chosen so the big data moves as little as possible:

1. eligible shipments join the seller-day volume (shuffle on seller and day,
   or broadcast when adaptive execution finds the volume small); tracking ids
   with more rows than one task should hold are counted and set aside on a
   salted side path with its own rollup;
2. weight profiles and routes join on the tracking id; both joins share one
   hash partitioning on the tracking id;
3. geography and the rate card are size-checked broadcasts that keep it;
4. the rollup groups by 21 keys that include the tracking id, so its final
   aggregation reuses that partitioning and needs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrev.operators import enrich as E
from parcelrev.operators.fact import price_rows, priced_with_keys, rollup_fact
from parcelrev.operators.shipments import eligible_shipments
from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy
from parcelrev.schemas import INPUT_SCHEMAS, REVENUE_SHIPMENT_COLUMNS
from parcelrev.sources.tables import read_input, scan_source


REVENUE_INPUTS = ("shipments", "weight_profiles", "shipment_routes", "geo", "rate_card")


@dataclass(frozen=True)
class RevenueInputs:
    shipments: DataFrame
    weight_profiles: DataFrame
    shipment_routes: DataFrame
    geo: DataFrame
    rate_card: DataFrame


def load_inputs(spark: SparkSession, root: str) -> RevenueInputs:
    """Read the five inputs from a folder of Parquet tables with declared schemas."""
    return RevenueInputs(
        shipments=read_input(spark, root, "shipments", REVENUE_SHIPMENT_COLUMNS),
        weight_profiles=read_input(spark, root, "weight_profiles",
                                   ["vendor_tracking_id", "shipment_dead_weight", "volumetric_weight"]),
        shipment_routes=read_input(spark, root, "shipment_routes"),
        geo=read_input(spark, root, "geo"),
        rate_card=read_input(spark, root, "rate_card"),
    )


def catalog_inputs(spark: SparkSession, tables: dict[str, str]) -> RevenueInputs:
    """The five inputs from catalog tables: ``tables`` names the table of each input."""
    columns = {"shipments": REVENUE_SHIPMENT_COLUMNS,
               "weight_profiles": ["vendor_tracking_id", "shipment_dead_weight", "volumetric_weight"]}
    return RevenueInputs(**{
        name: scan_source(spark, tables[name], INPUT_SCHEMAS[name], columns.get(name))
        for name in REVENUE_INPUTS})


def enriched_parts(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY,
                   with_volume: bool = True, rows_per_task: int = 2_000_000,
                   only_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Eligible shipments with volume, weight, air flag, geography and attributes, in two parts.

    The first part holds the tracking ids with at most ``rows_per_task`` rows,
    hash-partitioned once by tracking id; the second holds the hot ids (a large
    group of copies of one shipment), salted over several tasks. Together they
    are every eligible row exactly once. ``only_ids`` (a DataFrame with
    ``vendor_tracking_id``) restricts the priced shipments to those ids;
    seller-day volumes still count the whole raw table.
    """
    # A number per row, taken straight off the scan (before any shuffle, so a retried
    # task numbers its split the same way). The salted joins hash whole rows; with
    # it, exact copies of one shipment spread over the salts instead of sharing one.
    df = eligible_shipments(inputs.shipments, policy).withColumn("_row", F.monotonically_increasing_id())
    if only_ids is not None:
        df = df.join(only_ids.select("vendor_tracking_id").distinct(), "vendor_tracking_id", "left_semi")
    hot = E.hot_tracking_ids(df, rows_per_task)
    normal = df.join(hot, "vendor_tracking_id", "left_anti")
    heavy = df.join(hot, "vendor_tracking_id", "left_semi")
    if with_volume:
        stats = E.seller_day_stats(inputs.shipments, policy)
        normal = E.attach_seller_volume(normal, stats, rows_per_task)
        heavy = E.attach_seller_volume(heavy, stats, rows_per_task)
    # One hash partitioning on the tracking id serves the weight and route joins and
    # the final rollup; it is the shuffle those joins would need anyway at scale.
    normal = normal.repartition("vendor_tracking_id")
    normal = E.attach_weight(normal, inputs.weight_profiles)
    normal = E.attach_air_flag(normal, inputs.shipment_routes, policy)
    heavy = E.attach_weight_and_air_salted(heavy, hot, inputs.weight_profiles, inputs.shipment_routes, policy)
    geo = E.geo_dimension(inputs.geo)

    def located(part: DataFrame) -> DataFrame:
        part = E.attach_destination_geo(part, geo, max_broadcast_rows=None)
        part = E.attach_source_geo(part, geo, max_broadcast_rows=None)
        return E.with_shipment_attributes(part, policy)

    return located(normal.drop("_row")), located(heavy.select(*normal.columns).drop("_row"))


def enriched_shipments(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY,
                       with_volume: bool = True, rows_per_task: int = 2_000_000,
                       only_ids: DataFrame | None = None) -> DataFrame:
    """Every eligible shipment row, enriched; the union of :func:`enriched_parts`."""
    normal, heavy = enriched_parts(inputs, policy, with_volume, rows_per_task, only_ids)
    return normal.unionByName(heavy)


def matched_parts(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY,
                  rows_per_task: int = 2_000_000, only_ids: DataFrame | None = None):
    """Both parts of :func:`enriched_parts` matched to the rate card (checked for size once)."""
    card = E.rate_card_dimension(inputs.rate_card)
    return tuple(E.match_rate_card(part, card, policy, max_broadcast_rows=None)
                 for part in enriched_parts(inputs, policy, rows_per_task=rows_per_task,
                                            only_ids=only_ids))


def matched_rows(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Enriched shipments matched to every rate-card row of their zone, month and slab."""
    normal, heavy = matched_parts(inputs, policy)
    return normal.unionByName(heavy)


def priced_rows(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Matched rows with the thirteen charges, the tier label and the fact keys."""
    normal, heavy = matched_parts(inputs, policy)
    return priced_with_keys(normal, policy).unionByName(priced_with_keys(heavy, policy))


def priced_by_shipment(inputs: RevenueInputs, summarise: Callable[[DataFrame], DataFrame],
                       policy: RevenuePolicy = DEFAULT_POLICY, only_ids: DataFrame | None = None) -> DataFrame:
    """``summarise`` applied to all priced rows, for summaries grouped by tracking id and whatever else.

    Each part is summarised on its own: no tracking id is in both, and the
    first part's rows lie together by tracking id already.
    """
    normal, heavy = matched_parts(inputs, policy, only_ids=only_ids)
    return summarise(price_rows(normal, policy)).unionByName(summarise(price_rows(heavy, policy)))


def fact_from_parts(normal: DataFrame, heavy: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Roll up each matched part on its own and union the two facts.

    The tracking id is a fact key, so the two parts never share a group and
    the union is the rollup of all rows. The normal part's rollup reuses its
    tracking-id partitioning; the hot part's is partially aggregated in its
    salted tasks before it shuffles on the fact keys.
    """
    return rollup_fact(priced_with_keys(normal, policy)).unionByName(
        rollup_fact(priced_with_keys(heavy, policy)))


def revenue_fact(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY,
                 rows_per_task: int = 2_000_000) -> DataFrame:
    """The 36-column revenue fact over the whole input."""
    return fact_from_parts(*matched_parts(inputs, policy, rows_per_task), policy)
