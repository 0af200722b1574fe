"""Jobs that store the revenue fact: whole-table replace and month folders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrev.operators.dimensions import bounded_broadcast, fits_broadcast
from parcelrev.operators.shipments import eligible_shipments
from parcelrev.plans import steps
from parcelrev.plans.revenue import (REVENUE_INPUTS, RevenueInputs, catalog_inputs, fact_from_parts, matched_parts,
                                     revenue_fact)
from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy
from parcelrev.schemas import FACT_COLUMNS, FACT_KEYS, REPORT_SUM
from parcelrev.session import work_dir
from parcelrev.sources.sinks import overwrite_fact as write_fact
from parcelrev.sources.sinks import (committed_versions, read_fact, read_snapshot, read_version,
                                     write_snapshot)


# Ids or fingerprints of changed rows, up to this many, are shipped to every task (about 300 MB),
# so that a small change does not shuffle the large tables it is looked up in.
CHANGES_TO_BROADCAST = 3_000_000


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a fresh working folder and read back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_snapshot(df, work_dir(spark, name)))


def overwrite_fact(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compute the fact, replace ``target`` with it, and return the stored table."""
    target = target or work_dir(spark, "revenue-fact")
    write_fact(steps.revenue_fact(spark, root), target)
    return read_fact(spark, target)


def control_totals(fact: DataFrame) -> DataFrame:
    """Per measure of a stored fact: its total, the rows where it is neither NULL nor 0, and all rows.

    One pass adds everything up; the measures then become rows.
    """
    measures = [name for name in FACT_COLUMNS if name not in FACT_KEYS]
    totals = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.array(*(
        F.struct(F.lit(name).alias("measure"), F.sum(name).cast(REPORT_SUM).alias("total"),
                 F.count_if(F.col(name) != 0).alias("nonzero_rows")) for name in measures)).alias("totals"))
    return totals.select(F.inline("totals"), "fact_rows")


def refresh_catalog_fact(spark: SparkSession, tables: dict[str, str] | None = None,
                         target: str = "revenue_fact") -> DataFrame:
    """Run the revenue job on catalog tables: replace ``target`` and return its control totals.

    ``tables`` maps an input's name to the name of its table where the two differ. The totals are
    read from the stored table, so they tell what its readers see.
    """
    names = {name: name for name in REVENUE_INPUTS} | (tables or {})
    write_fact(revenue_fact(catalog_inputs(spark, names)), target)
    return control_totals(read_fact(spark, target))


def with_dispatch_month(fact: DataFrame) -> DataFrame:
    """The fact with ``dispatch_month`` (yyyyMM of the dispatch date key) appended."""
    return fact.select(*FACT_COLUMNS,
                       (F.col("shipment_dispatch_date_key") / 100).cast("int").alias("dispatch_month"))


def write_by_dispatch_month(fact: DataFrame, target: str) -> str:
    """Store the fact as one folder per dispatch month (NULL months in their own folder).

    Rows are clustered by month before the write so each task writes few
    month folders, and a month too large for one task is split between several.
    The whole output is replaced as one committed snapshot.
    """
    out = with_dispatch_month(fact).hint("rebalance", "dispatch_month")
    return write_snapshot(out, target, partition_by="dispatch_month")


def revenue_fact_by_dispatch_month(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the fact partitioned by dispatch month and read all folders back."""
    target = target or work_dir(spark, "revenue-fact-by-month")
    write_by_dispatch_month(steps.revenue_fact(spark, root), target)
    back = read_snapshot(spark, target)
    return back.select(*FACT_COLUMNS, F.col("dispatch_month").cast("int"))


def touched_tracking_ids(inputs: RevenueInputs, late_batch: DataFrame,
                         policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Tracking ids whose fact rows a late batch can change.

    These are the ids in the batch, plus every eligible shipment of a seller-day
    whose first-mile volume the batch changes, because the volume decides the
    pickup tier of all shipments of that seller-day.
    """
    counted = ((F.col("seller_type") == policy.pickup_seller_type)
               & (F.col("shipment_carrier") == policy.own_carrier)
               & F.col("vendor_tracking_id").isNotNull())
    day = F.to_date("received_at_origin_facility_datetime")
    changed_days = (late_batch.where(counted)
                    .select("seller_id", day.alias("received_at_origin_facility_date")).distinct())
    same_day = (eligible_shipments(inputs.shipments, policy)
                .withColumn("received_at_origin_facility_date", day)
                .join(bounded_broadcast(changed_days), ["seller_id", "received_at_origin_facility_date"], "left_semi")
                .select("vendor_tracking_id"))
    return (late_batch.select("vendor_tracking_id").unionByName(same_day)
            .where(F.col("vendor_tracking_id").isNotNull()).distinct())


def upsert_fact(target: str, inputs: RevenueInputs, late_batch: DataFrame,
                policy: RevenuePolicy = DEFAULT_POLICY) -> str:
    """Merge a late batch of shipment records into the fact stored at ``target``.

    ``inputs.shipments`` must already include the late rows. Fact rows of the
    touched tracking ids are recomputed from the updated inputs; all other rows
    are kept as stored. The merged table is committed as a new snapshot, so
    readers switch from the old table to the new one at once.

    The touched ids are listed once and broadcast where they are few enough, so
    neither the stored fact nor the inputs are shuffled to find their rows.
    """
    spark = late_batch.sparkSession
    touched = bounded_broadcast(_stored(touched_tracking_ids(inputs, late_batch, policy), "touched-ids"),
                                CHANGES_TO_BROADCAST)
    inputs = replace(inputs, **{name: getattr(inputs, name).join(touched, "vendor_tracking_id", "left_semi")
                                for name in ("weight_profiles", "shipment_routes")})
    recomputed = fact_from_parts(*matched_parts(inputs, policy, only_ids=touched), policy)
    kept = read_fact(spark, target).join(touched, "vendor_tracking_id", "left_anti")
    return write_snapshot(kept.unionByName(recomputed).select(*FACT_COLUMNS), target)


def snapshot_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two versions of a table, counted as a multiset.

    ``(change, *columns, copies)``: ``added`` rows are in ``new`` more often
    than in ``old``, ``removed`` rows the other way round, and ``copies`` says
    by how many. A row whose sums changed shows as one removed and one added
    row. Rows are compared whole, NULLs equal to NULLs; the charge sums are
    decimals, so an unchanged group recomputed in another order compares
    equal.

    Rows are first counted by a fingerprint of 128 bits, which is all that is
    shuffled of unchanged rows. Only rows whose fingerprint occurs more often in
    one version are then compared by their values; where these are most of a
    large table, all rows are.
    """
    cols = new.columns
    side, prints = "__side", ["__print1", "__print2"]
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    nulls = F.array(*(F.col(c).isNull() for c in cols))
    tagged = (old.select(*cols, F.lit(-1).alias(side))
              .unionByName(new.select(*cols, F.lit(1).alias(side)))
              .withColumns({prints[0]: F.xxhash64(nulls, *cols), prints[1]: F.xxhash64(*reversed(cols), nulls)}))
    changed = _stored(tagged.groupBy(*prints).agg(F.sum(side).alias("net")).where(F.col("net") != 0).select(*prints),
                      "changed-rows")
    if fits_broadcast(changed, CHANGES_TO_BROADCAST):
        tagged = tagged.join(F.broadcast(changed), prints, "left_semi")
    net = tagged.groupBy(*cols).agg(F.sum(side).alias("copies")).where(F.col("copies") != 0)
    return net.select(F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"),
                      *cols, F.abs("copies").alias("copies"))


def fact_delta(spark: SparkSession, target: str, older: str | None = None,
               newer: str | None = None) -> DataFrame:
    """Fact rows changed between two committed versions of the fact at ``target``.

    By default the last two versions, as left by a rerun or a late-batch
    merge, so the change can be audited before the new figures are used.
    """
    versions = committed_versions(spark, target)
    if newer is None:
        newer = versions[-1] if versions else None
    if older is None:
        earlier = [v for v in versions if newer is not None and v < newer]
        older = earlier[-1] if earlier else None
    if older is None or newer is None:
        raise FileNotFoundError(f"{target} needs two committed versions to compare")
    return snapshot_delta(read_version(spark, target, older).select(*FACT_COLUMNS),
                          read_version(spark, target, newer).select(*FACT_COLUMNS))
