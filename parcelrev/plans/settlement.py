"""What is owed and earned: payouts, repeated charges, cash held by hubs, risk cover, and revenue by month."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from parcelrev.functions.charges import BILLED_CHARGES, billed_amount
from parcelrev.operators.shipments import eligible_shipments
from parcelrev.plans.revenue import RevenueInputs, load_inputs, priced_by_shipment, revenue_fact
from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy
from parcelrev.schemas import REPORT_SUM, REVENUE_SHIPMENT_COLUMNS
from parcelrev.sources.tables import read_input

CASH_SUM = DecimalType(38, 2)

# Over the view ``fact``, the stored revenue fact.
SELLER_SETTLEMENT_SQL = f"""
WITH cash AS (
    SELECT seller_id, vendor_tracking_id, max(amount_collected) AS amount FROM shipments
    WHERE length(vendor_tracking_id) > 5 AND vendor_tracking_id <> 'not_assigned' AND shipment_carrier IN ('FSD', '3PL')
    GROUP BY ALL
), collected AS (
    SELECT seller_id, count(*) AS shipments, sum(coalesce(amount, 0)) AS collected FROM cash GROUP BY ALL
), billed AS (
    SELECT seller_id, sum({' + '.join(f'coalesce({name}, 0)' for name in BILLED_CHARGES)} - coalesce(replacement_discount, 0)) AS charges
    FROM fact GROUP BY ALL
)
SELECT c.seller_id, shipments, collected, charges, collected - charges AS payout
FROM collected c JOIN billed b ON c.seller_id IS NOT DISTINCT FROM b.seller_id
"""

# Over the view ``priced``, every priced row with its charges.
DUPLICATE_BILLING_CREDITS_SQL = f"""
SELECT seller_id, vendor_tracking_id, charge, count(*) AS times_billed, sum(amount) AS billed, max(amount) AS owed,
       sum(amount) - max(amount) AS credit
FROM (UNPIVOT (SELECT seller_id, vendor_tracking_id, {', '.join(BILLED_CHARGES)} FROM priced)
      ON {', '.join(BILLED_CHARGES)} INTO NAME charge VALUE amount)
WHERE amount > 0 GROUP BY seller_id, vendor_tracking_id, charge HAVING count(*) > 1
"""

COD_CASH_OUTSTANDING_SQL = """
WITH parcels AS (
    SELECT fsd_assigned_hub_id, shipment_delivered_at_datetime::DATE AS delivery_date, max(cod_amount_to_collect) AS due,
           coalesce(max(amount_collected), 0) AS collected
    FROM shipments
    WHERE length(vendor_tracking_id) > 5 AND vendor_tracking_id <> 'not_assigned' AND shipment_carrier = 'FSD'
      AND shipment_type = 'forward' AND payment_type = 'COD' AND coalesce(payment_mode, 'COD') = 'COD'
      AND shipment_delivered_at_datetime IS NOT NULL
    GROUP BY fsd_assigned_hub_id, delivery_date, vendor_tracking_id HAVING max(cod_amount_to_collect) > 0
), days AS (
    SELECT fsd_assigned_hub_id, delivery_date, count(*) AS parcels, sum(due) AS due, sum(collected) AS collected,
           sum(greatest(due - collected, 0)) AS shortfall
    FROM parcels GROUP BY fsd_assigned_hub_id, delivery_date
)
SELECT *, sum(shortfall) OVER (PARTITION BY fsd_assigned_hub_id ORDER BY delivery_date) AS outstanding FROM days
"""

# Over the view ``fact``, the stored revenue fact.
RISK_SURCHARGE_COVER_SQL = """
WITH parcels AS (
    SELECT seller_id, vendor_tracking_id, coalesce(max(shipment_value), 0) AS worth,
           coalesce(bool_or(shipment_current_status = 'lost'), false) AS lost
    FROM shipments
    WHERE length(vendor_tracking_id) > 5 AND vendor_tracking_id <> 'not_assigned' AND shipment_carrier = 'FSD'
      AND seller_type IN ('Non-FA', 'FA', 'WSR')
    GROUP BY seller_id, vendor_tracking_id
), covered AS (
    SELECT seller_id, count(*) AS shipments, count(*) FILTER (WHERE lost) AS lost_shipments,
           sum(CASE WHEN lost THEN worth ELSE 0 END) AS lost_value
    FROM parcels GROUP BY seller_id
), paid AS (
    SELECT seller_id, sum(coalesce(risk_surcharge, 0)) AS surcharge FROM fact GROUP BY seller_id
)
SELECT c.seller_id, shipments, surcharge, lost_shipments, lost_value, surcharge - lost_value AS balance
FROM covered c JOIN paid p ON c.seller_id IS NOT DISTINCT FROM p.seller_id
"""


def settle_sellers(shipments: DataFrame, fact: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Each seller's cash collected from customers, the charges billed, and the difference to pay out.

    ``shipments`` needs ``amount_collected``. A shipment's cash counts once, with the largest amount of its
    rows, while its charges add up over all its fact rows, as they are billed.
    """
    cash = (eligible_shipments(shipments, policy).groupBy("seller_id", "vendor_tracking_id")
            .agg(F.coalesce(F.max("amount_collected"), F.lit(0)).alias("collected")))
    # Both sides are added up in one grouping, which a missing seller id joins like any other.
    sides = (cash.select("seller_id", F.lit(1).alias("shipments"), F.col("collected").cast(REPORT_SUM), F.lit(0).cast(REPORT_SUM).alias("charges"))
             .unionByName(fact.select("seller_id", F.lit(0).alias("shipments"), F.lit(0).cast(REPORT_SUM).alias("collected"),
                                      billed_amount().cast(REPORT_SUM).alias("charges"))))
    return (sides.groupBy("seller_id").agg(F.sum("shipments").alias("shipments"), *(F.sum(c).cast(REPORT_SUM).alias(c) for c in ("collected", "charges")))
            .withColumn("payout", (F.col("collected") - F.col("charges")).cast(REPORT_SUM)))


def seller_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Every seller's payout: cash collected less charges billed."""
    cash = read_input(spark, root, "shipments", ["vendor_tracking_id", "shipment_carrier", "seller_id", "amount_collected"])
    return settle_sellers(cash, revenue_fact(load_inputs(spark, root)))


def repeated_charges(priced: DataFrame) -> DataFrame:
    """Charges that priced rows of one shipment bill to one seller more than once, with the credit due.

    A shipment owes each charge once, at its largest amount. All charges are added up in one grouping, and only
    those that need a credit become rows.
    """
    def billed(name: str):
        amount = F.when(F.col(name) > 0, F.col(name))
        return F.struct(F.lit(name).alias("charge"), F.count(amount).alias("times_billed"),
                        F.sum(amount).cast(REPORT_SUM).alias("billed"), F.max(amount).cast(REPORT_SUM).alias("owed"))

    return (priced.groupBy("seller_id", "vendor_tracking_id").agg(F.array(*map(billed, BILLED_CHARGES)).alias("charges"))
            .select("seller_id", "vendor_tracking_id", F.inline(F.filter("charges", lambda c: c["times_billed"] > 1)))
            .withColumn("credit", (F.col("billed") - F.col("owed")).cast(REPORT_SUM)))


def billing_credits(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """:func:`repeated_charges` of all priced rows."""
    return priced_by_shipment(inputs, repeated_charges, policy)


def duplicate_billing_credits(spark: SparkSession, root: str) -> DataFrame:
    """What sellers are billed more than once for the same shipment, as credit notes."""
    return billing_credits(load_inputs(spark, root))


def cash_outstanding(shipments: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per hub and day of delivery: cash due from customers, cash collected, and what the hub still owes.

    All rows of a parcel on a day are one delivery, with its largest amounts. Only parcels that collected too
    little add to the shortfall, so a surplus on one never hides cash missing on another.
    """
    cash = (F.col("payment_type") == "COD") & (F.coalesce("payment_mode", F.lit("COD")) == "COD")
    delivered = (eligible_shipments(shipments, policy)
                 .where((F.col("shipment_carrier") == policy.own_carrier) & (F.col("shipment_type") == "forward") & cash)
                 .withColumn("delivery_date", F.to_date("shipment_delivered_at_datetime")).where(F.col("delivery_date").isNotNull()))
    parcels = (delivered.groupBy("fsd_assigned_hub_id", "delivery_date", "vendor_tracking_id")
               .agg(F.max("cod_amount_to_collect").alias("due"), F.coalesce(F.max("amount_collected"), F.lit(0)).alias("collected"))
               .where(F.col("due") > 0).withColumn("shortfall", F.greatest(F.col("due") - F.col("collected"), F.lit(0))))
    days = parcels.groupBy("fsd_assigned_hub_id", "delivery_date").agg(
        F.count(F.lit(1)).alias("parcels"), *(F.sum(c).cast(CASH_SUM).alias(c) for c in ("due", "collected", "shortfall")))
    so_far = Window.partitionBy("fsd_assigned_hub_id").orderBy("delivery_date")
    return days.withColumn("outstanding", F.sum("shortfall").over(so_far).cast(CASH_SUM))


def cod_cash_outstanding(spark: SparkSession, root: str) -> DataFrame:
    """Cash on delivery that each hub collected and still owes, day by day."""
    return cash_outstanding(read_input(spark, root, "shipments", [
        "vendor_tracking_id", "shipment_carrier", "shipment_type", "payment_type", "payment_mode", "fsd_assigned_hub_id",
        "shipment_delivered_at_datetime", "cod_amount_to_collect", "amount_collected"]))


def risk_cover(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per seller that pays the risk surcharge: what it brings in, and the value of the parcels that were lost.

    The surcharge adds up as billed, while a lost parcel counts once, with the largest value of its rows.
    """
    def paid(priced: DataFrame) -> DataFrame:
        return priced.groupBy("seller_id", "vendor_tracking_id").agg(F.sum("risk_surcharge").cast(REPORT_SUM).alias("surcharge"))

    lost = F.coalesce(F.max(F.col("shipment_current_status") == "lost"), F.lit(False))
    covered = (eligible_shipments(inputs.shipments, policy)
               .where((F.col("shipment_carrier") == policy.own_carrier) & F.col("seller_type").isin(*policy.risk_seller_types))
               .groupBy("seller_id", "vendor_tracking_id")
               .agg(F.lit(1).alias("shipments"), lost.cast("int").alias("lost_shipments"), F.max("shipment_value").alias("value"))
               .withColumn("lost_value", F.when(F.col("lost_shipments") == 1, F.col("value")).cast(REPORT_SUM)).drop("value"))
    # Both sides are added up in one grouping, which a missing seller id joins like any other.
    sides = covered.unionByName(priced_by_shipment(inputs, paid, policy), allowMissingColumns=True)

    def total(name: str, kind=REPORT_SUM) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return (sides.groupBy("seller_id")
            .agg(total("shipments", "bigint"), total("surcharge"), total("lost_shipments", "bigint"), total("lost_value"))
            .where(F.col("shipments") > 0)
            .withColumn("balance", (F.col("surcharge") - F.col("lost_value")).cast(REPORT_SUM)))


def risk_surcharge_cover(spark: SparkSession, root: str) -> DataFrame:
    """Whether the risk surcharge of each seller covers the seller's lost parcels."""
    return risk_cover(load_inputs(spark, root))


def recognised_revenue(inputs: RevenueInputs, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Billed charges by the month they were billed in and the month that earned them, null while unearned.

    ``inputs.shipments`` needs ``rto_complete_datetime``: a parcel that went back is earned on its return.
    Each shipment is added up first, so that shipments are counted without a second shuffle of all rows.
    """
    def month(*times: str) -> Column:
        time = F.coalesce(*times)
        return F.year(time) * 100 + F.month(time)

    months = {"billed_month": month("shipment_dispatch_datetime", "shipment_first_received_at_datetime", "shipment_created_at_datetime"),
              "earned_month": month("shipment_delivered_at_datetime", "rto_complete_datetime")}

    def by_shipment(priced: DataFrame) -> DataFrame:
        return (priced.withColumns(months).groupBy("vendor_tracking_id", *months)
                .agg(F.sum(billed_amount()).cast(REPORT_SUM).alias("charges")))

    return (priced_by_shipment(inputs, by_shipment, policy).groupBy(*months)
            .agg(F.count(F.lit(1)).alias("shipments"), F.sum("charges").cast(REPORT_SUM).alias("charges")))


def revenue_recognition(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by billed and earned month, for the month-end close."""
    shipments = read_input(spark, root, "shipments", [*REVENUE_SHIPMENT_COLUMNS, "rto_complete_datetime"])
    return recognised_revenue(replace(load_inputs(spark, root), shipments=shipments))
