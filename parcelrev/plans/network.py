"""How the network performs: legs between hubs, parcels lying at them, and carriers against their promises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelrev.operators.shipments import eligible_shipments
from parcelrev.policy import DEFAULT_POLICY, RevenuePolicy
from parcelrev.sources.tables import read_input

MICROSECONDS_PER_HOUR = 3_600_000_000
ARRIVALS = ("received_at_origin", "received_at_destination")

HUB_LEG_TIMES_SQL = """
WITH once AS (
    SELECT DISTINCT event_id, vendor_tracking_id, hub_id, event_at, ingested_at FROM shipment_events WHERE hub_id IS NOT NULL
), legs AS (
    SELECT vendor_tracking_id, hub_id AS from_hub_id, lead(hub_id) OVER parcel AS to_hub_id,
           date_diff('microsecond', event_at, lead(event_at) OVER parcel) / 3600000000 AS hours
    FROM once WINDOW parcel AS (PARTITION BY vendor_tracking_id ORDER BY event_at, ingested_at, event_id)
)
SELECT from_hub_id, to_hub_id, count(*) AS legs, count(DISTINCT vendor_tracking_id) AS shipments,
       median(hours) AS median_hours, max(hours) AS max_hours
FROM legs WHERE to_hub_id IS NOT NULL GROUP BY ALL
"""

# Looks at every parcel at every midnight.
HUB_BACKLOG_DAILY_SQL = """
WITH once AS (
    SELECT DISTINCT event_id, vendor_tracking_id, hub_id, event_at, ingested_at,
           hub_id IS NOT NULL AND lower(trim(event_status)) IN ('received_at_origin', 'received_at_destination') AS arrival
    FROM shipment_events
), steps AS (
    SELECT *, lead(event_at) OVER (PARTITION BY vendor_tracking_id ORDER BY event_at, ingested_at, event_id) AS next_at FROM once
), ended AS (
    SELECT vendor_tracking_id, min(least(shipment_delivered_at_datetime, rto_complete_datetime)) AS ended_at FROM shipments GROUP BY ALL
), hubs AS (
    SELECT hub_id, min(event_at)::DATE AS first_day FROM once WHERE arrival GROUP BY hub_id
), days AS (
    SELECT hub_id, unnest(generate_series(first_day::TIMESTAMP, (SELECT max(event_at)::DATE FROM once)::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM hubs
), stays AS (
    SELECT s.*, ended_at FROM steps s LEFT JOIN ended USING (vendor_tracking_id) WHERE arrival
)
SELECT d.hub_id, d.day::DATE AS day, count(s.event_id) AS parcels,
       count(*) FILTER (WHERE s.event_at < d.day + INTERVAL 1 DAY - INTERVAL 168 HOUR) AS over_a_week
FROM days d LEFT JOIN stays s ON s.hub_id = d.hub_id AND s.event_at < d.day + INTERVAL 1 DAY
     AND coalesce(s.next_at >= d.day + INTERVAL 1 DAY, true) AND coalesce(s.ended_at >= d.day + INTERVAL 1 DAY, true)
GROUP BY ALL
"""

CARRIER_SCORECARD_SQL = """
WITH versions AS (
    SELECT shipment_carrier, vendor_id, vendor_tracking_id, max(logistics_promise_datetime) AS promise,
           min(shipment_delivered_at_datetime) AS delivery, bool_or(lower(shipment_type) LIKE '%rto%') AS returned,
           bool_or(shipment_current_status = 'lost') AS lost
    FROM shipments
    WHERE length(vendor_tracking_id) > 5 AND vendor_tracking_id <> 'not_assigned' AND shipment_carrier IN ('FSD', '3PL')
    GROUP BY ALL
)
SELECT shipment_carrier, vendor_id, CAST(year(promise) * 100 + month(promise) AS INTEGER) AS promise_month, count(*) AS shipments,
       count(*) FILTER (WHERE delivery::DATE <= promise::DATE) AS on_time, count(*) FILTER (WHERE delivery::DATE > promise::DATE) AS late,
       count(*) FILTER (WHERE delivery IS NULL) AS undelivered, count(*) FILTER (WHERE returned) AS returned,
       count(*) FILTER (WHERE lost) AS lost
FROM versions WHERE promise IS NOT NULL GROUP BY ALL
"""


def parcel_legs(events: DataFrame) -> DataFrame:
    """``(vendor_tracking_id, from_hub_id, to_hub_id, microseconds)``: each step from one event with a hub to the next.

    Redelivered events count once. One shuffle by tracking id serves both the removal of copies and the order.
    """
    parcel = Window.partitionBy("vendor_tracking_id").orderBy("event_at", "ingested_at", "event_id")
    following = F.lead(F.struct("hub_id", "event_at")).over(parcel)
    return (events.where(F.col("hub_id").isNotNull())
            .select("vendor_tracking_id", "event_id", "hub_id", "event_at", "ingested_at")
            .repartition("vendor_tracking_id").dropDuplicates(["vendor_tracking_id", "event_id"])
            .withColumn("next", following).where(F.col("next").isNotNull())
            .select("vendor_tracking_id", F.col("hub_id").alias("from_hub_id"), F.col("next.hub_id").alias("to_hub_id"),
                    F.timestamp_diff("MICROSECOND", F.col("event_at"), F.col("next.event_at")).alias("microseconds")))


def leg_times(legs: DataFrame) -> DataFrame:
    """Per pair of hubs: legs, distinct shipments, exact median and longest duration in hours.

    Legs of equal length are counted before they meet, so a busy pair of hubs has as many rows to rank as it
    has different durations, however many parcels pass.
    """
    pair = ["from_hub_id", "to_hub_id"]
    by_length = Window.partitionBy(*pair).orderBy("microseconds")
    counts = (legs.groupBy(*pair, "microseconds").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("upto", F.sum("n").over(by_length)).withColumn("legs", F.sum("n").over(Window.partitionBy(*pair))))
    # The middle legs are number (legs + 1) div 2 and legs div 2 + 1; for an odd count they are one.
    lower, upper = F.floor((F.col("legs") + 1) / 2), F.floor(F.col("legs") / 2) + 1

    def length_at(place):
        return F.min(F.when(F.col("upto") >= place, F.col("microseconds")))

    times = counts.groupBy(*pair).agg(
        F.first("legs").alias("legs"),
        ((length_at(lower) + length_at(upper)) / 2 / MICROSECONDS_PER_HOUR).alias("median_hours"),
        (F.max("microseconds") / MICROSECONDS_PER_HOUR).alias("max_hours"))
    shipments = legs.groupBy(*pair).agg(F.countDistinct("vendor_tracking_id").alias("shipments"))
    return times.join(shipments, pair).select(*pair, "legs", "shipments", "median_hours", "max_hours")


def hub_leg_times(spark: SparkSession, root: str) -> DataFrame:
    """How often parcels pass from one hub to the next, and how long each leg takes."""
    return leg_times(parcel_legs(read_input(spark, root, "shipment_events")))


def hub_stays(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """``(hub_id, arrived, left)``: for each arrival of a parcel at a hub its day, and the day by whose end it had gone.

    Any later event ends the stay, and so does delivery or the end of a return on any row of the shipment;
    ``left`` is null while neither has happened. Redelivered events count once.
    """
    parcel = Window.partitionBy("vendor_tracking_id").orderBy("event_at", "ingested_at", "event_id")
    arrival = F.col("hub_id").isNotNull() & F.lower(F.trim("event_status")).isin(*ARRIVALS)
    arrivals = (events.select("vendor_tracking_id", "event_id", "hub_id", "event_status", "event_at", "ingested_at")
                .repartition("vendor_tracking_id").dropDuplicates(["vendor_tracking_id", "event_id"])
                .withColumn("next_at", F.lead("event_at").over(parcel)).where(arrival))
    ended = shipments.groupBy("vendor_tracking_id").agg(
        F.min(F.least("shipment_delivered_at_datetime", "rto_complete_datetime")).alias("ended_at"))
    return (arrivals.join(ended, "vendor_tracking_id", "left")
            .select("hub_id", F.to_date("event_at").alias("arrived"), F.to_date(F.least("next_at", "ended_at")).alias("left")))


def backlog(stays: DataFrame, last_day: Column) -> DataFrame:
    """Parcels lying at each hub at the end of each day to ``last_day``, and those there for over a week.

    A stay adds one on its first day and takes one off on the day it ends. These changes are summed by hub and
    day before they are added up over time, so no stay is ever repeated for each of its days.
    """
    def changes(first_day: Column, parcels: int, over_a_week: int) -> Column:
        def change(day: Column, by: int) -> Column:
            return F.struct(day.alias("day"), F.lit(by * parcels).alias("parcels"), F.lit(by * over_a_week).alias("over_a_week"))
        return F.array(change(first_day, 1), change(F.when(F.col("left").isNotNull(), F.greatest("left", first_day)), -1))

    by_day = (stays.select("hub_id", F.inline(F.concat(changes(F.col("arrived"), 1, 0), changes(F.date_add("arrived", 7), 0, 1))))
              .groupBy("hub_id", "day").agg(F.sum("parcels").alias("parcels"), F.sum("over_a_week").alias("over_a_week"))
              .withColumn("last_day", last_day).where(F.col("day") <= F.col("last_day")))
    hub = Window.partitionBy("hub_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(hub), 1), F.col("last_day"))
    return (by_day.select("hub_id", F.sum("parcels").over(hub).alias("parcels"), F.sum("over_a_week").over(hub).alias("over_a_week"),
                          F.sequence("day", until).alias("days"))
            .select("hub_id", F.explode("days").alias("day"), "parcels", "over_a_week"))


def hub_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each hub's parcels at the end of each day, and how many of them are stuck."""
    events = read_input(spark, root, "shipment_events")
    shipments = read_input(spark, root, "shipments", ["vendor_tracking_id", "shipment_delivered_at_datetime", "rto_complete_datetime"])
    return backlog(hub_stays(events, shipments), events.agg(F.to_date(F.max("event_at"))).scalar())


def score_carriers(shipments: DataFrame, policy: RevenuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per carrier, vendor and month of the promised day: punctual, late and missing deliveries, returns and losses.

    All rows of a shipment are merged first: the latest promise and the earliest delivery count.
    """
    has_row = {"returned": F.lower("shipment_type").contains("rto"), "lost": F.col("shipment_current_status") == "lost"}
    merged = (eligible_shipments(shipments, policy).groupBy("shipment_carrier", "vendor_id", "vendor_tracking_id")
              .agg(F.max("logistics_promise_datetime").alias("promise"), F.min("shipment_delivered_at_datetime").alias("delivery"),
                   *(F.max(F.coalesce(row, F.lit(False))).alias(name) for name, row in has_row.items()))
              .where(F.col("promise").isNotNull()))
    promised, delivered = F.to_date("promise"), F.to_date("delivery")
    return (merged.groupBy("shipment_carrier", "vendor_id", (F.year("promise") * 100 + F.month("promise")).alias("promise_month"))
            .agg(F.count(F.lit(1)).alias("shipments"), F.count_if(delivered <= promised).alias("on_time"),
                 F.count_if(delivered > promised).alias("late"), F.count_if(F.col("delivery").isNull()).alias("undelivered"),
                 F.count_if("returned").alias("returned"), F.count_if("lost").alias("lost")))


def carrier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Each carrier's and vendor's punctuality, returns and losses per promised month."""
    return score_carriers(read_input(spark, root, "shipments", [
        "vendor_tracking_id", "shipment_carrier", "vendor_id", "shipment_type", "shipment_current_status",
        "logistics_promise_datetime", "shipment_delivered_at_datetime"]))
