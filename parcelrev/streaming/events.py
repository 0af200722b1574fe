"""Streaming jobs over the shipment status-event feed.

Redelivered events are exact copies of the original, including ``ingested_at``.
Each micro-batch therefore drops repeats within itself, then those whose event id is
stored already among the events that arrived in the same span of time. Stored ids are
kept for good, so an event counts once and is never lost, however late its file lands.

Aggregating jobs keep their durable state as a batch log
(:func:`parcelrev.sources.sinks.commit_batch`): each micro-batch appends
partial aggregates once, and readers merge them with the same associative
aggregation. Late events thus update windows emitted long ago, and a restart
replays uncommitted micro-batches without double counting. The ``compact_*``
functions fold a log's batches into one compacted version, to be run now and
then beside the stream so reads stay proportional to the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelrev.schemas import SHIPMENT_EVENTS
from parcelrev.sources.sinks import commit_batch, compact_batches, first_batch_id, read_batches
from parcelrev.streaming.feeds import event_feed, run_available

EVENT_COLUMNS = ("event_id", "vendor_tracking_id", "event_status", "hub_id", "event_at",
                 "ingested_at", "remarks")


SEEN_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ingested_at", T.TimestampNTZType())])


def new_events(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The events of a batch that no earlier batch has stored in the log ``seen``, each once.

    Only stored ids that arrived within the batch's own span of arrival times are read.
    """
    first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    events = batch.dropDuplicates(["event_id"])
    if first is None:
        return events
    stored = (read_batches(batch.sparkSession, seen, SEEN_SCHEMA, before=batch_id)
              .where(F.col("ingested_at").between(first, last)).select("event_id"))
    return events.join(stored, "event_id", "left_anti").select(*batch.columns)


def for_new_events(stream: DataFrame, log: str, checkpoint: str, each_batch) -> None:
    """Pass the new events of every micro-batch to ``each_batch(events, batch_id)``, then store their ids.

    ``log`` is the job's own batch log; the ids are kept beside it. A batch that is replayed
    after a stop is compared with earlier batches only, so it yields the same events again.
    """
    spark, seen = stream.sparkSession, f"{log}/_seen"
    first = first_batch_id(spark, log, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_id += first
        events = new_events(batch, seen, batch_id).persist()
        each_batch(events, batch_id)
        commit_batch(events.select("event_id", "ingested_at"), seen, batch_id)
        events.unpersist()

    run_available(stream, handle, checkpoint)
    compact_batches(spark, seen, SEEN_SCHEMA, lambda ids: ids)


def _partial_log(stream: DataFrame, log: str, checkpoint: str, partial) -> None:
    for_new_events(stream, log, checkpoint, lambda events, batch_id: commit_batch(partial(events), log, batch_id))


# --- deduplicated event stream ------------------------------------------------

def run_event_dedup(spark: SparkSession, feed: str, output: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Write each event of the feed exactly once to the batch log ``output``."""
    _partial_log(event_feed(spark, feed, max_files_per_trigger), output, checkpoint,
                 lambda events: events.select(*EVENT_COLUMNS))
    return read_batches(spark, output, SHIPMENT_EVENTS).select(*EVENT_COLUMNS)


# --- hourly counts per hub ----------------------------------------------------

HUB_HOURLY_SCHEMA = T.StructType([
    T.StructField("hub_id", T.LongType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("events", T.LongType()), T.StructField("delivered_events", T.LongType()),
])


def hub_hourly_partial(batch: DataFrame) -> DataFrame:
    """Event and delivery counts per hub and event-time hour within one batch."""
    delivered = F.lower(F.trim(F.col("event_status"))) == "delivered"
    return (batch.groupBy("hub_id", F.window("event_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(delivered, F.lit(1))).alias("delivered_events")))


def merge_hub_hourly(partials: DataFrame) -> DataFrame:
    """Sum partial counts per hub and hour; the result has the partials' own schema."""
    return (partials.groupBy("hub_id", "window_start")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.sum("delivered_events").cast("bigint").alias("delivered_events")))


def read_hub_hourly(spark: SparkSession, log: str) -> DataFrame:
    """Current counts per hub and hour: the merged partial counts of all batches."""
    return merge_hub_hourly(read_batches(spark, log, HUB_HOURLY_SCHEMA))


def compact_hub_hourly(spark: SparkSession, log: str) -> str | None:
    """Fold the hourly-count log's batches into one compacted version."""
    return compact_batches(spark, log, HUB_HOURLY_SCHEMA, merge_hub_hourly)


def run_hub_hourly_counts(spark: SparkSession, feed: str, log: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    _partial_log(event_feed(spark, feed, max_files_per_trigger), log, checkpoint, hub_hourly_partial)
    return read_hub_hourly(spark, log)


# --- late-event quarantine ----------------------------------------------------

LATE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("vendor_tracking_id", T.StringType()),
    T.StructField("event_at", T.TimestampNTZType()), T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("lateness_seconds", T.LongType()),
])


def is_late(max_delay_hours: int = 24):
    """True when an event arrived more than ``max_delay_hours`` after it happened."""
    return F.col("ingested_at") > F.col("event_at") + F.expr(f"INTERVAL {int(max_delay_hours)} HOURS")


def route_late_events(batch: DataFrame, quarantine: str, main: str, batch_id: int,
                      max_delay_hours: int = 24) -> None:
    """Send late events of one batch to the quarantine log and the rest to the main log."""
    late = batch.where(is_late(max_delay_hours)).select(
        "event_id", "vendor_tracking_id", "event_at", "ingested_at",
        F.timestamp_diff("SECOND", F.col("event_at"), F.col("ingested_at")).alias("lateness_seconds"))
    commit_batch(late, quarantine, batch_id)
    commit_batch(batch.where(~is_late(max_delay_hours)).select(*EVENT_COLUMNS), main, batch_id)


def run_late_event_quarantine(spark: SparkSession, feed: str, quarantine: str, main: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              max_delay_hours: int = 24) -> DataFrame:
    for_new_events(event_feed(spark, feed, max_files_per_trigger), quarantine, checkpoint,
                   lambda events, batch_id: route_late_events(events, quarantine, main, batch_id, max_delay_hours))
    return read_batches(spark, quarantine, LATE_SCHEMA)


# --- current status per shipment ---------------------------------------------

STATUS_SCHEMA = T.StructType([
    T.StructField("vendor_tracking_id", T.StringType()),
    T.StructField("latest", T.StructType([
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("event_status", T.StringType()),
        T.StructField("hub_id", T.LongType()),
    ])),
    T.StructField("events", T.LongType()),
])


def _latest_event():
    return F.struct("event_at", "ingested_at", "event_id", "event_status", "hub_id")


def status_partial(batch: DataFrame) -> DataFrame:
    """Per shipment within one batch of new events: the newest event and the event count.

    The newest event is the greatest (event_at, ingested_at, event_id), so a
    late event with an older event time never replaces a newer one.
    """
    return batch.groupBy("vendor_tracking_id").agg(
        F.max(_latest_event()).alias("latest"), F.count(F.lit(1)).alias("events"))


def merge_status_partials(partials: DataFrame) -> DataFrame:
    """One partial per shipment: its newest event and event count, in the partials' schema."""
    return partials.groupBy("vendor_tracking_id").agg(
        F.max("latest").alias("latest"), F.sum("events").cast("bigint").alias("events"))


def current_status_from(partials: DataFrame) -> DataFrame:
    """Merge per-batch partials into one current-status row per shipment."""
    return merge_status_partials(partials).select(
        "vendor_tracking_id", F.col("latest.event_status").alias("current_status"),
        F.col("latest.event_at").alias("status_at"), F.col("latest.hub_id").alias("hub_id"), "events")


def read_current_status(spark: SparkSession, log: str) -> DataFrame:
    return current_status_from(read_batches(spark, log, STATUS_SCHEMA))


def compact_current_status(spark: SparkSession, log: str) -> str | None:
    """Fold the status log's batches into one compacted version."""
    return compact_batches(spark, log, STATUS_SCHEMA, merge_status_partials)


def run_current_status(spark: SparkSession, feed: str, log: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge new events into the stored status table, which then holds one row per shipment."""
    _partial_log(event_feed(spark, feed, max_files_per_trigger), log, checkpoint, status_partial)
    compact_current_status(spark, log)
    return read_current_status(spark, log)
