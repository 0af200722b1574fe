"""The streaming jobs as runnable queries over a folder of input tables.

Each treats ``root`` as the landing folder of its feed, processes everything
available with a fresh checkpoint under the session's shared checkpoint
folder, and returns the job's resulting table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelrev.session import work_dir
from parcelrev.streaming import events as EV
from parcelrev.streaming import volume as VO


def shipment_events_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every status event exactly once, from the feed read as a stream."""
    base = work_dir(spark, "event-dedup")
    return EV.run_event_dedup(spark, root, os.path.join(base, "events"), os.path.join(base, "checkpoint"))


def hub_hourly_event_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Events and deliveries per hub and event-time hour, late events included."""
    base = work_dir(spark, "hub-hourly")
    return EV.run_hub_hourly_counts(spark, root, os.path.join(base, "counts"),
                                    os.path.join(base, "checkpoint"))


def late_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Events that arrived more than a day late, as routed to the quarantine."""
    base = work_dir(spark, "late-events")
    return EV.run_late_event_quarantine(
        spark, root, os.path.join(base, "quarantine"), os.path.join(base, "on-time"),
        os.path.join(base, "checkpoint"))


def shipment_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status per shipment, merged from the event feed."""
    base = work_dir(spark, "current-status")
    return EV.run_current_status(spark, root, os.path.join(base, "status"),
                                 os.path.join(base, "checkpoint"))


def seller_daily_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Seller-day first-mile volume maintained from the shipment feed."""
    base = work_dir(spark, "seller-volume")
    return VO.run_seller_volume(spark, root, os.path.join(base, "volume"),
                                os.path.join(base, "checkpoint"))
