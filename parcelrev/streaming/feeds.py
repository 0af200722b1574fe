"""Streaming sources and the micro-batch runner shared by the streaming jobs.

A feed is a set of Parquet files, or of folders of part files, whose names start
with the feed's name, so several feeds may share a folder. Every job runs with a
checkpoint, so a restart resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelrev.schemas import SHIPMENT_EVENTS, SHIPMENTS


def read_feed(spark: SparkSession, folder: str, schema, name_glob: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files and folders of one feed in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name_glob}")


def event_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The shipment status-event feed."""
    return read_feed(spark, folder, SHIPMENT_EVENTS, "shipment_events*.parquet", max_files_per_trigger)


def shipment_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw shipment-record feed."""
    return read_feed(spark, folder, SHIPMENTS, "shipments*.parquet", max_files_per_trigger)


def run_available(stream: DataFrame, each_batch, checkpoint: str):
    """Pass everything available now to ``each_batch(batch, batch_id)``, then stop."""
    query = (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
