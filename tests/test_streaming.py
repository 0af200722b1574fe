"""Streaming jobs survive restarts: a feed delivered in parts, processed by
separate runs on one checkpoint, gives the same result as one pass over it."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_multiset, data_root, duck, rows_of
from parcelrev.plans import streams
from parcelrev.plans.oracle import ORACLE_SQL
from parcelrev.sources.sinks import commit_batch
from parcelrev.streaming import events as EV
from parcelrev.streaming import volume as VO

PARTS = 4


def _deliver(spark, table, root, feed, parts, order_by):
    """Split a table into ``parts`` files in arrival order and land them in ``feed`` one run at a time."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_by)))
    for i in range(1, parts + 1):
        (ranked.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.parquet(os.path.join(feed, f"staging-{i}")))
    return [os.path.join(feed, f"staging-{i}") for i in range(1, parts + 1)]


def _land(staging, feed, table, i):
    files = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    for j, name in enumerate(files):
        os.link(os.path.join(staging, name), os.path.join(feed, f"{table}-{i:03d}-{j}.parquet"))


@pytest.fixture(scope="module")
def event_feed(spark, tmp_path_factory):
    root = data_root("odd")
    base = tmp_path_factory.mktemp("feed")
    feed = str(base / "landing")
    os.makedirs(feed)
    # The feed arrives in ingested_at order; redelivered copies share their original's ingested_at.
    parts = _deliver(spark, "shipment_events", root, str(base), PARTS, ["ingested_at", "event_id"])
    return root, base, feed, parts


def _run_in_parts(event_feed, run):
    root, base, feed, parts = event_feed
    out = None
    for i, staging in enumerate(parts):
        _land(staging, feed, "shipment_events", i)
        out = run()
    return root, out


@pytest.mark.parametrize("name", ["shipment_events_dedup_stream", "hub_hourly_event_counts_stream",
                                  "late_event_quarantine", "shipment_current_status"])
def test_event_jobs_resume_across_runs(spark, event_feed, tmp_path, name):
    root, base, feed, parts = event_feed
    for f in os.listdir(feed):
        os.unlink(os.path.join(feed, f))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    runners = {
        "shipment_events_dedup_stream": lambda: EV.run_event_dedup(spark, feed, out, ck),
        "hub_hourly_event_counts_stream": lambda: EV.run_hub_hourly_counts(spark, feed, out, ck),
        "late_event_quarantine": lambda: EV.run_late_event_quarantine(
            spark, feed, out, str(tmp_path / "main"), ck),
        "shipment_current_status": lambda: EV.run_current_status(spark, feed, out, ck),
    }
    _, result = _run_in_parts(event_feed, runners[name])
    cols, expected = duck(root, ORACLE_SQL[name])
    assert result.columns == cols
    assert_same_multiset(rows_of(result), expected)


def test_seller_volume_resumes_across_runs(spark, tmp_path):
    root = data_root("odd")
    feed = str(tmp_path / "landing")
    os.makedirs(feed)
    parts = _deliver(spark, "shipments", root, str(tmp_path), PARTS, ["shipment_created_at_datetime"])
    ck, log = str(tmp_path / "ck"), str(tmp_path / "log")
    result = None
    for i, staging in enumerate(parts):
        _land(staging, feed, "shipments", i)
        result = VO.run_seller_volume(spark, feed, log, ck, max_files_per_trigger=1)
    cols, expected = duck(root, ORACLE_SQL["seller_daily_volume_stream"])
    assert_same_multiset(rows_of(result.select(*cols)), expected)


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    events = spark.read.parquet(os.path.join(data_root("sf0.001"), "shipment_events.parquet"))
    log = str(tmp_path / "log")
    part = EV.hub_hourly_partial(events)
    commit_batch(part, log, 0)
    commit_batch(part, log, 0)
    once = EV.read_hub_hourly(spark, log)
    assert once.agg(F.sum("events")).first()[0] == events.count()


def test_compaction_between_runs_keeps_results(spark, event_feed, tmp_path, name="hub_hourly_event_counts_stream"):
    root, base, feed, parts = event_feed
    for f in os.listdir(feed):
        os.unlink(os.path.join(feed, f))
    ck, log = str(tmp_path / "ck"), str(tmp_path / "log")
    run, compact = EV.run_hub_hourly_counts, EV.compact_hub_hourly
    versions = []
    for i, staging in enumerate(parts):
        _land(staging, feed, "shipment_events", i)
        result = run(spark, feed, log, ck)
        # Compact after every run but the last, so the final read mixes a compacted
        # version with batches committed after it.
        if i < len(parts) - 1:
            versions.append(compact(spark, log))
    assert all(versions) and versions == sorted(versions)
    assert compact(spark, log) is not None and compact(spark, log) is None
    cols, expected = duck(root, ORACLE_SQL[name])
    assert result.columns == cols
    assert_same_multiset(rows_of(result), expected)


def test_files_that_land_days_late_lose_and_repeat_nothing(spark, event_feed, tmp_path):
    root, base, _, parts = event_feed
    feed, log, ck = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "ck")
    os.makedirs(feed)
    for i in (2, 0, 3, 1):
        _land(parts[i], feed, "shipment_events", i)
        result = EV.run_hub_hourly_counts(spark, feed, log, ck)
    cols, expected = duck(root, ORACLE_SQL["hub_hourly_event_counts_stream"])
    assert_same_multiset(rows_of(result.select(*cols)), expected)
    # A new checkpoint reads the whole feed again and must neither count twice nor skip what is new.
    again = EV.run_hub_hourly_counts(spark, feed, log, str(tmp_path / "ck2"))
    assert_same_multiset(rows_of(again.select(*cols)), expected)


def test_feeds_read_tables_stored_as_folders(spark, tmp_path):
    root = data_root("sf0.001")
    for table in ("shipment_events", "shipments"):
        (spark.read.parquet(os.path.join(root, f"{table}.parquet")).repartition(3)
         .write.parquet(str(tmp_path / f"{table}.parquet")))
    status = streams.shipment_current_status(spark, str(tmp_path))
    assert_same_multiset(rows_of(status), duck(root, ORACLE_SQL["shipment_current_status"])[1])
    volume = streams.seller_daily_volume_stream(spark, str(tmp_path))
    assert_same_multiset(rows_of(volume), duck(root, ORACLE_SQL["seller_daily_volume_stream"])[1])


def test_seller_volume_refuses_another_checkpoint(spark, tmp_path):
    log = str(tmp_path / "log")
    VO.run_seller_volume(spark, data_root("sf0.001"), log, str(tmp_path / "one"))
    with pytest.raises(ValueError, match="another checkpoint"):
        VO.run_seller_volume(spark, data_root("sf0.001"), log, str(tmp_path / "two"))
