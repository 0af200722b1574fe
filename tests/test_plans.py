"""The physical plan of the revenue fact has the intended shape."""

import io
import re
from contextlib import redirect_stdout

import pytest

from compare import data_root
from parcelrev.plans import steps


def _plan(df, mode="formatted"):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture
def large_input_settings(spark):
    """Settings under which the per-shipment tables join by shuffle, as on large inputs."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_no_python_cartesian_or_nested_loop(spark):
    plan = _plan(steps.revenue_fact(spark, data_root("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_filters_pushed_and_columns_pruned(spark):
    plan = _plan(steps.revenue_fact(spark, data_root("sf0.01")))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "shipments.parquet" in block]
    assert scans
    eligible_scans = [s for s in scans if "In(shipment_carrier, [3PL,FSD])" in s]
    assert eligible_scans
    widths = []
    for scan in eligible_scans:
        read_schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        assert "merchant_reference_id" not in read_schema
        widths.append(len(re.findall(r"(\w+):", read_schema)))
    # The priced rows read the 22 revenue columns; the count of rows per tracking id reads two.
    assert max(widths) == 22 and min(widths) == 2


def test_dimensions_broadcast_and_rollup_reuses_partitioning(spark, large_input_settings):
    plan = _plan(steps.revenue_fact(spark, data_root("sf0.01")), "simple")
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin [vendor_tracking_id" in plan
    # One shuffle on the 21 fact keys, on the side path of hot tracking ids; the main
    # rollup reuses the tracking-id partitioning.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line
                 and "ReusedExchange" not in line]
    assert len([e for e in exchanges if re.search(r"\(vendor_tracking_id#\d+, shipment_fa_flag", e)]) == 1
    # By tracking id: the main repartition, profiles, routes, and the count that finds hot ids.
    assert len([e for e in exchanges if re.search(r"\(vendor_tracking_id#\d+, \d+\)", e)]) == 4
