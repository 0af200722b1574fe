"""Writing the fact: whole replacement, rerun safety, month folders, schema checks."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_multiset, data_root, rows_of
from parcelrev.plans import outputs, steps
from parcelrev.schemas import FACT_COLUMNS, FACT_SCHEMA
from parcelrev.sources.sinks import (COMMITS, SNAPSHOTS, commit_batch, latest_version, overwrite_fact,
                                     read_batches, read_fact, write_snapshot)
from parcelrev.sources.tables import SchemaMismatch, scan_source
from parcelrev.schemas import SHIPMENTS


def test_overwrite_twice_keeps_only_latest(spark, tmp_path):
    target = str(tmp_path / "fact")
    small = steps.revenue_fact(spark, data_root("sf0.001"))
    bigger = steps.revenue_fact(spark, data_root("sf0.01"))
    overwrite_fact(small, target)
    overwrite_fact(bigger, target)
    back = read_fact(spark, target)
    assert back.columns == list(FACT_COLUMNS)
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in FACT_SCHEMA.fields]
    assert_same_multiset(rows_of(back), rows_of(bigger))
    overwrite_fact(bigger, target)
    assert_same_multiset(rows_of(read_fact(spark, target)), rows_of(bigger))


def test_failed_table_overwrite_keeps_the_old_rows(spark):
    spark.sql("DROP TABLE IF EXISTS revenue_fact_test")
    fact = steps.revenue_fact(spark, data_root("sf0.001"))
    overwrite_fact(fact, "revenue_fact_test")
    rows = rows_of(fact)
    broken = fact.withColumn("seller_id", F.when(F.col("seller_id").isNull(), F.raise_error(F.lit("stopped")))
                             .otherwise(F.col("seller_id")))
    broken = broken.unionByName(fact.limit(1).withColumn("seller_id", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        overwrite_fact(broken, "revenue_fact_test")
    assert_same_multiset(rows_of(read_fact(spark, "revenue_fact_test")), rows)
    overwrite_fact(read_fact(spark, "revenue_fact_test"), "revenue_fact_test")
    assert_same_multiset(rows_of(spark.table("revenue_fact_test")), rows)
    spark.sql("DROP TABLE revenue_fact_test")


def test_uncommitted_write_is_invisible(spark, tmp_path):
    target = str(tmp_path / "fact")
    fact = steps.revenue_fact(spark, data_root("sf0.001"))
    overwrite_fact(fact, target)
    committed = latest_version(spark, target)
    # A write that stopped before its commit marker: files exist, no marker.
    fact.limit(5).write.parquet(os.path.join(target, SNAPSHOTS, "v99999999999999999999-partial"))
    assert latest_version(spark, target) == committed
    assert read_fact(spark, target).count() == fact.count()


def test_positional_binding_reorders_columns(spark, tmp_path):
    target = str(tmp_path / "fact")
    fact = steps.revenue_fact(spark, data_root("sf0.001"))
    overwrite_fact(fact.select(*reversed(FACT_COLUMNS)), target)
    assert read_fact(spark, target).columns == list(FACT_COLUMNS)


def test_month_folders(spark):
    root = data_root("sf0.01")
    out = outputs.revenue_fact_by_dispatch_month(spark, root)
    fact = steps.revenue_fact(spark, root)
    expected = fact.withColumn("dispatch_month", (F.col("shipment_dispatch_date_key") / 100).cast("int"))
    assert_same_multiset(rows_of(out), rows_of(expected))


def test_month_folders_include_null(spark, tmp_path):
    target = str(tmp_path / "by-month")
    fact = steps.revenue_fact(spark, data_root("sf0.01"))
    folder = outputs.write_by_dispatch_month(fact, target)
    names = os.listdir(folder)
    assert "dispatch_month=__HIVE_DEFAULT_PARTITION__" in names
    assert any(n.startswith("dispatch_month=2015") for n in names)


def test_scan_source_rejects_wrong_type(spark, tmp_path):
    path = str(tmp_path / "shipments.parquet")
    raw = spark.read.parquet(os.path.join(data_root("sf0.001"), "shipments.parquet"))
    raw.withColumn("shipment_value", F.col("shipment_value").cast("double")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_source(spark, path, SHIPMENTS)


def test_scan_source_rejects_missing_column(spark, tmp_path):
    path = str(tmp_path / "shipments.parquet")
    raw = spark.read.parquet(os.path.join(data_root("sf0.001"), "shipments.parquet"))
    raw.drop("seller_id").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_source(spark, path, SHIPMENTS)


def test_batch_log_commits_each_batch_once(spark, tmp_path):
    log = str(tmp_path / "log")
    df = spark.range(3).withColumnRenamed("id", "n")
    assert commit_batch(df, log, 0)
    assert not commit_batch(df, log, 0)
    assert commit_batch(df, log, 1)
    assert read_batches(spark, log, df.schema).count() == 6
    assert len([n for n in os.listdir(os.path.join(log, COMMITS)) if not n.startswith(".")]) == 2


def test_snapshot_versions_sort_in_write_order(spark, tmp_path):
    target = str(tmp_path / "t")
    write_snapshot(spark.range(1), target)
    second = write_snapshot(spark.range(2), target)
    assert second.endswith(latest_version(spark, target))


def _counter_delta(old_rows, new_rows):
    from collections import Counter
    old, new = Counter(old_rows), Counter(new_rows)
    return ({("added", *k, n) for k, n in (new - old).items()}
            | {("removed", *k, n) for k, n in (old - new).items()})


def test_snapshot_delta_matches_counted_difference(spark):
    from decimal import Decimal
    schema = "seller string, day int, amount decimal(10,2)"
    old = [("s1", 1, Decimal("5.00")), ("s1", 1, Decimal("5.00")), ("s2", None, None),
           ("s3", 2, Decimal("1.10")), (None, 3, Decimal("0.00"))]
    new = [("s1", 1, Decimal("5.00")), ("s2", None, None), ("s3", 2, Decimal("1.20")),
           (None, 3, Decimal("0.00")), ("s4", 4, Decimal("7.00")), ("s4", 4, Decimal("7.00"))]
    delta = outputs.snapshot_delta(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert delta.columns == ["change", "seller", "day", "amount", "copies"]
    assert {tuple(r) for r in delta.collect()} == _counter_delta(old, new)


def test_snapshot_delta_sees_a_value_move_to_a_column_that_was_null(spark):
    old, new = [("s1", 5, None), ("s2", 1, 2)], [("s1", None, 5), ("s2", 1, 2)]
    frames = (spark.createDataFrame(rows, "seller string, a int, b int") for rows in (old, new))
    assert {tuple(r) for r in outputs.snapshot_delta(*frames).collect()} == _counter_delta(old, new)


@pytest.mark.parametrize("most", [0, 3_000_000])
def test_snapshot_delta_compares_whole_rows_only_where_versions_differ(spark, monkeypatch, most):
    monkeypatch.setattr(outputs, "CHANGES_TO_BROADCAST", most)
    old, new = spark.range(1000), spark.range(1, 1001)
    delta = outputs.snapshot_delta(old, new)
    assert {tuple(r) for r in delta.collect()} == {("removed", 0, 1), ("added", 1000, 1)}
    plan = delta._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftSemi" in plan) == (most > 0)


def test_fact_delta_of_two_versions(spark, tmp_path):
    target = str(tmp_path / "fact")
    small = steps.revenue_fact(spark, data_root("sf0.001"))
    bigger = steps.revenue_fact(spark, data_root("sf0.01"))
    with pytest.raises(FileNotFoundError):
        overwrite_fact(small, target)
        outputs.fact_delta(spark, target)
    overwrite_fact(bigger, target)
    got = set(rows_of(outputs.fact_delta(spark, target)))
    assert got == _counter_delta(rows_of(small), rows_of(bigger))
    assert got


@pytest.fixture
def database(spark):
    name = "fact_targets"
    spark.sql(f"CREATE DATABASE {name}")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


@pytest.mark.parametrize("kind", ["USING orc", "USING parquet", "USING parquet PARTITIONED BY (c35)"])
def test_existing_table_keeps_its_format_and_names(spark, database, kind):
    fact = steps.revenue_fact(spark, data_root("sf0.001")).persist()
    columns = ", ".join(f"c{i} {field.dataType.simpleString()}" for i, field in enumerate(FACT_SCHEMA.fields))
    table = f"{database}.fact"
    spark.sql(f"CREATE TABLE {table} ({columns}) {kind}")
    fact.limit(3).write.insertInto(table)
    for _ in range(2):
        overwrite_fact(fact.select(*reversed(FACT_COLUMNS)), table)
        stored = spark.table(table)
        assert stored.columns == [f"c{i}" for i in range(36)]
        assert_same_multiset(rows_of(stored), rows_of(fact))
    assert f"{kind.split()[1]}" in spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
    fact.unpersist()


def test_table_with_too_few_columns_is_refused(spark, database):
    spark.sql(f"CREATE TABLE {database}.narrow (a INT) USING parquet")
    with pytest.raises(ValueError, match="1 columns"):
        overwrite_fact(steps.revenue_fact(spark, data_root("sf0.001")), f"{database}.narrow")


def test_refresh_on_catalog_tables(spark, database):
    root, inputs = data_root("sf0.001"), ("shipments", "weight_profiles", "shipment_routes", "geo", "rate_card")
    for name in inputs:
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).write.saveAsTable(f"{database}.raw_{name}")
    tables = {name: f"{database}.raw_{name}" for name in inputs}
    fact = rows_of(steps.revenue_fact(spark, root))
    for _ in range(2):
        totals = outputs.refresh_catalog_fact(spark, tables, f"{database}.revenue_fact").collect()
        assert_same_multiset(rows_of(spark.table(f"{database}.revenue_fact")), fact)
    assert len(totals) == 15
    for r in totals:
        values = [row[FACT_COLUMNS.index(r.measure)] for row in fact]
        known = [v for v in values if v is not None]
        assert (r.total, r.nonzero_rows, r.fact_rows) == (sum(known), sum(v != 0 for v in known), len(fact))


@pytest.mark.parametrize("change", [lambda df: df.drop("seller_id"), lambda df: df.withColumn("shipment_value", F.col("shipment_value").cast("double"))])
@pytest.mark.parametrize("bad_first", [True, False])
def test_one_bad_file_fails_the_scan(spark, tmp_path, change, bad_first):
    path = str(tmp_path / "shipments.parquet")
    raw = spark.read.parquet(os.path.join(data_root("sf0.001"), "shipments.parquet")).coalesce(1)
    for at, name in enumerate(("a", "b")):
        part = str(tmp_path / name)
        (change(raw) if bad_first == (at == 0) else raw).write.parquet(part)
        file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.makedirs(path, exist_ok=True)
        os.link(os.path.join(part, file), os.path.join(path, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_source(spark, path, SHIPMENTS)
