"""Writing results so that readers never see a partial table.

Path targets are versioned. Each write goes to a fresh folder
``<target>/_snapshots/<version>`` through Spark's normal commit protocol;
only after the write has fully committed is an empty marker
``<target>/_commits/<version>`` created. Readers take the newest committed
version. So

* a reader sees either the old table or the new one, never a mix;
* a job stopped part-way leaves an uncommitted folder that readers ignore,
  and a rerun simply commits a new version;
* nothing is deleted: earlier versions stay until the owner's retention
  process removes them.

Streaming jobs append one committed folder per micro-batch with
:func:`commit_batch`; a replayed micro-batch that was already committed is
skipped, so every batch lands exactly once. :func:`compact_batches` folds the
batches into one compacted version from time to time, so readers do not open
one folder per micro-batch forever.

File-system calls (listing, creating the marker) go through Hadoop's
``FileSystem`` of the session, so the same code works on local disks, HDFS
and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrev.schemas import FACT_COLUMNS
from parcelrev.sources.tables import table_detail

SNAPSHOTS = "_snapshots"
COMMITS = "_commits"
COMPACTED = "_compacted"
STARTS = "_starts"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def _create_marker(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def new_version(after: str | None = None) -> str:
    """A version name that sorts after every earlier one, whatever the machine's clock says."""
    number = max(time.time_ns(), int(after[1:21]) + 1 if after else 0)
    return f"v{number:020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, target: str, partition_by=None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new committed version of ``target``; return the version folder."""
    spark = df.sparkSession
    version = new_version(after=latest_version(spark, target))
    folder = f"{target}/{SNAPSHOTS}/{version}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(folder)
    _create_marker(spark, f"{target}/{COMMITS}/{version}")
    return folder


def latest_version(spark: SparkSession, target: str) -> str | None:
    names = [n for n in _list_names(spark, f"{target}/{COMMITS}") if n.startswith("v")]
    return names[-1] if names else None


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Names of the committed versions of ``target``, oldest first."""
    return [n for n in _list_names(spark, f"{target}/{COMMITS}") if n.startswith("v")]


def read_version(spark: SparkSession, target: str, version: str, fmt: str = "parquet") -> DataFrame:
    """One committed version of ``target``."""
    if version not in committed_versions(spark, target):
        raise FileNotFoundError(f"version {version} of {target} is not committed")
    return spark.read.format(fmt).load(f"{target}/{SNAPSHOTS}/{version}")


def read_snapshot(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of ``target``."""
    version = latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    return spark.read.format(fmt).load(f"{target}/{SNAPSHOTS}/{version}")


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


SNAPSHOT_FORMATS = ("parquet", "orc", "json", "csv")


def overwrite_fact(df: DataFrame, target: str) -> None:
    """Replace the whole fact at ``target`` with ``df``, columns bound by position.

    A path gets a new committed snapshot. So does a catalog table: it is an external
    table over a snapshot folder, and only once a new snapshot is complete does one
    metadata change point the table to it. A write that fails leaves the old rows in place.

    A table that exists keeps its format and its column names and types: the fact's first
    column goes into its first column, and so on. Its own folder becomes the parent of the new
    snapshots, and its old files stay until its owner removes them. A partitioned table, or one
    of a format that Spark can't write to a folder alone, is overwritten in place.
    """
    ordered = df.select(*FACT_COLUMNS)
    if _is_path(target):
        write_snapshot(ordered, target)
        return
    spark = df.sparkSession
    if not spark.catalog.tableExists(target):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        folder = write_snapshot(ordered, f"{warehouse}/{target.replace('.', '/')}-{uuid.uuid4().hex[:8]}")
        spark.catalog.createTable(target, path=folder, source="parquet", schema=ordered.schema)
        return
    fields = spark.table(target).schema.fields
    if len(fields) != len(FACT_COLUMNS):
        raise ValueError(f"{target} has {len(fields)} columns, the fact has {len(FACT_COLUMNS)}")
    bound = ordered.select(*(F.col(name).cast(field.dataType).alias(field.name)
                             for name, field in zip(FACT_COLUMNS, fields, strict=True)))
    kind = (table_detail(spark, target, "Provider") or "").lower()
    if kind not in SNAPSHOT_FORMATS or any(column.isPartition for column in spark.catalog.listColumns(target)):
        bound.write.insertInto(target, overwrite=True)
        return
    root = table_detail(spark, target, "Location").split(f"/{SNAPSHOTS}/")[0]
    folder = write_snapshot(bound, root, fmt=kind)
    spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(target)


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    """Read back a fact written by :func:`overwrite_fact`."""
    return read_snapshot(spark, target) if _is_path(target) else spark.table(target)


def commit_batch(df: DataFrame, log: str, batch_id: int) -> bool:
    """Append ``df`` to the batch log ``log`` once for ``batch_id``.

    Returns False, writing nothing, when that batch was already committed
    (a replay after a restart).
    """
    spark = df.sparkSession
    prefix = f"b{batch_id:012d}_"
    if any(n.startswith(prefix) for n in _list_names(spark, f"{log}/{COMMITS}")):
        return False
    attempt = uuid.uuid4().hex[:12]
    df.write.mode("errorifexists").parquet(f"{log}/batches/{prefix}{attempt}")
    _create_marker(spark, f"{log}/{COMMITS}/{prefix}{attempt}")
    return True


def first_batch_id(spark: SparkSession, log: str, checkpoint: str) -> int:
    """The number to add to a stream's batch ids so that they continue those of ``log``.

    A new checkpoint counts its batches from 0 again; on a log that earlier
    checkpoints have written, they would look like replays and be skipped. To be
    called before the stream starts, with the checkpoint that it will use.
    """
    fs, jpath = _fs(spark, checkpoint)
    starts = [n for n in _list_names(spark, f"{log}/{STARTS}") if n.startswith("s")]
    if starts and fs.exists(jpath):
        return int(starts[-1][1:])
    first = 1 + max((_batch_id(n) for n in _list_names(spark, f"{log}/{COMMITS}") if n.startswith("b")), default=-1)
    name = f"s{first:012d}"
    if name not in starts:
        _create_marker(spark, f"{log}/{STARTS}/{name}")
    return first


def _batch_id(name: str) -> int:
    return int(name[1:13])


def _latest_compaction(spark: SparkSession, log: str) -> str | None:
    names = [n for n in _list_names(spark, f"{log}/{COMPACTED}/{COMMITS}") if n.startswith("c")]
    return names[-1] if names else None


def read_batches(spark: SparkSession, log: str, schema, before: int | None = None) -> DataFrame:
    """All committed batches of a batch log, or those ``before`` a batch id, as one DataFrame.

    When the log has been compacted, that is the newest compacted version
    plus the batches committed after the last batch it covers.
    """
    names = [n for n in _list_names(spark, f"{log}/{COMMITS}") if n.startswith("b")]
    if before is not None:
        names = [n for n in names if _batch_id(n) < before]
    folders = []
    compacted = _latest_compaction(spark, log)
    if compacted is not None:
        folders.append(f"{log}/{COMPACTED}/{SNAPSHOTS}/{compacted}")
        names = [n for n in names if _batch_id(n) > _batch_id(compacted)]
    folders += [f"{log}/batches/{n}" for n in names]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def compact_batches(spark: SparkSession, log: str, schema, merge) -> str | None:
    """Fold every committed batch into one compacted version of the log.

    ``merge`` maps the log's rows to fewer rows of the same schema with the
    same associative aggregation the readers apply (for a log of plain rows,
    pass ``lambda df: df``). The newest compacted version and the batches
    committed after it are merged and committed as a new compacted version,
    named after the last batch it covers; readers switch to it at once and
    skip the batches it covers, so reading stays proportional to the data
    rather than to the number of micro-batches. A stopped compaction leaves an
    uncommitted folder that readers ignore. Returns the version, or None when
    there is nothing new to fold in.
    """
    names = [n for n in _list_names(spark, f"{log}/{COMMITS}") if n.startswith("b")]
    compacted = _latest_compaction(spark, log)
    if compacted is not None:
        names = [n for n in names if _batch_id(n) > _batch_id(compacted)]
    if not names:
        return None
    version = f"c{_batch_id(names[-1]):012d}_{uuid.uuid4().hex[:12]}"
    folders = [f"{log}/batches/{n}" for n in names]
    if compacted is not None:
        folders.append(f"{log}/{COMPACTED}/{SNAPSHOTS}/{compacted}")
    merged = merge(spark.read.schema(schema).parquet(*folders)).select(*[f.name for f in schema.fields])
    merged.write.mode("errorifexists").parquet(f"{log}/{COMPACTED}/{SNAPSHOTS}/{version}")
    _create_marker(spark, f"{log}/{COMPACTED}/{COMMITS}/{version}")
    return version
