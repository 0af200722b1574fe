"""Reading the revenue inputs with declared schemas.

Inputs are Parquet folders (or catalog tables). The reader never trusts the
stored schema silently: every declared column must be present with the declared
type in every file, otherwise the job fails before any task runs. The check only
reads file footers, many at a time, so it costs no Spark job.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelrev.schemas import INPUT_SCHEMAS, REVENUE_SHIPMENT_COLUMNS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    return found == declared


def check_schema(df: DataFrame, declared: T.StructType, columns=None, source: str = "") -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` holds ``columns`` with the declared types."""
    wanted = list(columns) if columns is not None else declared.fieldNames()
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in wanted:
        dtype = declared[name].dataType
        if name not in found:
            problems.append(f"missing column {name} ({dtype.simpleString()})")
        elif not _same_type(found[name], dtype):
            problems.append(
                f"column {name} is {found[name].simpleString()}, declared {dtype.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source or 'source'}: " + "; ".join(problems))


FOOTERS_AT_ONCE = 32


def _stored_schemas(df: DataFrame) -> dict[str, str]:
    """One Parquet file for each different schema that the files of ``df`` store, by that schema.

    Spark takes a table's schema from one file and reads NULLs where another file lacks a column.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def schema(file: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            return reader.getFileMetaData().getSchema().toString(), path.toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return dict(pool.map(schema, df.inputFiles()))


def check_files(df: DataFrame, declared: T.StructType, columns=None, source: str = "") -> None:
    """Raise :class:`SchemaMismatch` unless every Parquet file of ``df`` holds ``columns`` with the declared types.

    Columns that come from folder names are in no file and are left out.
    """
    schemas = _stored_schemas(df)
    if len(schemas) < 2:
        return
    folders = {part.split("=")[0] for file in schemas.values() for part in file.split("/")[:-1] if "=" in part}
    wanted = [c for c in (columns if columns is not None else declared.fieldNames()) if c not in folders]
    for file in schemas.values():
        check_schema(df.sparkSession.read.parquet(file), declared, wanted, source=f"{source or 'source'}, file {file}")


def table_detail(spark: SparkSession, table: str, name: str) -> str | None:
    """One of the details that the catalog keeps of a table, such as its ``Provider`` or ``Location``."""
    if spark.catalog.getTable(table).isTemporary:
        return None
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == name).first()
    return row and row["data_type"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def scan_source(spark: SparkSession, table_or_path: str, schema: T.StructType,
                columns=None) -> DataFrame:
    """Read one input, check its declared schema and project the declared columns.

    ``table_or_path`` is a catalog table name or a Parquet path. Only the
    projected columns reach the Parquet reader, so unused columns are never
    decoded. A table of another format than Parquet has one schema, which is checked.
    """
    is_path = "/" in table_or_path or table_or_path.endswith(".parquet")
    df = spark.read.parquet(table_or_path) if is_path else spark.table(table_or_path)
    wanted = list(columns) if columns is not None else schema.fieldNames()
    check_schema(df, schema, wanted, source=table_or_path)
    if is_path or table_detail(spark, table_or_path, "Provider") == "parquet":
        check_files(df, schema, wanted, source=table_or_path)
    return df.select(*wanted)


def read_input(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read input table ``name`` from the folder ``root`` with its declared schema."""
    return scan_source(spark, table_path(root, name), INPUT_SCHEMAS[name], columns)


def revenue_shipments(spark: SparkSession, root: str) -> DataFrame:
    """The raw shipment rows restricted to the 22 revenue columns."""
    return read_input(spark, root, "shipments", REVENUE_SHIPMENT_COLUMNS)
