"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelrev.session import work_dir
from parcelrev.sources.tables import table_path


#: A row is sampled by a hash modulo this number, fine enough for tables of any size.
DRAWS = 2 ** 52


def draws_to_pick(most: int, rows: int) -> int:
    """Of ``DRAWS`` equally likely draws, how many pick a row, so that about ``most`` of ``rows`` rows are picked."""
    return min(DRAWS, DRAWS * most // max(rows, 1))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared checkpoint folder, and read back.

    Later steps then read files that every executor sees, so a lost executor
    costs no recomputation of what came before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, keys: list[str], order: list[str], into: str) -> DataFrame:
    """``df`` with ``into``: a gapless number from 0 among the rows that agree in ``keys``.

    A key may hold any share of the rows. Rows are numbered within the task that
    first wrote them, and each task's numbers start after those of the tasks
    before it, so no task ever holds all rows of a key. ``keys`` must not be null.
    """
    rows = stored(df.withColumn("_task", F.spark_partition_id()), "numbering")
    by_task = Window.partitionBy(*keys).orderBy("_task")
    before = (rows.groupBy(*keys, "_task").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(by_task) - F.col("_n")).drop("_n"))
    within = Window.partitionBy(*keys, "_task").orderBy(*order)
    return (rows.withColumn("_rank", F.row_number().over(within))
            .join(before, [*keys, "_task"])
            .withColumn(into, F.col("_before") + F.col("_rank") - 1)
            .select(*df.columns, into))
