"""A Merkle manifest of a table: one root digest, and for every row the proof that ties it to the root.

Every row is a leaf. The leaves of a group (such as a language) are put in key order and
hashed together in runs of eight, level by level, until one digest is left, the group's
subroot; the subroots are hashed together in the same way to the root. Whoever holds the root
can tell from a row and its proof alone whether the row has been changed.

The levels are built once and stored as node rows that name their parent. One recursive
query then climbs from every leaf to the root, appends each level's siblings to the proof and
folds the digest that the row has now. Leaves of one run share everything above it, so they
climb as one row that holds a digest for each of them.

Near the root all climbers meet at a few nodes. Node rows are therefore repeated for each
stretch of the leaves below them, and a join key never holds more climbers than a stretch has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelrev.llm.storage import stored
from parcelrev.operators.dimensions import bounded_broadcast

FANOUT = 8
RUNS_PER_STRETCH = 2_000
TOP = ">"

CLIMB = """
WITH RECURSIVE climb (run, node, stretch, above, folded) AS (
    SELECT run, run, stretch, '', folded FROM {runs}
    UNION ALL
    SELECT c.run, n.parent, c.stretch, concat(c.above, n.before, n.after),
           transform(c.folded, digest -> sha2(concat(n.before, digest, n.after), 256))
    FROM climb c JOIN {nodes} n ON c.node = n.node AND c.stretch = n.stretch
)
SELECT * FROM climb LIMIT ALL
"""


def digest(*columns: Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes, so no two rows read alike; null is ``-``."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place from 0 within their ``tree``, and ``n``, the tree's number of rows.

    Rows are sorted across tasks. A row's place follows from its place in its task and the number
    of the tree's rows in the tasks before, so a tree may hold any share of all rows.
    """
    placed = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("task", F.spark_partition_id())
              .withColumn("place", F.monotonically_increasing_id() - F.shiftleft(F.col("task").cast("long"), 33)))
    placed = stored(placed, "manifest-order")
    parts = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "task", F.sum("rows").over(tree).alias("n"),
                         (F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"))
    return (placed.join(bounded_broadcast(parts), ["tree", "task"])
            .withColumn("at", F.col("place") + F.col("shift")).drop("task", "place", "shift"))


def _levels(level: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parent-linked nodes of each level above ``level``, and the top node of each tree.

    ``level`` has ``tree``, ``at``, ``n``, ``node``, ``hash``, and ``low`` and ``high``, the stretches below a node.
    """
    most = level.agg(F.max("n")).first()[0]
    links, tops, height = [], [level.where("n = 1")], 1
    while most > 1:
        height += 1
        families = stored(
            level.where("n > 1").groupBy("tree", "n", F.floor(F.col("at") / FANOUT).alias("above"))
            .agg(F.array_sort(F.collect_list(F.struct("at", "node", "hash", "low", "high"))).alias("members"))
            .withColumn("parent", F.concat_ws("/", "tree", F.lit(height), "above")), "manifest-level")
        hashes = F.col("members.hash")
        links.append(families.select("parent", hashes.alias("hashes"), F.posexplode("members").alias("i", "m")).select(
            F.col("m.node").alias("node"), "parent", F.explode(F.sequence("m.low", "m.high")).alias("stretch"),
            _joined(F.slice("hashes", F.lit(1), F.col("i"))).alias("before"),
            _joined(F.slice("hashes", F.col("i") + 2, F.lit(FANOUT))).alias("after")))
        level = families.select(
            "tree", F.col("above").alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"), F.col("parent").alias("node"),
            F.sha2(_joined(hashes), 256).alias("hash"),
            F.array_min("members.low").alias("low"), F.array_max("members.high").alias("high"))
        tops.append(level.where("n = 1"))
        most = -(-most // FANOUT)
    return links, reduce(DataFrame.unionByName, tops)


def proofs(rows: DataFrame, key: str, group: str, leaf: Column, found: Column) -> DataFrame:
    """Each row's place in the manifest, and whether the digest ``found`` now still leads to the root.

    ``leaf`` is the digest that the manifest is built on. Columns: ``key``, ``leaf``, ``subroot``,
    ``root``, ``proof`` (the SHA-256 of all siblings' digests on the way up), ``folded_root`` (the root
    recomputed from ``found`` and the siblings) and ``verified``.

    A null group is a group of its own and comes first. Null keys come first in their group, and rows
    that repeat a key follow each other in the order of their digests. An empty table has no root
    and gives no rows. A group of one row has that row's digest as its subroot.
    """
    leaves = rows.select(F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         leaf.alias("leaf"), found.alias("found"))
    placed = _in_order(leaves, ["key", "leaf", "found"])
    members = F.col("members")

    def folded(one: Column, i: Column) -> Column:
        """The run's digest with what was found in place of one leaf."""
        return F.sha2(_joined(F.transform(members, lambda m, j: F.when(i == j, one["found"]).otherwise(m["leaf"]))), 256)

    alone = F.col("n") == 1
    runs = stored(
        placed.groupBy("tree", "n", F.floor(F.col("at") / FANOUT).alias("run_at"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "leaf", "found", "key"))).alias("members"))
        .select("tree", "run_at", "members", F.concat_ws("/", "tree", F.lit(1), "run_at").alias("run"),
                F.ceil(F.col("n") / FANOUT).alias("runs"), F.floor(F.col("run_at") / RUNS_PER_STRETCH).alias("stretch"),
                F.when(alone, members[0]["leaf"]).otherwise(F.sha2(_joined(members["leaf"]), 256)).alias("hash"),
                F.when(alone, members["found"]).otherwise(F.transform(members, folded)).alias("folded")), "manifest-runs")
    if runs.isEmpty():
        kind = rows.schema[key].dataType.simpleString()
        return rows.sparkSession.createDataFrame([], f"`{key}` {kind}, leaf string, subroot string, root string, "
                                                     "proof string, folded_root string, verified boolean")
    links, subroots = _levels(runs.select("tree", F.col("run_at").alias("at"), F.col("runs").alias("n"), F.col("run").alias("node"),
                                          "hash", F.col("stretch").alias("low"), F.col("stretch").alias("high")))
    subroots = stored(subroots.select("tree", "node", "hash", "low", "high"), "manifest-subroots")
    ordered = _in_order(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "node", "hash", "low", "high"), ["name"])
    upper, top = _levels(ordered.drop("name"))
    root = top.select("node", "hash").first()

    up = links + upper
    if up:
        nodes = stored(reduce(DataFrame.unionByName, up), "manifest-nodes")
        climbed = rows.sparkSession.sql(CLIMB, runs=runs, nodes=nodes).where(F.col("node") == root["node"])
    else:
        climbed = runs.select("run", F.lit("").alias("above"), "folded")
    others = F.filter(members, lambda m: m["at"] != F.col("m.at"))
    return (runs.select("run", "tree", "members").join(climbed.select("run", "above", "folded"), "run")
            .join(bounded_broadcast(subroots.select("tree", F.col("hash").alias("subroot"))), "tree")
            .select("members", "above", "folded", "subroot", F.posexplode("members").alias("i", "m"))
            .select(F.col("m.key").alias(key), F.col("m.leaf").alias("leaf"), "subroot", F.lit(root["hash"]).alias("root"),
                    F.sha2(F.concat(_joined(others["leaf"]), "above"), 256).alias("proof"),
                    F.get("folded", F.col("i")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
