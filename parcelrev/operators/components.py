"""Connected components of an undirected graph held as an edge DataFrame.

Minimum-label propagation with hooking and shortcutting, in the manner of
Shiloach and Vishkin: every node starts with its own name as label. Each round
(1) finds for every node the smallest label among its neighbours and offers it
both to the node and to the node's current label (hooking the whole tree that
shares that label), (2) keeps the smallest offer per node, then (3) jumps once
along the label chain, replacing a node's label by the label its label held in
the previous round. Labels only ever decrease and always name a node of the
same component, so the fixed point gives every node the smallest name in its
component; hooking and jumping make a long path converge in a few rounds
rather than one round per step of its length (an 80-node path: 9 rounds
instead of 36).

The deduplicated edge list is checkpointed once, hash-partitioned by its far
end, so rounds never re-read the source and never shuffle the edges again.
Each round has two aggregations, partial on the map side, so a hub node with
many partners or a label shared by a giant component is reduced before the
shuffle, and three joins: the edges with the labels, the labels with the
nearest offers (both keyed by node), and the jump, keyed by label, whose hot
key (the label of a giant component) is split at run time by adaptive
skew-join handling.
Every round's labels are written as a Parquet table in a fresh folder under
the session's shared checkpoint folder and read back: that cuts lineage, so
long runs neither grow the plan nor lose work when an executor dies, and it
restarts the plan's size estimate from the files, where a checkpoint would
carry the estimate of the joins forward and multiply it round after round.
Whether anything changed is counted from the written round alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrev.session import work_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         partitions: int | None = None, folder: str | None = None) -> DataFrame:
    """``(node, component, component_size)``; the component is its smallest node name.

    ``edges`` holds one row per link; NULL endpoints are ignored. The edges are
    kept hash-partitioned by their far end in ``partitions`` parts (default:
    the session's shuffle partitions), so every round runs in parallel and the
    edge table is never shuffled again. The rounds are written under
    ``folder`` (default: a fresh folder under the session's checkpoint folder).
    """
    spark = edges.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if folder is None:
        folder = work_dir(spark, "components")

    def stored(df: DataFrame, round_no: int) -> DataFrame:
        path = f"{folder}/round-{round_no:05d}"
        # Hashed by node; adaptive execution sizes the parts, so a small label table
        # is not spread over thousands of tiny files.
        df.repartition("node").write.parquet(path)
        return spark.read.parquet(path)

    links = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    # Both directions, without self-links or repeats: a node's partners are bounded
    # by the number of distinct nodes, however many rows repeat one link.
    both = (links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where(F.col("a") != F.col("b")).distinct()
            .repartition(partitions, "b").checkpoint())
    nodes = (links.select(F.col("a").alias("node"))
             .unionByName(links.select(F.col("b").alias("node"))).distinct())
    labels = stored(nodes.select("node", F.col("node").alias("label")), 0)
    round_no = 0
    while True:
        round_no += 1
        label_type = labels.schema["label"].dataType
        nearest = (both.join(labels.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("nearest")))
        current = labels.join(nearest, "node", "left")
        offers = (current.select("node", F.col("label").alias("offer"), F.col("label").alias("old"))
                  .unionByName(current.where(F.col("nearest").isNotNull())
                               .select("node", F.col("nearest").alias("offer"),
                                       F.lit(None).cast(label_type).alias("old")))
                  .unionByName(current.where(F.col("nearest") < F.col("label"))
                               .select(F.col("label").alias("node"), F.col("nearest").alias("offer"),
                                       F.lit(None).cast(label_type).alias("old"))))
        hooked = (offers.groupBy("node")
                  .agg(F.min("offer").alias("label"), F.max("old").alias("old")))
        jumped = (hooked.join(labels.select(F.col("node").alias("label"), F.col("label").alias("via")),
                              "label", "left")
                  .select("node", F.least("label", F.coalesce("via", "label")).alias("label"), "old"))
        jumped = stored(jumped, round_no)
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("node", F.col("label").alias("component"), "component_size"))
