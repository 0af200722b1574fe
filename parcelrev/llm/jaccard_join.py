"""Exact near-duplicate join on word shingles, filtered under several token orders.

Two texts link when their shingle sets have a Jaccard similarity of at least a given
percentage. Under any global order of the shingles, two such sets share one among the
first of each (its prefix), so texts that share no prefix shingle need no comparison.
The orders here go by how many texts have a shingle, rare ones first, and differ in how
they order equally common ones.

1. One pass finds texts with equal sets, which go on as one. Another deals the shingles of the
   rest into buckets, where each is counted exactly. Shingles that a single text has come first
   in every order and can't be shared, so only the others are kept, and a text that has too few
   of them is done: most texts are, however many there are.
2. Texts that share a prefix shingle fall into one cluster. The texts of a cluster are
   clustered again under the next order, so those that stay together share prefixes,
   directly or through others, under every order.
3. Only clusters of two and more are verified, on all shingles that their texts could share. A task
   compares one text with all others of its cluster at once, and stops when all texts not yet compared
   are linked already, so a large group of near copies costs a few comparisons, and the links that are
   returned never outnumber the texts. Clusters too large for a task are dealt out as pairs of blocks.

Nothing is capped or sampled: every pair at or above the threshold ends in one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelrev.llm.shingles import shingle_set
from parcelrev.llm.storage import stored
from parcelrev.operators.components import connected_components
from parcelrev.operators.dimensions import bounded_broadcast

SHINGLES_PER_BUCKET = 1_000_000
LEAST_BUCKET_BITS = 5
STORED_BYTES = 6
SHINGLES_PER_TASK = 4_000_000
NODES_AT_ONCE = 1_000_000


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """The rows in small parts, each with the shingle sets of its texts."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at:at + 1000]
            yield part, [shingle_set(text) for text in part["text"]]


def _dealt(bits: int):
    """Shingles of ``(node, text)`` rows by bucket, the first ``bits`` bits: packed as six further bytes and the node's distance from ``base``."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in _with_sets(batches):
            node = part["node"].to_numpy()
            # A distance takes two bytes, so nodes far from each other are packed apart.
            for stretch in np.unique(node >> 16):
                which = np.flatnonzero(node >> 16 == stretch)
                shingles = np.concatenate([sets[i] for i in which])
                order = np.argsort(shingles)
                away = np.repeat((node[which] & 0xFFFF).astype("<u2"), [len(sets[i]) for i in which])[order].tobytes()
                shingles = shingles[order]
                bucket = (shingles >> np.uint64(64 - bits)).astype(np.int64)
                filled = np.flatnonzero(np.diff(bucket, prepend=-1))
                cuts = [*filled.tolist(), len(shingles)]
                rest = (shingles << np.uint64(bits)) >> np.uint64(64 - 8 * STORED_BYTES)
                packed = rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :STORED_BYTES].tobytes()
                yield pd.DataFrame({
                    "bucket": bucket[filled], "base": int(stretch) << 16,
                    "shingles": [packed[STORED_BYTES * a:STORED_BYTES * b] for a, b in zip(cuts, cuts[1:], strict=False)],
                    "nodes": [away[2 * a:2 * b] for a, b in zip(cuts, cuts[1:], strict=False)]})

    return deal


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """``(node, shingle, texts)`` for the shingles of one bucket that several nodes have."""
    packed = np.frombuffer(b"".join(rows["shingles"]), np.uint8).reshape(-1, STORED_BYTES)
    shingles = np.zeros((len(packed), 8), np.uint8)
    shingles[:, :STORED_BYTES] = packed
    shingles = shingles.view("<i8").ravel()
    node = np.frombuffer(b"".join(rows["nodes"]), "<u2") + np.repeat(rows["base"].to_numpy(), rows["nodes"].map(len).to_numpy() // 2)
    order = np.lexsort((node, shingles))
    shingles, node = shingles[order], node[order]
    once = np.append(True, (shingles[1:] != shingles[:-1]) | (node[1:] != node[:-1]))[:len(node)]  # a repeated row repeats its node
    shingles, node = shingles[once], node[once]
    first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)])
    texts = np.repeat(np.diff(first, append=len(shingles)), np.diff(first, append=len(shingles)))
    several = texts > 1
    return pd.DataFrame({"node": node[several], "texts": texts[several],
                         "shingle": shingles[several] + (int(rows["bucket"].iloc[0]) % 32768 << 8 * STORED_BYTES)})


def shared_shingles(texts: DataFrame, total: int) -> DataFrame:
    """``(node, shingle, texts)`` of ``(node, text)``: all shingles that more than one node has, counted exactly.

    ``total`` is about the number of shingles, which sets how many buckets they are dealt to.
    """
    bits = max(LEAST_BUCKET_BITS, int(total // SHINGLES_PER_BUCKET).bit_length())
    return (texts.mapInPandas(_dealt(bits), "bucket int, base long, shingles binary, nodes binary")
            .groupBy("bucket").applyInPandas(_shared, "node long, shingle long, texts long"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``(node, node)`` rows; each task first joins what its own rows connect.

    A task gets about a million rows, whatever their number, and leaves every node one step from
    the smallest node of its part, so few rounds remain between the tasks.
    """
    a, b = edges.columns
    edges = stored(edges, "edges")
    edges = edges.coalesce(int(edges.count() // NODES_AT_ONCE) + 1)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := above.setdefault(node, node)) != node:
                above[node] = above[up]
                node = above[up]
            return node

        def roots() -> pd.DataFrame:
            return pd.DataFrame({"node": list(above), "root": [top(node) for node in list(above)]}, dtype="int64")

        for batch in batches:
            for x, y in zip(batch[a].tolist(), batch[b].tolist(), strict=True):
                x, y = top(x), top(y)
                above[max(x, y)] = min(x, y)
            if len(above) > NODES_AT_ONCE:
                yield roots()
                above.clear()
        yield roots()

    return connected_components(stored(edges.mapInPandas(join, "node long, root long"), "joined"), "node", "root")


def _clusters(shared: DataFrame, order: int, percent: int) -> DataFrame:
    """``(node, cluster)`` of the nodes that share a prefix shingle within their old ``cluster``.

    ``shared`` has each node's shared shingles with their places in each order, ``at``. Two sets
    need ``percent * (a + b) / (100 + percent)`` common shingles. What follows a common shingle in
    the smaller set must suffice for that with a partner at least as large, so a group where no
    member has enough left holds no link.
    """
    enough = (100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n")
    postings = stored(shared.withColumn("at", F.col("at")[order]).where(F.col("at") <= F.col("n") - F.ceil(percent * F.col("n") / 100))
                      .select("node", F.xxhash64("shingle", "cluster").alias("group"), enough.alias("enough")), "prefixes")
    hubs = postings.groupBy("group").agg(F.min("node").alias("hub"), F.max("enough").alias("possible")).where("possible")
    edges = postings.join(hubs, "group").where("node != hub").select("node", "hub").distinct()
    return components(edges).select("node", F.col("component").alias("cluster"))


def linked_pairs(sets: list[np.ndarray], percent: int, whole: list[int] | None = None) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are linked, at most one per set.

    ``whole`` gives the sets' full sizes where ``sets`` leaves out what no other set has.
    """
    size = np.array([len(s) for s in sets])
    full = size if whole is None else np.array(whole)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)[np.argsort(token, kind="stable")]
    count = np.bincount(token)
    first, begin = np.cumsum(count) - count, np.cumsum(size) - size
    label, waiting, links = np.arange(len(sets)), np.ones(len(sets), bool), []
    while True:
        # Two components are told apart once all texts of either have been compared.
        open_labels, members = np.unique(label[waiting], return_counts=True)
        if len(open_labels) < 2:
            return links
        x = int(np.flatnonzero(waiting & (label == open_labels[members.argmin()]))[0])
        waiting[x] = False
        own = token[begin[x]:begin[x] + size[x]]
        places = np.repeat(first[own] - np.cumsum(count[own]) + count[own], count[own]) + np.arange(count[own].sum())
        common = np.bincount(owner[places], minlength=len(sets))
        common[x] = full[x]
        similar = (100 + percent) * common >= percent * (full[x] + full)
        found, at = np.unique(label[similar], return_index=True)
        near = np.flatnonzero(similar)[at]
        links += [(x, int(y)) for y in near if label[y] != label[x]]
        label[np.isin(label, found)] = found[0]


def _verified(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links between the nodes of each cluster, compared on all shingles that they could share."""
    sizes = sets.groupBy("cluster").agg(F.sum(F.size("shingles")).alias("total"))
    blocks = F.ceil(F.col("total") / SHINGLES_PER_TASK).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A cluster of several blocks is compared block by block: each text goes to every pair with its own.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    cells = (sets.join(bounded_broadcast(sizes), "cluster").withColumn("blocks", blocks).withColumn("block", block)
             .withColumn("other", F.explode(others))
             .select("node", "n", "shingles", F.struct("cluster", F.least("block", "other").alias("i"),
                                                  F.greatest("block", "other").alias("j")).alias("cell")))
    total = sizes.agg(F.sum("total")).first()[0] or 0
    tasks = int(total // SHINGLES_PER_TASK * 2) + int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = []
        for _, cell in rows.groupby(rows["cell"].map(lambda c: (c["cluster"], c["i"], c["j"])), sort=False):
            nodes = cell["node"].tolist()
            pairs += [(nodes[x], nodes[y]) for x, y in linked_pairs(list(cell["shingles"]), percent, cell["n"].tolist())]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return (cells.withColumn("task", F.pmod(F.xxhash64("cell"), F.lit(tasks)))
            .groupBy("task").applyInPandas(compare, "a long, b long"))


def similar_documents(docs: DataFrame, percent: int = 75, orders: int = 2, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Each row's number of distinct shingles and its component of similar texts.

    Columns: ``key``, ``n_shingles``, ``component_id`` (the smallest key that links reach
    from this row, its own included). Shingles are runs of five words; a shorter text is one
    run. A null, empty or blank text has none and links with nothing. Repeated rows are copies
    of each other, and a row with a null key gets the smallest key of its component, if any.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("print"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, sets in _with_sets(batches):
            yield pd.DataFrame({
                "key": batch["key"], "print": batch["print"], "n": [len(s) for s in sets],
                "signature": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]})

    kind = docs.schema["key"].dataType.simpleString()
    rows = stored(docs.mapInPandas(describe, f"key {kind}, print long, n long, signature binary")
                  .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    first = stored(rows.where("n > 0").groupBy("signature").agg(
        F.min("node").alias("node"), F.min("key").alias("least"), F.first("n").alias("n")), "distinct-sets")
    alone = rows.select("node", "key", "print").join(bounded_broadcast(first.select("node")), "node", "left_semi").alias("w")
    same = docs["key"].eqNullSafe(F.col("w.key")) & (docs["print"] == F.col("w.print"))
    texts = docs.join(bounded_broadcast(alone), same).select("node", "text")
    found = shared_shingles(texts, first.agg(F.sum("n")).first()[0] or 0)
    # Shingles that no other text has come first in every order, then rare ones.
    node = Window.partitionBy("node")
    places = [F.row_number().over(node.orderBy("texts", F.xxhash64("shingle", F.lit(order)))) for order in range(orders)]
    shared = stored(found.join(bounded_broadcast(first.select("node", "n")), "node").withColumn("own", F.count(F.lit(1)).over(node))
                    .where(100 * F.col("own") >= percent * F.col("n"))
                    .select("node", "shingle", "n", F.array(*(F.col("n") - F.col("own") + place - 1 for place in places)).alias("at")),
                    "shared-shingles")

    clusters = _clusters(shared.withColumn("cluster", F.lit(0)), 0, percent)
    for order in range(1, orders):
        clusters = _clusters(shared.join(bounded_broadcast(clusters), "node"), order, percent)
    sets = stored(shared.join(bounded_broadcast(clusters), "node").groupBy("node", "cluster", "n")
                  .agg(F.collect_list("shingle").alias("shingles")), "sets")
    links = stored(_verified(sets, percent), "links")
    linked = components(links).select("node", "component")

    group = F.coalesce("component", "node")
    named = first.join(linked, "node", "left").withColumn("group", group)
    least = named.groupBy("group").agg(F.min("least").alias("component_id"))
    named = named.select("signature", "group").join(least, "group").select("signature", "component_id")
    return (rows.select("key", "n", "signature").join(named, "signature", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "key").alias("component_id")))
