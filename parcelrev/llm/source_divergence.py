"""How far the sources of a language differ in their use of words, and by which words.

Every source is compared with every other source of its language over all terms that enough
of the language's documents hold. Both term distributions are smoothed, and the divergence is
the sum of ``(p - q)^2 / (p + q)`` over the terms, in whole billionths.

Each source's counts form a segment tree over the term ids. Equal subtrees, within a source or
between sources, are one shared node, so the many stretches of terms that a source hardly uses
take no space. Two sources are compared by walking both trees at once from the top; a pair of
nodes that comes up again is priced only once.

The term ids are dealt out in stretches and the sources in sets, so no task holds all terms of
a language or all of its sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrev.llm.storage import stored
from parcelrev.operators.dimensions import bounded_broadcast

UNIT = 1_000_000_000
TERMS_PER_STRETCH = 4096
SOURCES_PER_SET = 64
PAIRS_AT_ONCE = 256
TERMS_IN_MEMORY = 400_000

# Bytes of a UTF-8 text that belong to words: letters, the capital ones made small, and all that isn't ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, n, docs)`` of ``(lang, source, text)``, and a row without a term for each group.

    A task's counts are passed on whenever they fill the memory set aside for them.
    """
    counts: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            size = len(terms) + 1
            yield pa.record_batch({
                "lang": pa.array([lang] * size), "source": pa.array([source] * size),
                "term": pa.array([None, *terms], pa.binary()), "n": pa.array([0, *terms.values()], pa.int64()),
                "docs": pa.array([0, *map(docs[lang, source].__getitem__, terms)], pa.int64())})
        counts.clear()
        docs.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            terms, group = text.translate(WORD_BYTES).split(), (lang, source)
            held -= len(counts[group])
            counts[group].update(terms)
            docs[group].update(set(terms))
            held += len(counts[group])
            if held > TERMS_IN_MEMORY:
                yield from rows()
                held = 0
    yield from rows()


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of ``counts``, whose width is a power of two, with equal subtrees shared.

    Returns the leaves' counts, the left and right children of each level's nodes from the bottom up, and the roots.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, size, levels = nodes.reshape(counts.shape), len(values), []
    while nodes.shape[1] > 1:
        pairs = nodes[:, ::2] * size + nodes[:, 1::2]
        distinct, nodes = np.unique(pairs, return_inverse=True)
        levels.append(np.divmod(distinct, size))
        nodes, size = nodes.reshape(pairs.shape), len(distinct)
    return values, levels, nodes[:, 0]


def tree_divergence(levels: list[tuple[np.ndarray, np.ndarray]], roots: np.ndarray, shares: np.ndarray,
                    a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The divergence of the trees ``a[i]`` and ``b[i]``, for each i; ``shares`` has each tree's share of each leaf."""
    pair, x, y, back = np.arange(len(a)), roots[a], roots[b], []
    for left, right in reversed(levels):
        x, y = np.concatenate([left[x], right[x]]), np.concatenate([left[y], right[y]])
        wide, high = int(x.max()) + 1, int(y.max()) + 1
        met, where = np.unique((np.concatenate([pair, pair]) * wide + x) * high + y, return_inverse=True)
        met, y = np.divmod(met, high)
        pair, x = np.divmod(met, wide)
        back.append(where)
    p, q = shares[a[pair], x], shares[b[pair], y]
    value = (p - q) ** 2 // (p + q)
    for where in reversed(back):
        left, right = np.split(value[where], 2)
        value = left + right
    return value


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """The divergence over one stretch of terms between the sources of one set, or of two.

    The rows without a term list the sources, with the number of terms in the stretch as ``n``.
    """
    groups = cell[cell["term_id"].isna()].sort_values("source", ignore_index=True)
    used = cell[cell["term_id"].notna()]
    # Rare terms lie together, so more subtrees are alike.
    terms = used[["total", "term_id"]].drop_duplicates().sort_values(["total", "term_id"])["term_id"]
    place = pd.Series(np.arange(len(terms)), index=terms)
    # Terms that none of these sources uses are columns of zeros; what fills up the width costs nothing.
    width = int(groups["n"].iloc[0])
    counts = np.zeros((len(groups), 1 << max(width - 1, 0).bit_length()), np.int64)
    counts[:, width:] = -1
    row = pd.Series(groups.index, index=groups["source"])
    counts[row[used["source"]].to_numpy(), place[used["term_id"]].to_numpy()] = used["n"]
    values, levels, roots = shared_trees(counts)
    # Python's own numbers, as a billion times a count may not fit into 64 bits.
    shares = np.array([[1 if n < 0 else 1 + UNIT * (n + 2) // whole for n in values.tolist()]
                       for whole in groups["whole"].tolist()], np.int64)
    a, b = np.triu_indices(len(groups), 1)
    first, second = cell["i"].iloc[0], cell["j"].iloc[0]
    if first != second:
        side = groups["set"].to_numpy()
        a, b = a[side[a] != side[b]], b[side[a] != side[b]]
    value = [tree_divergence(levels, roots, shares, a[at:at + PAIRS_AT_ONCE], b[at:at + PAIRS_AT_ONCE])
             for at in range(0, len(a), PAIRS_AT_ONCE)]
    names = groups["source"].to_numpy()
    return pd.DataFrame({"lang": cell["lang"].iloc[0], "a": names[a], "b": names[b],
                         "value": np.concatenate(value) if value else np.empty(0, np.int64)})


def _share(count: Column, whole: Column) -> Column:
    billions = (count + 2).cast("decimal(20,0)") * F.lit(UNIT)
    return F.call_function("div", billions, whole.cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """Each source's divergence from the others of its language, and the terms that set it apart.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. In part ``pair`` the item is another
    source, most different first. In part ``term`` it is one of the ``top_terms`` terms that the source uses more
    than its language does, by how much they add to the divergence from it. Terms count if ``least_docs`` documents
    of the language hold them. Ties go to the smaller item.

    Null texts, languages and sources are read as empty ones, and each distinct pair of language and source is a
    group, also without any term. Repeated rows count again. An empty table gives no rows.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = stored(
        read.select("lang", "source", F.col("text").cast("binary").alias("text"))
        .mapInArrow(count_terms, "lang string, source string, term binary, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = stored(
        counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least_docs).select("lang", "term", "total", F.monotonically_increasing_id().alias("term_id")), "terms")
    kept = stored(counts.select("lang", "source", "term", "n").join(terms, ["lang", "term"]), "kept-counts")

    # One row for each source of each language; ``whole`` is what its counts and the smoothing add up to.
    names = counts.where("term IS NULL").select("lang", "source")
    size = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_n"))
    sets = names.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCES_PER_SET).cast("int").alias("sets"))
    known = F.coalesce("terms", F.lit(0))
    groups = stored(
        names.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("own_n")), ["lang", "source"], "left")
        .join(size, "lang", "left").join(sets, "lang")
        .select("lang", "source", "sets", F.pmod(F.xxhash64("source"), F.col("sets")).cast("int").alias("set"),
                (F.coalesce("own_n", F.lit(0)) + 2 * known).alias("whole"), (F.coalesce("lang_n", F.lit(0)) + 2 * known).alias("lang_whole"),
                F.greatest(F.ceil(known / TERMS_PER_STRETCH), F.lit(1)).alias("stretches")), "term-groups")

    small = bounded_broadcast(groups)
    found = kept.join(small, ["lang", "source"])
    stretch = F.pmod(F.xxhash64("term_id"), F.col("stretches")).alias("stretch")
    stretches = groups.groupBy("lang").agg(F.first("stretches").alias("stretches"))
    widths = terms.join(bounded_broadcast(stretches), "lang").groupBy("lang", stretch).agg(F.count(F.lit(1)).alias("n"))
    everywhere = (groups.withColumn("stretch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stretches") - 1)))
                  .join(widths, ["lang", "stretch"], "left"))
    nothing = F.lit(None).cast("long")
    columns = ["lang", "source", "set", "sets", "whole", "stretch", "term_id", "total", "n"]
    cells = (found.withColumn("stretch", stretch).select(*columns)
             .unionByName(everywhere.select(*columns[:6], nothing.alias("term_id"), nothing.alias("total"),
                                          F.coalesce("n", F.lit(0)).alias("n")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sets") - 1)))
             .withColumn("i", F.least("set", "other")).withColumn("j", F.greatest("set", "other")).drop("other", "sets"))
    pairs = (cells.groupBy("lang", "stretch", "i", "j").applyInPandas(_compare, "lang string, a string, b string, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("p"), "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")

    p, q = F.col("p"), F.col("q")
    apart = (found.select("lang", "source", F.col("term").cast("string").alias("item"),
                          _share(F.col("n"), F.col("whole")).alias("p"), _share(F.col("total"), F.col("lang_whole")).alias("q"))
             .where(p > q).select("lang", "source", F.lit("term").alias("part"), "item",
                                  F.call_function("div", (p - q) * (p - q), p + q).alias("value")))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(apart.withColumn("rank", order).where(F.col("rank") <= top_terms))
