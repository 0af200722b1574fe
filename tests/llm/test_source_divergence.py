"""The divergence of sources against a sum over all terms in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import data_root
from parcelrev.llm import queries, source_divergence
from parcelrev.llm.storage import read_table

WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def expected(rows, least_docs=10, top=10):
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source, words = lang or "", source or "", WORD.findall((text or "").translate(SMALL))
        sources[lang].add(source)
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = set()
    for lang, names in sources.items():
        terms = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            whole = sum(count[t] for t in terms) + 2 * len(terms)
            return [1 + 10 ** 9 * (count[t] + 2) // whole for t in terms]

        common = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(own[s], own[o], strict=True)), o.encode()) for o in names - {s}]
            apart = [(-((p - q) ** 2 // (p + q)), t.encode()) for t, p, q in zip(terms, own[s], common, strict=True)
                     if counts[lang, s][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(apart)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least", [1, 2, 100])
def test_small_sources(spark, monkeypatch, least):
    rows = [("en", "a", "The cat, the DOG"), ("en", "a", "the cat"), ("en", "b", "the bird été Été"), ("en", None, None), ("en", "c", "7 !"),
            ("en", "b", "the bird été Été"), (None, None, "alone here alone"), ("fr", "a", ""), ("fr", "b", ""), ("de", "x" * 9, "wort " * 5000)]
    monkeypatch.setattr(source_divergence, "SOURCES_PER_SET", 2)
    monkeypatch.setattr(source_divergence, "TERMS_PER_STRETCH", 3)
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = source_divergence.source_divergence(df, least_docs=least, top_terms=2)
    assert {tuple(r) for r in got.collect()} == expected(rows, least, 2)
    assert source_divergence.source_divergence(df.limit(0)).count() == 0


def test_equal_subtrees_are_shared():
    counts = np.array([[0, 0, 0, 0, 1, 2, 0, 0], [1, 2, 0, 0, 1, 2, 0, 0]])
    values, levels, roots = source_divergence.shared_trees(counts)
    # Leaves 0, 1, 2; the pairs (0, 0) and (1, 2); the fours (0, 0, 0, 0) and (1, 2, 0, 0); two roots.
    assert [len(values), *(len(left) for left, _ in levels)] == [3, 2, 2, 2] and len(set(roots)) == 2


def test_divergence_of_sources(spark):
    root = data_root("odd")
    rows = read_table(spark, root, "documents").select("lang", "source", "text").collect()
    got = queries.divergence_of_sources(spark, root)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == expected(rows)
