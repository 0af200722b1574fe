"""The manifest against one built in plain Python, over rows made up for the test and over whole tables."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from compare import data_root
from parcelrev.llm import queries
from parcelrev.llm.dataset_manifest import digest, proofs
from parcelrev.llm.storage import read_table


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def hashed_up(leaves):
    """The top digest of a list of leaves, and what stands before and after each leaf on every level."""
    level, paths = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[at:at + 8] for at in range(0, len(level), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
        level = [(sha(*(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], paths


def expected(rows):
    """``{(key, leaf): (subroot, root, proof, folded root, verified)}`` of ``(key, group, leaf, found)``."""
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0], r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = [hashed_up([leaf for _, _, leaf, _ in members]) for members in groups.values()]
    root, tops = hashed_up([top for top, _ in trees])
    out = {}
    for members, (subroot, paths), top in zip(groups.values(), trees, tops, strict=True):
        for (key, _, leaf, found), path in zip(members, paths, strict=True):
            for before, after in path + top:
                found = sha(before, found, after)
            out[key, leaf] = subroot, root, sha(*(b + a for b, a in path + top)), found, found == root
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"": 3, None: 65, "é": 64, "=": 7, **{f"l{i}": 1 for i in range(9)}}])
def test_trees_of_all_shapes(spark, sizes):
    rows = [(i * 7, lang, f"text {i}", "clash") for lang, n in sizes.items() for i in range(n * 3) if i % 3 == 0]
    df = spark.createDataFrame(rows, "id long, lang string, text string, root string")
    changed = F.when(F.col("id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    got = proofs(df, "id", "lang", digest(F.col("lang"), F.col("text")), digest(F.col("lang"), changed)).collect()
    plain = [(i, lang, leaf_of(lang, text), leaf_of(lang, text if i % 2 else text.upper())) for i, lang, text, _ in rows]
    assert sorted((r["id"], r["leaf"]) for r in got) == sorted((i, leaf) for i, _, leaf, _ in plain)
    want = expected(plain) if len({r[0] for r in plain}) == len(plain) else None
    for r in got if want else []:
        assert tuple(r)[2:] == want[r["id"], r["leaf"]]
    assert {r["verified"] for r in got if r["id"] % 2} <= {True} and not any(r["verified"] for r in got if r["id"] % 2 == 0)


def test_repeated_rows_and_null_keys_are_leaves_too(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (None, "en", None), (None, "en", None), (2, None, "")]
    df = spark.createDataFrame(rows, "id long, lang string, text string")
    leaf = digest(F.col("text"))
    got = proofs(df, "id", "lang", leaf, leaf).collect()
    assert len(got) == 5 and all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1
    assert {r["leaf"] for r in got} == {sha("1:a"), sha("-"), sha("0:")}
    none = proofs(df.limit(0), "id", "lang", leaf, leaf)
    assert none.columns == ["id", "leaf", "subroot", "root", "proof", "folded_root", "verified"] and none.count() == 0


def test_manifest_of_documents(spark):
    small = {c: c + 32 for c in range(65, 91)}
    rows = []
    for r in read_table(spark, data_root("odd"), "documents").collect():
        text = r.text.translate(small) if r.text and zlib.crc32(str(r.doc_id).encode()) % 3 == 0 else r.text
        rows.append((r.doc_id, r.lang, *(leaf_of(r.doc_id, r.source, r.lang, r.n_chars, t) for t in (r.text, text))))
    got = queries.manifest_of_documents(spark, data_root("odd"))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {(r.doc_id, r.leaf): tuple(r)[2:] for r in got.collect()} == expected(rows)
