"""Manifest proofs against a plain recomputation on small invented tables."""

from __future__ import annotations

import hashlib

import pytest

from cardknn.llm.manifest import build_manifest, verify
from cardknn.llm.workspace import Workspace

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, position long, tree string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    fields = (row[0], row[1], row[2], row[3], row[4])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def fold(nodes):
    """The root over ``nodes``, and each node's siblings on the way there."""
    ways = [[] for _ in nodes]
    level = [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 8):
            run = level[k : k + 8]
            for at, (_, members) in enumerate(run):
                for i in members:
                    ways[i].append(("".join(n for n, _ in run[:at]), "".join(n for n, _ in run[at + 1 :])))
            above.append((digest(*(n for n, _ in run)), [i for _, members in run for i in members]))
        level = above
    return level[0][0], ways


def expected(rows):
    languages = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in languages]
    folded = [fold([leaf(r) for r in tree]) for tree in trees]
    root, to_root = fold([subroot for subroot, _ in folded])
    return root, {
        row[0]: (subroot, way + above)
        for tree, (subroot, ways), above in zip(trees, folded, to_root)
        for row, way in zip(tree, ways)
    }


@pytest.fixture(scope="module")
def rows():
    sizes = {"en": 150, "é": 9, None: 64, "": 1, "z": 8, **{f"l{i}": 2 for i in range(8)}}
    languages = [lang for lang, n in sizes.items() for _ in range(n)]
    texts = ["Some Text", None, "", "ünï", "x" * 100_000]
    return [(i * 37 % 1009, None if i % 7 == 0 else "web", lang, i, texts[i % 5], 1, "x", "y") for i, lang in enumerate(languages)]


def test_proofs_lead_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    work = Workspace(spark, "manifest")
    found = {r.doc_id: r for r in verify(build_manifest(docs, work), docs, work).collect()}
    root, proofs = expected(rows)
    assert len(found) == len(rows)
    for row in rows:
        r = found[row[0]]
        assert (r.leaf, r.root, r.folded_root, r.verified) == (leaf(row), root, root, True)
        assert (r.subroot, [tuple(step) for step in r.proof]) == proofs[row[0]]


def test_altered_rows_fail_and_unknown_ones_are_left_out(spark, rows):
    work = Workspace(spark, "manifest")
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), work)
    altered = [(*r[:4], "other", *r[5:]) if r[0] % 2 else r for r in rows] + [(5000, "web", "en", 1, "new", 1, "x", "y")]
    found = {r.doc_id: r.verified for r in verify(manifest, spark.createDataFrame(altered, SCHEMA), work).collect()}
    assert found == {r[0]: r[0] % 2 == 0 for r in rows}


def test_repeated_rows_and_ids(spark):
    a, b = (1, "web", "en", 1, "one", 1, "x", "y"), (None, None, None, None, None, 1, "x", "y")
    docs = spark.createDataFrame([a, a, b, b], SCHEMA)
    work = Workspace(spark, "manifest")
    found = verify(build_manifest(docs, work), docs, work).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, True), (0, True), (1, True), (1, True)]
    assert {r.root for r in found} == {digest(leaf(b), leaf(a))}


def test_single_and_empty_tables(spark):
    work = Workspace(spark, "manifest")
    one = spark.createDataFrame([(1, "web", "en", 1, "one", 1, "x", "y")], SCHEMA)
    (row,) = verify(build_manifest(one, work), one, work).collect()
    assert row.root == row.subroot == row.leaf and row.proof == [] and row.verified
    work = Workspace(spark, "manifest")
    none = one.limit(0)
    assert verify(build_manifest(none, work), none, work).collect() == []
