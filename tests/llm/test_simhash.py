"""Fingerprint components against all pairs, on small invented texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from cardknn.llm.simhash import fingerprint, similar_fingerprints
from cardknn.llm.workspace import Workspace


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(300)]
    rows = [None, "", " \n", "one", "ONE", "a b c d", "a  b\tc\nd", "É x y", "long " * 150_000]
    for _ in range(12):
        words = rng.choices(vocabulary, k=300)
        rows.append(" ".join(words))
        for _ in range(12):  # each copy has one more word changed than the last
            words[rng.randrange(300)] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    return rows


def expected(rows):
    prints = {i: plain_fingerprint(text) for i, text in rows}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            low = min(component[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
            changed |= low < component[i]
            component[i] = min(low, component[i])
    return {i: (f"{prints[i]:016x}", component[i]) for i in prints}


@pytest.mark.parametrize("bucket", [2_000, 1])
def test_components_equal_all_pairs(spark, texts, bucket):
    """Also where every bucket counts as too full to compare its members."""
    rows = [(i * 31 % 997, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, id long, print string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(docs, Workspace(spark, "simhash"), bucket).collect()}
    assert found == expected(rows)
    assert len({c for _, c in found.values()}) < len(rows) / 2


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "c d"), (1, "c d"), (None, "a b"), (None, "e f")], "doc_id long, text string")
    found = similar_fingerprints(docs, Workspace(spark, "simhash")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 2), (1, 1), (2, 1), (2, 2)]
    assert similar_fingerprints(docs.limit(0), Workspace(spark, "simhash")).collect() == []


def test_bits_need_more_than_half():
    words = "a b c d e"  # two shingles: a bit that only one has stays 0
    one, two = (xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e"))
    assert fingerprint(words) == one & two
