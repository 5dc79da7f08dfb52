"""Periodic runs against a search over all periods, on invented word sequences."""

from __future__ import annotations

import random

import numpy as np

from cardknn.llm.periodic import WaveletTree, periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(12, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_in_order(words):
    return sorted(plain_runs(words), key=lambda run: (run[0], run[2]))


def stuttering(rng):
    letters, words = "abcdefgh"[: rng.choice([1, 2, 3, 8])], []
    for _ in range(rng.randint(0, 9)):
        part = rng.choices(letters, k=rng.randint(1, 15))
        words += part * rng.randint(1, 5) + part[: rng.randint(0, len(part))]
    return words


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(4)
    rows = [(i, stuttering(rng)) for i in range(600)]
    docs = spark.createDataFrame([(i, " ".join(w), "x", 1) for i, w in rows], "doc_id long, text string, runs string, period long")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert sum(len(r.runs) for r in found.values()) > 500
    for i, words in rows:
        runs = runs_in_order(words)
        repeated = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in found[i].runs] == runs
        assert found[i].collapsed_text == " ".join(w for at, w in enumerate(words) if at not in repeated)


def test_odd_texts(spark):
    texts = [None, "", " \n", "a " * 11, "a " * 12, "A a " * 6, " a\n\tb \r\n" * 40, "é " * 200_000, "a " * 12]
    docs = spark.createDataFrame([(i % 8 or None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = periodic_runs(docs).collect()
    assert [[tuple(run) for run in r.runs] for r in found] == [
        [], [], [], [], [(0, 12, 1)], [(0, 12, 2)], [(0, 80, 2)], [(0, 200_000, 1)], [(0, 12, 1)]
    ]
    assert [r.collapsed_text for r in found[3:8]] == [" ".join("a" * 11), "a", "A a", "a b", "é"]
    assert found[0].n_words == 0 and found[0].collapsed_text == ""
    assert periodic_runs(docs.limit(0)).collect() == []


def test_successors():
    rng = np.random.default_rng(1)
    values = rng.permutation(37)
    low, high = np.sort(rng.integers(0, 38, (2, 500)), axis=0)
    limit = rng.integers(0, 40, 500)
    want = [min((v for v in values[a:b].tolist() if v >= x), default=-1) for a, b, x in zip(low, high, limit)]
    assert WaveletTree(values).successors(low, high, limit).tolist() == want
