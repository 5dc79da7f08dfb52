"""The per-group kNN kernel against brute force, on generated data.

The kernel screens candidates with a matrix product and ranks them by exact
distance; these cases probe ties, duplicates, large magnitudes and tiny
differences, where a careless screen would lose a true neighbour.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from cardknn.operators.knn import _kernel

OUT = ["label", "_qid", "_rank", "_nid", "_nlabel", "_dist"]


def _frame(q, r, qlab, rlab):
    d = q.shape[1]
    rows = []
    for i, v in enumerate(q):
        rows.append({"_side": 0, "_id": i, "_label": None, "label": int(qlab[i]), **{f"_f{j}": v[j] for j in range(d)}})
    for i, v in enumerate(r):
        rows.append({"_side": 1, "_id": 1000 + i, "_label": int(rlab[i]), "label": None, **{f"_f{j}": v[j] for j in range(d)}})
    return pd.DataFrame(rows)


def _brute(q, r, rlab, k):
    out = {}
    for i, v in enumerate(q):
        cands = []
        for j, w in enumerate(r):
            s = 0.0
            for a, b in zip(v, w):
                s += (a - b) * (a - b)
            cands.append((np.sqrt(s), 1000 + j, int(rlab[j])))
        cands.sort(key=lambda t: (t[0], t[1]))
        out[i] = [(nid, lab, dist) for dist, nid, lab in cands[:k]]
    return out


@st.composite
def cases(draw):
    d = draw(st.integers(1, 5))
    m = draw(st.integers(1, 12))
    n = draw(st.one_of(st.integers(1, 25), st.integers(256, 900)))
    scale = draw(st.sampled_from([1e-6, 1.0, 1e3, 1e7]))
    grid = draw(st.booleans())
    rng = np.random.default_rng(draw(st.integers(0, 10_000)))
    if grid:
        q = rng.integers(-2, 3, size=(m, d)).astype(float) * scale
        r = rng.integers(-2, 3, size=(n, d)).astype(float) * scale
    else:
        q = rng.normal(size=(m, d)) * scale
        r = rng.normal(size=(n, d)) * scale
        if n > 1:
            r[-1] = r[0] + rng.normal(size=d) * scale * 1e-12  # a near-duplicate
    offset = draw(st.sampled_from([0.0, 1e6]))
    q, r = q + offset, r + offset
    k = draw(st.integers(1, 8))
    return q, r, rng.integers(0, 3, size=m), rng.integers(0, 3, size=n), k


@settings(max_examples=80, deadline=None)
@given(cases())
def test_kernel_equals_brute_force(case):
    q, r, qlab, rlab, k = case
    run = _kernel(k, q.shape[1], [("label", T.IntegerType())], False, OUT)
    got = run(_frame(q, r, qlab, rlab))
    want = _brute(q, r, rlab, k)
    by_q = {}
    for row in got.sort_values(["_qid", "_rank"]).itertuples():
        by_q.setdefault(row._2, []).append((row._4, int(row._5), row._6))
        assert int(row.label) == int(qlab[row._2])
    assert set(by_q) == set(want)
    for i, lst in want.items():
        assert [(a, b) for a, b, _ in by_q[i]] == [(a, b) for a, b, _ in lst]
        assert [c for _, _, c in by_q[i]] == [c for _, _, c in lst]


def test_kernel_exclusion_skips_equal_values():
    q = np.array([[0.0], [1.0]])
    pdf = _frame(q, q, [0, 1], [0, 1])
    pdf["_x"] = [0, 1, 0, 1]
    run = _kernel(1, 1, [("label", T.IntegerType())], True, OUT)
    got = run(pdf).sort_values("_qid")
    assert list(got["_nid"]) == [1001, 1000]


def test_kernel_large_base_with_duplicates_and_offset():
    """Enough base rows for the chunk-minimum cut-off, with exact ties."""
    rng = np.random.default_rng(11)
    r = np.round(rng.normal(size=(700, 4)), 1) + 1e5
    r[350:] = r[:350]  # every base vector twice
    q = np.round(rng.normal(size=(15, 4)), 1) + 1e5
    qlab, rlab = rng.integers(0, 2, 15), rng.integers(0, 3, 700)
    run = _kernel(5, 4, [("label", T.IntegerType())], False, OUT)
    got = run(_frame(q, r, qlab, rlab))
    want = _brute(q, r, rlab, 5)
    for i, lst in want.items():
        rows = got[got["_qid"] == i].sort_values("_rank")
        assert list(zip(rows["_nid"], rows["_nlabel"].astype(int))) == [(a, b) for a, b, _ in lst]


def test_kernel_with_one_side_empty():
    run = _kernel(3, 2, [("label", T.IntegerType())], False, OUT)
    only_base = _frame(np.zeros((0, 2)), np.ones((4, 2)), [], [0, 1, 0, 1])
    only_query = _frame(np.ones((3, 2)), np.zeros((0, 2)), [0, 1, 0], [])
    assert len(run(only_base)) == 0
    assert len(run(only_query)) == 0


@settings(max_examples=60, deadline=None)
@given(cases(), st.integers(1, 4), st.integers(0, 1000))
def test_kernel_with_exclusion_equals_brute_force(case, n_values, seed):
    """Base rows whose exclusion value equals the query row's are skipped."""
    q, r, qlab, rlab, k = case
    rng = np.random.default_rng(seed)
    qx, rx = rng.integers(0, n_values, len(q)), rng.integers(0, n_values, len(r))
    pdf = _frame(q, r, qlab, rlab)
    pdf["_x"] = np.r_[qx, rx]
    run = _kernel(k, q.shape[1], [("label", T.IntegerType())], True, OUT)
    got = run(pdf)
    for i in range(len(q)):
        keep = rx != qx[i]
        idx = np.flatnonzero(keep)
        want = _brute(q[i : i + 1], r[keep], rlab[keep], k)[0]
        want = [(1000 + idx[nid - 1000], lab) for nid, lab, _ in want]
        rows = got[got["_qid"] == i].sort_values("_rank")
        assert list(zip(rows["_nid"], rows["_nlabel"].astype(int))) == want
