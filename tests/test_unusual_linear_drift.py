"""Outlier scores, the linear model and quantile drift against direct calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardknn.operators.linear import PENALTY, linear_scores
from tests.conftest import data_dir


def plain_scores(points, k=3):
    near = {a: sorted((math.dist(x, y), b) for b, y in points.items() if b != a)[:k] for a, x in points.items()}
    spread = {a: np.mean([max(d, near[b][-1][0]) for d, b in found]) if found else None for a, found in near.items()}
    out = {}
    for a, found in near.items():
        ratios = [spread[a] / spread[b] if spread[b] else (None if spread[a] else 1.0) for _, b in found]
        out[a] = None if not ratios or None in ratios else float(np.mean(ratios))
    return out


def test_linear_model_is_at_its_minimum(spark, tmp_path):
    random = np.random.default_rng(3)
    x = random.normal(size=(400, 3))
    y = (x @ [1.0, -2.0, 0.0] + random.normal(size=400) > 1).astype(int)
    rows = [(i, int(label), [float(v) for v in at]) for i, (label, at) in enumerate(zip(y, x))]
    df = spark.createDataFrame(rows, "txn_id long, label int, features array<double>")
    scores = {r.txn_id: r.fraud_probability for r in linear_scores(df, df, ["a", "b", "c"], str(tmp_path)).collect()}
    stored = spark.read.parquet(f"{tmp_path}/weights").orderBy("pos").collect()
    b, *w = [r.weight for r in stored]
    p = 1 / (1 + np.exp(-(b + x @ w)))
    assert [scores[i] for i in range(400)] == pytest.approx(list(p))
    assert np.mean(p - y) == pytest.approx(0, abs=1e-6)
    assert (p - y) @ x / 400 + 2 * PENALTY * np.array(w) == pytest.approx(np.zeros(3), abs=1e-6)
    assert linear_scores(df.where("label = 0"), df, ["a", "b", "c"], str(tmp_path)).count() == 0
