"""Made-up rows between real rows of the rarer class, on small hand-made rows."""

from __future__ import annotations

from collections import Counter

import pytest

from cardknn.operators import balancing
from cardknn.operators.balancing import balance

SCHEMA = "txn_id long, label int, features array<double>"


def _balanced(spark, rows, tmp_path):
    train = spark.createDataFrame(rows, SCHEMA)
    return [r.asDict() for r in balance(train, 2, str(tmp_path / "out")).collect()]


def _legitimate(n, start=100):
    return [(start + i, 0, [float(i), 9.0]) for i in range(n)]


def test_copies_are_shared_evenly_and_lie_between_neighbours(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(balancing, "COPIES_AT_ONCE", 2)
    fraud = {1: [0.0, 0.0], 2: [1.0, 0.0], 3: [1.0, 4.0]}
    got = _balanced(spark, _legitimate(14) + [(i, 1, f) for i, f in fraud.items()], tmp_path)
    assert Counter(r["label"] for r in got) == {0: 14, 1: 14}
    made = [r for r in got if r["copy"]]
    assert Counter(r["txn_id"] for r in made) == {1: 4, 2: 4, 3: 3}
    assert sorted((r["copy"], r["neighbor_id"]) for r in made if r["txn_id"] == 1) == [(1, 2), (2, 3), (3, 2), (4, 3)]
    for r in made:
        x, y = fraud[r["txn_id"]], fraud[r["neighbor_id"]]
        assert all(min(a, b) <= v <= max(a, b) for v, a, b in zip(r["features"], x, y))


def test_a_single_rare_row_is_repeated(spark, tmp_path):
    got = _balanced(spark, _legitimate(4) + [(7, 1, [2.0, 3.0])], tmp_path)
    made = [r for r in got if r["copy"]]
    assert sorted(r["copy"] for r in made) == [1, 2, 3]
    assert all(r["neighbor_id"] == 7 and r["features"] == [2.0, 3.0] for r in made)


@pytest.mark.parametrize("rows", [[], _legitimate(3), _legitimate(1) + [(7, 1, [2.0, 3.0])]])
def test_nothing_is_added_without_a_rarer_class(spark, tmp_path, rows):
    got = _balanced(spark, rows, tmp_path)
    assert sorted(r["txn_id"] for r in got) == sorted(i for i, _, _ in rows)
    assert all(r["copy"] == 0 and r["neighbor_id"] is None for r in got)
