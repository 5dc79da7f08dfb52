"""The distributed kNN join against a brute-force search, on awkward data."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardknn.operators import knn
from cardknn.sources.storage import write_table
from tests.conftest import data_dir


def brute_force(q, r, k, exclude=None):
    """Per query id: [(neighbor_id, label)] ordered by (distance, id)."""
    out = {}
    for qid, qf, qx in q:
        cands = []
        for rid, lab, rf, rx in r:
            if exclude is not None and qx == rx:
                continue
            d = 0.0
            for a, b in zip(qf, rf):
                d += (a - b) * (a - b)
            cands.append((np.sqrt(d), rid, lab))
        cands.sort(key=lambda t: (t[0], t[1]))
        out[qid] = [(rid, lab) for _, rid, lab in cands[:k]]
    return out


def _data(seed, m, n, d, dup_every=7):
    rng = np.random.default_rng(seed)
    base = rng.integers(-2, 3, size=(n, d)).astype(float)  # small integers: many exact ties
    base[::dup_every] = base[0]  # identical vectors
    ref = [(1000 + i, int(rng.integers(0, 3)), base[i].tolist(), i % 3) for i in range(n)]
    qv = rng.integers(-2, 3, size=(m, d)).astype(float)
    query = [(i, qv[i].tolist(), i % 3) for i in range(m)]
    return query, ref


@pytest.mark.parametrize("seed, tiles, blocks", [(1, 20_000, 50_000), (2, 3, 4), (3, 1, 1)])
def test_knn_matches_brute_force(spark, seed, tiles, blocks):
    query, ref = _data(seed, 23, 41, 3)
    q = spark.createDataFrame([(i, f, x) for i, f, x in query], "id bigint, features array<double>, grp int")
    r = spark.createDataFrame(ref, "id bigint, label int, features array<double>, grp int")
    k = 5
    got = knn.knn_join(q, r, k, 3, query_tile_rows=tiles, base_block_rows=blocks).collect()
    want = brute_force(query, ref, k)
    by_id = {}
    for row in sorted(got, key=lambda x: (x["id"], x["rank"])):
        by_id.setdefault(row["id"], []).append((row["neighbor_id"], row["neighbor_label"]))
    assert by_id == want
    ranks = {}
    for row in got:
        ranks.setdefault(row["id"], []).append(row["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())


def test_knn_exclusion_and_partitions(spark):
    query, ref = _data(4, 30, 30, 2)
    r = spark.createDataFrame(ref, "id bigint, label int, features array<double>, grp int")
    # Leave-one-out over the base rows themselves.
    got = knn.knn_join(r, r, 3, 2, exclude_col="id", query_tile_rows=4, base_block_rows=5).collect()
    want = brute_force([(i, f, i) for i, _, f, _ in ref], [(i, lab, f, i) for i, lab, f, _ in ref], 3, exclude=True)
    by_id = {}
    for row in sorted(got, key=lambda x: (x["id"], x["rank"])):
        by_id.setdefault(row["id"], []).append((row["neighbor_id"], row["neighbor_label"]))
    assert by_id == want
    # Search within groups only.
    got = knn.knn_join(r, r, 2, 2, partition_by=["grp"], query_tile_rows=3, base_block_rows=4).collect()
    for g in range(3):
        rows_g = [x for x in ref if x[3] == g]
        want = brute_force([(i, f, g) for i, _, f, _ in rows_g], rows_g, 2)
        got_g = {}
        for row in sorted((x for x in got if x["grp"] == g), key=lambda x: (x["id"], x["rank"])):
            got_g.setdefault(row["id"], []).append((row["neighbor_id"], row["neighbor_label"]))
        assert got_g == want


def test_fewer_base_rows_than_k(spark):
    q = spark.createDataFrame([(1, [0.0])], "id bigint, features array<double>")
    r = spark.createDataFrame([(10, 1, [1.0]), (11, 0, [2.0])], "id bigint, label int, features array<double>")
    got = knn.knn_join(q, r, 5, 1).collect()
    assert sorted(x["neighbor_id"] for x in got) == [10, 11]


def test_predictions_for_each_k_match_single_k(spark):
    query, ref = _data(5, 15, 25, 2)
    q = spark.createDataFrame([(i, f) for i, f, _ in query], "id bigint, features array<double>")
    r = spark.createDataFrame([(i, lab, f) for i, lab, f, _ in ref], "id bigint, label int, features array<double>")
    nb = knn.knn_join(q, r, 7, 2)
    many = {(x["id"], x["k"]): x["prediction"] for x in knn.predict_for_each_k(nb, ["id"], [1, 3, 7]).collect()}
    for k in (1, 3, 7):
        single = knn.predict(knn.knn_join(q, r, k, 2), ["id"]).collect()
        assert all(many[(x["id"], k)] == x["prediction"] for x in single)


def test_result_does_not_depend_on_partitioning(spark):
    query, ref = _data(6, 20, 30, 3)
    q = spark.createDataFrame([(i, f) for i, f, _ in query], "id bigint, features array<double>")
    r = spark.createDataFrame([(i, lab, f) for i, lab, f, _ in ref], "id bigint, label int, features array<double>")
    a = knn.knn_join(q.repartition(1), r.repartition(1), 4, 3).orderBy("id", "rank").collect()
    b = knn.knn_join(q.repartition(7), r.repartition(5, F.col("label")), 4, 3).orderBy("id", "rank").collect()
    assert a == b


def test_tile_major_partitioning_matches_brute_force(spark):
    """Many tiles and several blocks: blocks of a tile share a task."""
    import contextlib
    import io

    query, ref = _data(7, 70, 45, 3)
    q = spark.createDataFrame([(i, f) for i, f, _ in query], "id bigint, features array<double>")
    r = spark.createDataFrame([(i, lab, f) for i, lab, f, _ in ref], "id bigint, label int, features array<double>")
    found = knn.knn_join(q, r, 4, 3, query_tile_rows=1, base_block_rows=10)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        found.explain()
    assert "FlatMapGroupsInPandas [_p" in buf.getvalue()
    want = brute_force([(i, f, 0) for i, f, _ in query], [(i, lab, f, 0) for i, lab, f, _ in ref], 4)
    got = {}
    for row in sorted(found.collect(), key=lambda x: (x["id"], x["rank"])):
        got.setdefault(row["id"], []).append((row["neighbor_id"], row["neighbor_label"]))
    assert got == want


def test_ragged_vectors_are_an_error(spark):
    q = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0])], "id bigint, features array<double>")
    r = spark.createDataFrame([(10, 1, [1.0, 1.0])], "id bigint, label int, features array<double>")
    with pytest.raises(Exception, match="must have 2 values"):
        knn.knn_join(q, r, 1, 2).collect()


def test_classifying_without_training_rows_is_an_error(spark):
    from cardknn.plans.pipeline import knn_predictions

    test = spark.createDataFrame([(1, 0, [0.0, 1.0])], "txn_id bigint, label int, features array<double>")
    train = test.limit(0)
    with pytest.raises(ValueError, match="at least one base row"):
        knn_predictions(train, test, 3, 2)
    assert knn.knn_join(test, train, 1, 2, id_col="txn_id").count() == 0


def test_large_searches_ship_few_copies_of_each_row():
    rows = 2_600_000
    tiles, blocks = knn._grid(rows, rows, 48, knn.QUERY_TILE_ROWS, knn.BASE_BLOCK_ROWS)
    assert tiles + blocks <= 40


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e100])
def test_screening_misses_no_neighbour(spark, scale):
    """Far outliers, copies and magnitudes beyond single precision; several spans of base rows."""
    rng = np.random.default_rng(8)
    points = rng.standard_normal((5000, 4))
    points[::50] *= 1e6
    points[1::7] = points[1]
    points *= scale
    frame = pd.DataFrame({f"_f{i}": points[:, i] for i in range(4)})
    frame = frame.assign(_id=rng.permutation(5000), _label=0, _side=(np.arange(5000) >= 60).astype("int8"), _x=np.arange(5000) % 3)
    found = knn._kernel(3, 4, [], True, ["_qid", "_rank", "_nid", "_nlabel", "_dist"])(frame)
    got = found.sort_values(["_qid", "_rank"]).groupby("_qid")["_nid"].apply(list).to_dict()
    rows = [(i, 0, f, x) for i, f, x in zip(frame["_id"].tolist(), points.tolist(), frame["_x"].tolist())]
    want = brute_force([(i, f, x) for i, _, f, x in rows[:60]], rows[60:], 3, exclude=True)
    assert got == {i: [neighbor for neighbor, _ in near] for i, near in want.items()}


def test_large_searches_hold_few_copies_of_each_row_at_once():
    rows, k = 2_600_000, 3
    limits = knn.QUERY_TILE_ROWS, knn.BASE_BLOCK_ROWS
    part = -(-rows // knn._rounds([(rows, rows)], k, 48, *limits))
    tiles, blocks = knn._grid(part, rows, 48, *limits)
    assert tiles * rows + blocks * part <= 2 * (rows + rows)


def test_searches_in_rounds_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(knn, "SHIPPED_ROWS", 10)
    query, ref = _data(9, 40, 30, 3)
    q = spark.createDataFrame([(i, f) for i, f, _ in query], "id bigint, features array<double>")
    r = spark.createDataFrame([(i, lab, f) for i, lab, f, _ in ref], "id bigint, label int, features array<double>")
    assert knn._rounds([(40, 30)], 4, 16, 10, 10) > 1
    got = {}
    for row in knn.knn_join(q, r, 4, 3, query_tile_rows=10, base_block_rows=10).orderBy("id", "rank").collect():
        got.setdefault(row["id"], []).append((row["neighbor_id"], row["neighbor_label"]))
    assert got == brute_force([(i, f, 0) for i, f, _ in query], [(i, lab, f, 0) for i, lab, f, _ in ref], 4)


def test_searches_within_keys_in_rounds_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(knn, "SHIPPED_ROWS", 10)
    stored = []
    monkeypatch.setattr(knn, "write_table", lambda df, path: (stored.append(path), write_table(df, path)))
    _, ref = _data(10, 1, 60, 3)
    r = spark.createDataFrame(ref, "id bigint, label int, features array<double>, grp int")
    got = {}
    for row in knn.knn_join(r, r, 2, 3, partition_by=["grp"], query_tile_rows=5, base_block_rows=5).orderBy("id", "rank").collect():
        got.setdefault(row["id"], []).append((row["neighbor_id"], row["neighbor_label"]))
    assert len(stored) > 1
    for g in range(3):
        rows = [x for x in ref if x[3] == g]
        assert {x[0]: got[x[0]] for x in rows} == brute_force([(i, f, g) for i, _, f, _ in rows], rows, 2)


def test_rounds_keep_every_core_busy_with_few_copies():
    """Groups come in multiples of the cores, and copies stay below 1.5 times the rows."""
    queries, bases, cores = 2_600_000, 2_600_000, 12
    limits = knn.QUERY_TILE_ROWS, knn.BASE_BLOCK_ROWS
    part = -(-queries // knn._rounds([(queries, bases)], 3, cores, *limits))
    tiles, blocks = knn._grid(part, bases, cores, *limits)
    assert tiles * blocks % cores == 0
    assert tiles * bases + blocks * part <= 1.5 * (queries + bases)


def test_votes_for_several_k_shuffle_each_neighbour_once(spark):
    rows = [(i, rank, rank % 2) for i in range(20) for rank in range(1, 6)]
    neighbors = spark.createDataFrame(rows, "id bigint, rank int, neighbor_label int")
    found = knn.predict_for_each_k(neighbors, ["id"], [1, 2, 5])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")
    assert {(r["k"], r["prediction"]) for r in found.collect()} == {(1, 1), (2, 0), (5, 1)}


def test_query_rows_of_several_products_match_a_full_search():
    """More query rows than one matrix product or one screen takes, the last one not full."""
    rng = np.random.default_rng(12)
    points = rng.standard_normal((3000, 5))
    n_query = knn.SCREEN_QUERIES + knn.SCREEN_PRODUCT + 3
    frame = pd.DataFrame({f"_f{i}": points[:, i] for i in range(5)})
    frame = frame.assign(_id=np.arange(3000), _label=0, _side=(np.arange(3000) >= n_query).astype("int8"))
    found = knn._kernel(3, 5, [], False, ["_qid", "_rank", "_nid", "_nlabel", "_dist"])(frame)
    got = found.sort_values(["_qid", "_rank"])["_nid"].to_numpy().reshape(n_query, 3)
    pairs = ((points[:n_query, None] - points[None, n_query:]) ** 2).sum(axis=2)
    assert (got == n_query + np.argsort(pairs, axis=1)[:, :3]).all()
