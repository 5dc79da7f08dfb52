"""Physical plans: pruning and pushdown reach the scan, splits do not shuffle,
and the kNN search never pairs all rows."""

from __future__ import annotations

import contextlib
import io

from cardknn.operators import knn
from cardknn.operators.splits import stratified_split
from cardknn.plans.pipeline import valid_points
from cardknn.sources.tables import read_card_txns
from tests.conftest import data_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark):
    points = valid_points(read_card_txns(spark, data_dir("sf0.001")))
    plan = _plan(points)
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    for unused in ("card_id", "merchant_id", "ingest_ts", "amount"):
        assert unused not in read_schema
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "IsNotNull(label)" in pushed
    assert "IsNotNull(v28)" in pushed


def test_split_is_a_narrow_projection(spark):
    points = valid_points(read_card_txns(spark, data_dir("sf0.001"))).select("txn_id", "label")
    before = _plan(points).count("Exchange")
    after = _plan(stratified_split(points)).count("Exchange")
    assert after == before


def test_knn_plan_has_no_pairing_of_all_rows(spark):
    q = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(50)], "id bigint, features array<double>")
    r = spark.createDataFrame([(i, i % 2, [0.0, float(i)]) for i in range(80)], "id bigint, label int, features array<double>")
    plan = _plan(knn.knn_join(q, r, 3, 2, query_tile_rows=10, base_block_rows=20))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "FlatMapGroupsInPandas" in plan
    assert "REPARTITION_BY_NUM" in plan


def test_vote_is_a_hash_aggregate(spark):
    nb = spark.createDataFrame([(1, 0, 1), (1, 1, 2), (1, 1, 3)], "id bigint, neighbor_label int, rank int")
    plan = _plan(knn.predict(nb, ["id"]))
    assert "SortAggregate" not in plan
    assert knn.predict(nb, ["id"]).collect()[0]["prediction"] == 1


def test_multi_block_merge_uses_a_group_limit(spark):
    q = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(40)], "id bigint, features array<double>")
    r = spark.createDataFrame([(i, i % 2, [0.0, float(i)]) for i in range(60)], "id bigint, label int, features array<double>")
    found = knn.knn_join(q, r, 3, 2, query_tile_rows=10, base_block_rows=15)
    found.collect()
    assert "WindowGroupLimit" in _plan(found)
