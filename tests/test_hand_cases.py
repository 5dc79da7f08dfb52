"""Small hand-worked cases with known answers, including odd rows."""

from __future__ import annotations

import pytest

from cardknn.functions.hashing import split_u
from cardknn.operators import knn
from cardknn.operators.metrics import evaluate, tag_outcomes
from cardknn.operators.ranks import number_in_order
from cardknn.operators.scaler import fit_scaler, scaler_params, standardize
from cardknn.operators.splits import exact_quota_split, stratified_split
from cardknn.sources import csv_lines


def _line(r: int, label: str | None = None, fields: list[str] | None = None) -> str:
    values = fields if fields is not None else [f"{100 * r + j}.0" for j in range(30)]
    return ",".join([*values, label if label is not None else str(r % 2)])


def _lines(spark, texts):
    rows = [(i, "landing/f.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_ingest_valid_rows(spark):
    lines = _lines(spark, [_line(r) for r in range(4)])
    got = csv_lines.accepted_lines(lines).orderBy("line_no").collect()
    assert len(got) == 4
    assert len(got[1]["features"]) == 30
    assert got[1]["features"][-1] == 129.0
    assert got[1]["features"][28] == 128.0
    assert [r["label"] for r in got] == [0, 1, 0, 1]


def test_ingest_header_blank_and_label_forms(spark):
    header = ",".join(["elapsed_s", *[f"v{i}" for i in range(1, 29)], "amount", "label"])
    texts = [
        header,
        "",
        "   ",
        _line(1, "1"),
        _line(1, "1.0"),
        _line(1, '"1"'),
        _line(1) + "\r",
        " " + _line(1).replace(",", " , ") + " ",
        _line(2, "2"),
    ]
    classified = csv_lines.classify_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r["status"] for r in classified] == ["header", "blank", "blank"] + ["ok"] * 6
    labels = [r["label"] for r in csv_lines.accepted_lines(_lines(spark, texts)).orderBy("line_no").collect()]
    assert labels == [1, 1, 1, 1, 1, 2]


def test_ingest_rejects_with_first_reason(spark):
    good = [f"{j}.5" for j in range(30)]
    texts = [
        ",".join(good[:29]) + ",1",  # 30 fields
        ",".join(good) + ",1,7",  # 32 fields
        ",".join(["", *good[1:]]) + ",0",  # empty feature
        ",".join(["x", *good[1:]]) + ",0",
        ",".join(["NaN", *good[1:]]) + ",0",
        ",".join(["Infinity", *good[1:]]) + ",0",
        ",".join(good) + ",0.5",
        ",".join(good) + ",x",
        "\x00\x01\x02garbage-with-no-commas" * 20,  # made-up binary junk for the test
        ",".join(["1.23E-4", *good[1:]]) + ",1",
        ",".join(['"2.5"', *good[1:]]) + ",0",
    ]
    got = csv_lines.classify_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r["status"] for r in got] == [
        "field_count",
        "field_count",
        "bad_number",
        "bad_number",
        "bad_number",
        "bad_number",
        "bad_label",
        "bad_label",
        "field_count",
        "ok",
        "ok",
    ]
    rejected = csv_lines.rejected_lines(_lines(spark, texts)).collect()
    assert len(rejected) == 9
    assert all(r["line"] == texts[r["line_no"] - 1] for r in rejected)


def test_label_first_keeps_field_text(spark):
    text = " 1.50 ," + ",".join(f'"{j}e1"' for j in range(28)) + ",3.25,1.0"
    got = csv_lines.label_first_lines(_lines(spark, [text])).collect()[0]["line"]
    fields = got.split(",")
    assert fields[0] == "1.0"
    assert fields[1] == "1.50"
    assert fields[2] == "0e1"
    assert len(fields) == 31


def test_scaling_known_values(spark):
    df = spark.createDataFrame(
        [(1, 0, [1.0, 10.0, 5.0]), (2, 0, [2.0, 30.0, 5.0]), (3, 1, [3.0, 50.0, 5.0])],
        "txn_id bigint, label int, features array<double>",
    )
    stats = fit_scaler(df, "features", 3).orderBy("pos").collect()
    assert [r["mean"] for r in stats] == [2.0, 30.0, 5.0]
    assert [r["std"] for r in stats] == [1.0, 20.0, 0.0]
    params = scaler_params(fit_scaler(df, "features", 3))
    scaled = {r["txn_id"]: r["features"] for r in standardize(df, "features", params, keep=["txn_id"]).collect()}
    assert scaled == {1: [-1.0, -1.0, 0.0], 2: [0.0, 0.0, 0.0], 3: [1.0, 1.0, 0.0]}


def test_one_row_scales_to_zeros(spark):
    df = spark.createDataFrame([(1, 0, [4.0, -2.0])], "txn_id bigint, label int, features array<double>")
    stats = fit_scaler(df, "features", 2).collect()
    assert all(r["std"] is None and r["n"] == 1 for r in stats)
    params = scaler_params(fit_scaler(df, "features", 2))
    assert standardize(df, "features", params).collect()[0]["features"] == [0.0, 0.0]


def _split_rows(spark):
    rows = [(i, 1 if i % 5 == 0 else 0) for i in range(30)] + [(30, 2)]
    return spark.createDataFrame(rows, "txn_id bigint, label int")


def test_split_draw_spot_values(spark):
    df = spark.createDataFrame([(0,), (10,)], "txn_id bigint").select("txn_id", split_u(42, "txn_id").alias("u"))
    u = {r["txn_id"]: r["u"] for r in df.collect()}
    assert round(u[0], 6) == 0.660529
    assert round(u[10], 6) == 0.981355


@pytest.mark.parametrize(
    "p, test_ids",
    [
        (0.7, [10, 11, 16, 18, 20, 23, 25]),
        (0.5, [0, 4, 10, 11, 12, 14, 16, 17, 18, 20, 21, 23, 25, 28, 29]),
    ],
)
def test_stratified_split_known_sides(spark, p, test_ids):
    split = stratified_split(_split_rows(spark), p=p, seed=42).collect()
    assert 30 not in {r["txn_id"] for r in split}
    assert sorted(r["txn_id"] for r in split if r["split"] == "test") == test_ids
    assert len(split) == 30


def test_bad_train_fraction_is_an_error(spark):
    with pytest.raises(ValueError):
        stratified_split(_split_rows(spark), p=1.5)


def test_exact_quota_counts(spark):
    split = exact_quota_split(_split_rows(spark), p=0.7, bucket_bits=2).collect()
    for label, n in [(0, 24), (1, 6)]:
        train = sum(1 for r in split if r["label"] == label and r["split"] == "train")
        assert train == 7 * n // 10


TRAIN = [(1, 0, [0.0, 0.0]), (2, 0, [1.0, 0.0]), (3, 0, [0.0, 1.0]), (4, 1, [4.0, 4.0]), (5, 1, [5.0, 4.0]), (6, 1, [4.0, 5.0])]
TEST = [(101, 0, [0.0, 0.0]), (102, 1, [4.0, 4.0]), (103, 1, [2.0, 2.0]), (104, 0, [3.0, 3.0]), (105, 1, [3.0, 2.0])]
EXPECTED = {
    1: {101: 0, 102: 1, 103: 0, 104: 1, 105: 1},
    2: {101: 0, 102: 1, 103: 0, 104: 1, 105: 0},
    3: {101: 0, 102: 1, 103: 0, 104: 1, 105: 1},
    10: {101: 0, 102: 0, 103: 0, 104: 0, 105: 0},
}


def _points(spark, rows):
    return spark.createDataFrame(rows, "id bigint, label int, features array<double>")


@pytest.mark.parametrize("k", [1, 2, 3, 10])
def test_knn_ties_and_votes(spark, k):
    train, test = _points(spark, TRAIN), _points(spark, TEST)
    neighbors = knn.knn_join(test, train, k, 2, carry=["label"])
    got = {r["id"]: r["prediction"] for r in knn.predict(neighbors, ["id", "label"]).collect()}
    assert got == EXPECTED[k]


def test_knn_nearest_three_order(spark):
    train, test = _points(spark, TRAIN), _points(spark, TEST)
    rows = knn.knn_join(test, train, 3, 2).collect()
    order = {}
    for r in sorted(rows, key=lambda r: (r["id"], r["rank"])):
        order.setdefault(r["id"], []).append((r["neighbor_id"], round(r["distance"] ** 2, 9)))
    assert order[101] == [(1, 0.0), (2, 1.0), (3, 1.0)]
    assert order[103] == [(2, 5.0), (3, 5.0), (1, 8.0)]
    assert order[105] == [(4, 5.0), (2, 8.0), (5, 8.0)]


def test_knn_rejects_bad_k(spark):
    with pytest.raises(ValueError):
        knn.knn_join(_points(spark, TEST), _points(spark, TRAIN), 0, 2)


METRIC_CASES = [
    ((3, 1, 2, 4), (0.7, 0.75, 0.6, 0.666667)),
    ((2, 0, 0, 2), (1.0, 1.0, 1.0, 1.0)),
    ((0, 0, 2, 8), (0.8, None, 0.0, 0.0)),
    ((0, 0, 0, 5), (1.0, None, None, None)),
    ((0, 0, 0, 0), (None, None, None, None)),
]


@pytest.mark.parametrize("counts, ratios", METRIC_CASES)
def test_metrics_cases(spark, counts, ratios):
    tp, fp, fn, tn = counts
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = evaluate(df).collect()[0]
    assert (got["tp"], got["fp"], got["fn"], got["tn"]) == counts
    values = [got["accuracy"], got["precision"], got["recall"], got["f_measure"]]
    assert [None if v is None else round(v, 6) for v in values] == list(ratios)
    tags = tag_outcomes(df).groupBy("outcome").count().collect()
    assert {r["outcome"]: r["count"] for r in tags} == {
        k: v for k, v in zip(["TP", "FP", "FN", "TN"], counts) if v
    }


def test_missed_positive_is_a_false_negative(spark):
    df = spark.createDataFrame([(1, 0)], "label int, prediction int")
    assert tag_outcomes(df).collect()[0]["outcome"] == "FN"


def test_scaler_matches_spark_ml(spark):
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    rows = [(i, 0, [float(i % 7), float(i * i % 11), 3.0, float(-i)]) for i in range(50)]
    df = spark.createDataFrame(rows, "txn_id bigint, label int, features array<double>")
    ours = {
        r["txn_id"]: r["features"]
        for r in standardize(df, "features", scaler_params(fit_scaler(df, "features", 4)), keep=["txn_id"]).collect()
    }
    vec = df.select("txn_id", array_to_vector("features").alias("v"))
    model = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(vec)
    theirs = {r["txn_id"]: r["s"] for r in model.transform(vec).select("txn_id", vector_to_array("s").alias("s")).collect()}
    for k, v in ours.items():
        assert v == pytest.approx(theirs[k], abs=1e-12)


def test_distance_column_matches_the_search(spark):
    from pyspark.sql import functions as F

    from cardknn.functions.vectors import euclidean_distance

    train, test = _points(spark, TRAIN), _points(spark, TEST)
    found = knn.knn_join(test, train, 6, 2).select("id", "neighbor_id", "distance")
    pairs = found.join(test.select("id", F.col("features").alias("q")), "id").join(
        train.select(F.col("id").alias("neighbor_id"), F.col("features").alias("r")), "neighbor_id"
    )
    for row in pairs.select("distance", euclidean_distance("q", "r", 2).alias("d")).collect():
        assert row["distance"] == row["d"]


@pytest.mark.parametrize("bits, n0, n1, seed", [(1, 40, 3, 7), (3, 90, 11, 42), (8, 180, 1, 5), (16, 170, 0, 9)])
def test_exact_quota_matches_a_sort_of_all_rows(spark, bits, n0, n1, seed):
    """Ranks from bucket offsets equal ranks from one sort per class."""
    import hashlib

    rows = [(i, 0) for i in range(n0)] + [(10_000 + i, 1) for i in range(n1)] + [(20_000, 2)]
    df = spark.createDataFrame(rows, "txn_id bigint, label int")
    got = {r["txn_id"]: r["split"] for r in exact_quota_split(df, p=0.7, seed=seed, bucket_bits=bits).collect()}

    def u(i):
        return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) / 2**32

    want = {}
    for label, n in [(0, n0), (1, n1)]:
        ids = sorted((u(i), i) for i, lab in rows if lab == label)
        quota = 7 * n // 10
        want.update({i: ("train" if rank < quota else "test") for rank, (_, i) in enumerate(ids)})
    assert got == want


def test_positions_in_a_global_order(spark, tmp_path):
    """One group holds nearly all rows; NULLs come first and form a group."""
    rows = [("a", (i * 7) % 1000) for i in range(1000)] + [(None, 2), (None, None), ("b", 5)]
    df = spark.createDataFrame(rows, "g string, x int").repartition(5)
    found = {(r.g, r.x): r.position for r in number_in_order(df, ["g"], ["x"], str(tmp_path / "ranks")).collect()}
    assert found == {("a", i): i for i in range(1000)} | {(None, None): 0, (None, 2): 1, ("b", 5): 0}
    whole = number_in_order(df, [], ["x"], str(tmp_path / "whole")).orderBy("position").collect()
    assert [r.position for r in whole] == list(range(1003))
    assert [r.x for r in whole if r.x is not None] == sorted(x for _, x in rows if x is not None)
