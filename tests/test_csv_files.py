"""Reading real landed files: lines with numbers, and the strict typed reader."""

from __future__ import annotations

import pytest

from cardknn.operators.splits import class_filter, stratified_split, union_all
from cardknn.sources import csv_lines
from cardknn.sources.csv_files import read_landed_lines, read_transactions_csv
from cardknn.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("split_bytes", [None, 4096])
def test_landed_files_give_the_same_lines(spark, tmp_path, split_bytes):
    """Whole files, and files cut into many small splits, number lines alike."""
    conf = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(conf)
    if split_bytes:
        spark.conf.set(conf, str(split_bytes))
    try:
        _check_landed_lines(spark, tmp_path)
    finally:
        spark.conf.set(conf, before)


def _check_landed_lines(spark, tmp_path):
    table = read_table(spark, data_dir("sf0.01"), "txn_csv_lines").collect()
    files = {}
    for r in table:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    for name, lines in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        body = "\n".join(lines[i] for i in range(1, len(lines) + 1)) + "\n"
        path.write_bytes(body.encode("utf-8", "surrogateescape"))
    got = read_landed_lines(spark, str(tmp_path), pattern="*.csv")
    got_rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in got.collect())
    want_rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in table)
    assert got_rows == want_rows
    accepted = csv_lines.accepted_lines(got).count()
    assert accepted == csv_lines.accepted_lines(read_table(spark, data_dir("sf0.01"), "txn_csv_lines")).count()


def _clean_line(r: int) -> str:
    return ",".join([*[f"{100 * r + j}.0" for j in range(30)], str(r % 2)])


def test_strict_reader_reads_clean_files(spark, tmp_path):
    header = ",".join(["elapsed_s", *[f"v{i}" for i in range(1, 29)], "amount", "label"])
    (tmp_path / "a.csv").write_text(header + "\n" + "\n".join(_clean_line(r) for r in range(4)) + "\n")
    rows = read_transactions_csv(spark, str(tmp_path), header=True).orderBy("elapsed_s").collect()
    assert len(rows) == 4
    assert rows[1]["amount"] == 129.0
    assert [r["label"] for r in rows] == [0, 1, 0, 1]


@pytest.mark.parametrize(
    "bad",
    [
        ",".join([f"{j}.0" for j in range(29)]) + ",1",  # 30 fields
        ",".join(["x", *[f"{j}.0" for j in range(29)]]) + ",1",
        ",".join(["NaN", *[f"{j}.0" for j in range(29)]]) + ",1",
        ",".join([f"{j}.0" for j in range(30)]) + ",0.5",
    ],
)
def test_strict_reader_fails_on_bad_lines(spark, tmp_path, bad):
    (tmp_path / "b.csv").write_text(_clean_line(0) + "\n" + bad + "\n")
    with pytest.raises(Exception):
        read_transactions_csv(spark, str(tmp_path)).collect()


def test_class_filter_and_union(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "txn_id bigint, label int")
    neg, pos = class_filter(df, [0]), class_filter(df, [1])
    both = union_all(neg, pos, neg.limit(0))
    assert both.count() == 20
    split = stratified_split(df)
    assert split.where("label = 2").count() == 0
    assert split.count() == 20
