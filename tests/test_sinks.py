"""Stored outputs: lossless round trips, reruns that replace, reports, ingest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardknn.plans.ingest import ingest_lines
from cardknn.plans.pipeline import sample_command, scale_command
from cardknn.sources.labeled_text import read_label_first, write_label_first
from cardknn.sources.storage import read_published, store
from cardknn.sources.tables import read_card_txns, read_table
from tests.conftest import data_dir


def test_label_first_round_trip_is_exact(spark, tmp_path):
    rows = [(1, 0, [1e-4, -0.0, 123456.789012345678, -1.0e-300]), (2, 1, [0.1, 0.2, 0.3, 1.0 / 3.0])]
    df = spark.createDataFrame(rows, "id bigint, label int, features array<double>")
    folder = str(tmp_path / "lf")
    write_label_first(df, folder, 4, id_col="id")
    write_label_first(df.where("id = 2"), folder, 4, id_col="id")
    back = read_label_first(spark, folder, 4, with_id=True).collect()
    assert [(r["id"], r["label"], r["features"]) for r in back] == [(2, 1, rows[1][2])]
    write_label_first(df, folder, 4, id_col="id")
    back = {r["id"]: r["features"] for r in read_label_first(spark, folder, 4, with_id=True).collect()}
    assert back == {1: rows[0][2], 2: rows[1][2]}


def test_malformed_label_first_line_is_an_error(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # A made-up hand-off file whose second line was cut off mid-field.
    (folder / "part-0.csv").write_text("0.0,1.0,2.0\n1.0,3.0,\n")
    with pytest.raises(Exception):
        read_label_first(spark, str(folder), 2).collect()


def test_uncommitted_output_is_refused(spark, tmp_path):
    folder = tmp_path / "partial"
    folder.mkdir()
    (folder / "part-0.parquet").write_bytes(b"")
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(folder))


def test_rerun_replaces_stopped_run(spark, tmp_path):
    out = str(tmp_path / "job")
    stale = spark.createDataFrame([(1, 0, [9.0] * 29)], "txn_id bigint, label int, features array<double>")
    stale.write.parquet(f"{out}/split/split=train")
    feed = read_card_txns(spark, data_dir("sf0.001"))
    first = sample_command(scale_command(feed, out).scaled, out).collect()
    ids = [r["txn_id"] for r in first]
    assert len(ids) == len(set(ids))
    assert 1 not in ids
    again = sample_command(scale_command(feed, out).scaled, out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_scaled_positions_have_mean_zero_and_unit_std(spark, tmp_path):
    scaled = scale_command(read_card_txns(spark, data_dir("sf0.01")), str(tmp_path / "s")).scaled
    stats = scaled.select(F.posexplode("features").alias("pos", "x")).groupBy("pos").agg(
        F.avg("x").alias("m"), F.stddev_samp("x").alias("s")
    ).collect()
    assert len(stats) == 29
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert abs(r["s"] - 1.0) < 1e-9


def test_ingesting_again_does_not_duplicate(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.001"), "txn_csv_lines")
    out = str(tmp_path / "ingest")
    first, _ = ingest_lines(lines, out)
    n = first.count()
    again, rejected = ingest_lines(lines, out)
    assert again.count() == n
    assert again.select("file_name", "line_no").distinct().count() == n
    assert store(rejected, str(tmp_path / "q")).count() == rejected.count()
