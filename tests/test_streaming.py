"""Streaming jobs: a replayed micro-batch replaces its output, restarts resume."""

from __future__ import annotations
from cardknn.plans.ingest import ingest_csv_transactions, ingest_lines
from cardknn.plans.splitting import stratify_split
from cardknn.sources.csv_lines import classify_lines
from cardknn.sources.tables import read_table
from cardknn.streaming.ingest import ingest_batch, ingest_landed, ingested, quarantined
from tests.conftest import data_dir


def test_replayed_batch_replaces_its_rows(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.001"), "txn_csv_lines")
    out = str(tmp_path / "out")
    ingest_batch(lines, 0, out)
    first = sorted(map(tuple, ingested(spark, out).collect()))
    ingest_batch(lines, 0, out)  # the same batch again, as after a failure
    again = sorted(map(tuple, ingested(spark, out).collect()))
    assert again == first
    assert len(first) == ingest_csv_transactions(spark, data_dir("sf0.001")).count()
    rejected = quarantined(spark, out)
    assert rejected.count() == rejected.select("file_name", "line_no").distinct().count()


def test_restart_processes_only_new_files(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.01"), "txn_csv_lines")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first_half = lines.where("line_no % 2 = 0")
    second_half = lines.where("line_no % 2 = 1")
    first_half.write.parquet(landing + "/part-a")
    ingest_landed(spark, landing + "/part-a", out, ckpt)
    n1 = ingested(spark, out).count()
    ingest_landed(spark, landing + "/part-a", out, ckpt)  # restart, nothing new
    assert ingested(spark, out).count() == n1
    second_half.write.mode("append").parquet(landing + "/part-a")
    ingest_landed(spark, landing + "/part-a", out, ckpt)  # restart, new files
    keys = ingested(spark, out).select("file_name", "line_no")
    assert keys.count() == keys.distinct().count()
    assert keys.count() == ingest_csv_transactions(spark, data_dir("sf0.01")).count()


def test_batch_ingest_of_different_inputs_does_not_mix(spark):
    small = ingest_csv_transactions(spark, data_dir("sf0.001")).count()
    ingest_csv_transactions(spark, data_dir("sf0.1")).count()  # more landed files
    assert ingest_csv_transactions(spark, data_dir("sf0.001")).count() == small


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_a_file_delivered_again_leaves_no_old_rows(spark, tmp_path):
    good, bad = ",".join(["1.5"] * 30 + ["0"]), "no transaction"
    out = str(tmp_path / "out")
    accepted, rejected = ingest_lines(_lines(spark, [(1, "20240101", 1, good)]), out)
    assert [r.file_name for r in accepted.collect()] == ["20240101"] and rejected.count() == 0
    accepted, rejected = ingest_lines(_lines(spark, [(1, "20240101", 1, bad)]), out)
    assert accepted.count() == 0 and rejected.count() == 1


def test_one_carriage_return_is_dropped_and_no_more(spark):
    fields = ["1.5"] * 30 + ["0"]
    lines = [",".join(fields) + "\r", ",".join(fields) + "\r\r", ",".join(["1.5\r", *fields[1:]])]
    rows = classify_lines(_lines(spark, [(i, "f", i, line) for i, line in enumerate(lines)])).orderBy("line_no")
    assert [r.status for r in rows.collect()] == ["ok", "bad_label", "bad_number"]


def test_results_of_two_calls_can_be_read_in_any_order(spark):
    first, second = (stratify_split(spark, data_dir(name)) for name in ("sf0.001", "sf0.01"))
    assert second.count() > first.count() > 0
