"""Jobs over hand-off files written by a split stage (one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardknn.operators.knn import knn_join, predict
from cardknn.operators.metrics import evaluate
from cardknn.session import job_dir
from cardknn.sources import stage_lines as sl
from cardknn.sources.reports import write_report
from cardknn.sources.storage import store
from cardknn.sources.tables import read_table

K = 3


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_lines")


def parse_stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable hand-off lines as typed labelled points."""
    return sl.parse_stage_lines(_lines(spark, data_dir))


def incomplete_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-off files a stopped run left with broken lines."""
    return sl.incomplete_files(_lines(spark, data_dir))


def knn_evaluate_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The knn command over hand-off files: 3-NN of test lines over train lines.

    Unusable lines are skipped; identical lines stay separate rows, told
    apart by their line id, which also breaks distance ties.
    """
    out = job_dir(spark, "knn_evaluate_stage_files")
    points = store(sl.parse_stage_lines(_lines(spark, data_dir)), f"{out}/points")
    train = points.where(F.col("folder") == sl.TRAIN_FOLDER)
    test = points.where(F.col("folder") == sl.TEST_FOLDER)
    neighbors = knn_join(test, train, K, sl.WIDTH, id_col="line_id", carry=["label"], require_base=True)
    metrics = store(evaluate(predict(neighbors, ["line_id", "label"])), f"{out}/metrics")
    write_report(metrics, f"{out}/report")
    return metrics
