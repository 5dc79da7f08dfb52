r"""The three commands of the fraud job - scale, sample, knn - as Spark jobs.

::

    feed -> valid, distinct rows -> z-scores -> per-class split -> exact kNN -> metrics
    \---------------- scale ----------------/  \-- sample --/   \------- knn -------/

Each command takes DataFrames and an output folder, stores what it produces
(replacing earlier output) and returns the stored tables, so the next
command starts from files rather than from the whole lineage. Paths are
always arguments; nothing is read from or written to a fixed location.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardknn.operators.knn import knn_join, predict
from cardknn.operators.metrics import evaluate
from cardknn.operators.scaler import fit_scaler, scaler_params, standardize
from cardknn.operators.splits import TEST, TRAIN, stratified_split
from cardknn.operators.transactions import assemble, valid_transactions
from cardknn.schemas import FEATURES_29
from cardknn.sources.csv_files import read_landed_lines
from cardknn.sources.csv_lines import accepted_lines
from cardknn.sources.labeled_text import read_label_first
from cardknn.sources.reports import write_report
from cardknn.sources.stage_lines import TEST_FOLDER, TRAIN_FOLDER
from cardknn.sources.storage import store


@dataclass
class Scaled:
    """Output of the scale command."""

    scaled: DataFrame  # txn_id, label, features (+ extra columns)
    scaler: DataFrame  # pos, feature, n, mean, std


def valid_points(
    feed: DataFrame,
    feature_cols: Sequence[str] = FEATURES_29,
    labels: Sequence[int] | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Valid distinct transactions as ``txn_id, label, features[, extra]``."""
    valid = valid_transactions(feed, list(feature_cols), labels=labels, extra_cols=list(extra))
    return assemble(valid, list(feature_cols), keep=list(extra))


def scale_points(points: DataFrame, out_dir: str, names: Sequence[str], keep: Sequence[str]) -> Scaled:
    """Fit the scaler on ``points``, store it, apply it and store the result.

    The valid points are stored first (``<out_dir>/points``): fitting and
    applying then both read that table instead of repeating the read and the
    de-duplication of the feed.
    """
    points = store(points, f"{out_dir}/points")
    scaler = store(fit_scaler(points, "features", len(names), names=list(names)), f"{out_dir}/scaler")
    params = scaler_params(scaler)
    scaled = store(standardize(points, "features", params, keep=list(keep)), f"{out_dir}/scaled")
    return Scaled(scaled=scaled, scaler=scaler)


def scale_command(
    feed: DataFrame,
    out_dir: str,
    feature_cols: Sequence[str] = FEATURES_29,
    extra: Sequence[str] = (),
) -> Scaled:
    """Validate, de-duplicate, standardize over all valid rows, and store.

    Stores ``<out_dir>/scaler`` (one row per feature) and
    ``<out_dir>/scaled`` (``txn_id, label, features``, label first).
    """
    points = valid_points(feed, feature_cols, extra=extra)
    return scale_points(points, out_dir, list(feature_cols), ["txn_id", "label", *extra])


def scale_text_command(spark: SparkSession, csv_dir: str, out_dir: str) -> Scaled:
    """The scale command over a folder of comma-separated transaction files.

    Lines that are no valid transaction are left out; a line's id stands for
    the transaction id.
    """
    lines = read_landed_lines(spark, csv_dir).withColumn("line_no", F.col("line_id"))
    points = accepted_lines(lines).select(
        F.col("line_no").alias("txn_id"), "label", F.slice("features", 1, len(FEATURES_29)).alias("features")
    )
    return scale_points(points, out_dir, FEATURES_29, ["txn_id", "label"])


def split_from_text(spark: SparkSession, text_dir: str, out_dir: str, width: int = len(FEATURES_29)) -> DataFrame:
    """Store a split that lies in label-first text folders, with a new id per row."""
    sides = [
        read_label_first(spark, f"{text_dir}/{folder}", width).withColumn("split", F.lit(side))
        for folder, side in ((TRAIN_FOLDER, TRAIN), (TEST_FOLDER, TEST))
    ]
    rows = sides[0].unionByName(sides[1]).withColumn("txn_id", F.monotonically_increasing_id())
    return store(rows, f"{out_dir}/split", partition_by=["split"])


def sample_command(
    scaled: DataFrame,
    out_dir: str,
    p: float = 0.7,
    seed: int = 42,
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Split each kept class at p and store train and test side by side.

    The result is stored partitioned by ``split``, so the train and test
    sets are separate folders that a reader prunes to.
    """
    split = stratified_split(scaled, p=p, seed=seed, classes=classes)
    return store(split, f"{out_dir}/split", partition_by=["split"])


def train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training and test rows of a stored split."""
    return split.where(F.col("split") == TRAIN), split.where(F.col("split") == TEST)


def knn_predictions(
    train: DataFrame,
    test: DataFrame,
    k: int = 3,
    width: int = 29,
    id_col: str = "txn_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Majority-vote prediction of every test row: ``id, label, carry, prediction``."""
    keep = ["label", *carry]
    neighbors = knn_join(test, train, k, width, id_col=id_col, carry=keep, require_base=True)
    return predict(neighbors, [id_col, *keep])


def knn_command(
    split: DataFrame,
    out_dir: str,
    k: int = 3,
    positive: int = 1,
    width: int = 29,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Classify the test rows by kNN over the training rows and score them.

    Stores ``<out_dir>/predictions``, ``<out_dir>/metrics`` and the report
    ``<out_dir>/report``; returns the one-row metrics table.
    """
    train, test = train_test(split)
    predictions = store(knn_predictions(train, test, k, width, carry=carry), f"{out_dir}/predictions")
    metrics = store(evaluate(predictions, positive), f"{out_dir}/metrics")
    write_report(metrics, f"{out_dir}/report")
    return metrics


def evaluate_points(
    points: DataFrame,
    out_dir: str,
    width: int,
    k: int = 3,
    p: float = 0.7,
    seed: int = 42,
    positive: int = 1,
    id_col: str = "id",
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """scale, sample and knn over any labelled points (``id, label, features``).

    Standardizes over all points, splits each class at p by ``u(seed, id)``,
    classifies the test points by kNN and returns the one-row metrics. The
    scaled points, the split and the metrics are stored under ``out_dir``.
    """
    points = points.select(F.col(id_col).alias("txn_id"), "label", "features")
    scaled = scale_points(points, out_dir, [f"f{i + 1}" for i in range(width)], ["txn_id", "label"]).scaled
    split = sample_command(scaled, out_dir, p=p, seed=seed, classes=classes)
    return knn_command(split, out_dir, k=k, positive=positive, width=width)
