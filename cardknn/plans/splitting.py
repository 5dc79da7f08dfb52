"""Jobs around the sample command: splits, their checks and hand-off files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardknn.operators import splits as sp
from cardknn.operators.scaler import fit_scaler, scaler_params, standardize
from cardknn.plans.pipeline import sample_command, scale_command, train_test, valid_points
from cardknn.schemas import FEATURES_29
from cardknn.session import job_dir
from cardknn.sources.labeled_text import read_label_first, write_label_first
from cardknn.sources.stage_lines import TEST_FOLDER, TRAIN_FOLDER
from cardknn.sources.storage import store
from cardknn.sources.tables import read_card_txns

WIDTH = len(FEATURES_29)


def scale_and_sample(spark: SparkSession, data_dir: str, out_dir: str, p: float = 0.7, seed: int = 42) -> DataFrame:
    """Run scale then sample into ``out_dir``; return the stored split."""
    scaled = scale_command(read_card_txns(spark, data_dir), out_dir).scaled
    return sample_command(scaled, out_dir, p=p, seed=seed)


def stratify_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample command: labels 0 and 1 split at p = 0.7, stored."""
    split = scale_and_sample(spark, data_dir, job_dir(spark, "stratify_split"))
    return split.select("txn_id", "label", "split", "features")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid transactions split at p = 0.7 regardless of class."""
    points = valid_points(read_card_txns(spark, data_dir))
    return sp.random_split(points).select("txn_id", "split")


def exact_quota_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels 0 and 1 split with exactly floor(0.7 n) training rows each.

    The valid rows are stored first: the quota split reads them twice (to
    count per bucket, then to rank), and should not de-duplicate the feed
    twice.
    """
    out = job_dir(spark, "exact_quota_split")
    points = store(valid_points(read_card_txns(spark, data_dir), labels=[0, 1]), f"{out}/points")
    return sp.exact_quota_split(points.select("txn_id", "label")).select("txn_id", "label", "split")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per side and class of the stored stratified split."""
    split = scale_and_sample(spark, data_dir, job_dir(spark, "split_class_counts"))
    return sp.split_class_counts(split)


def train_fitted_split(spark: SparkSession, data_dir: str, out_dir: str, p: float = 0.7, seed: int = 42) -> DataFrame:
    """Labels 0 and 1 split at p, scaled with training-row statistics only."""
    points = valid_points(read_card_txns(spark, data_dir), labels=[0, 1])
    sided = store(sp.random_split(points, p=p, seed=seed), f"{out_dir}/sided")
    train = sided.where(F.col("split") == sp.TRAIN)
    params = scaler_params(fit_scaler(train, "features", WIDTH, names=FEATURES_29))
    return standardize(sided, "features", params, keep=["txn_id", "label", "split"])


def standardize_with_train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept row scaled by statistics of the training rows only."""
    out = job_dir(spark, "standardize_with_train_stats")
    return train_fitted_split(spark, data_dir, out).select("txn_id", "label", "split", "features")


def export_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the split as label-first train and test folders and read them back."""
    out = job_dir(spark, "export_stage_files")
    split = scale_and_sample(spark, data_dir, out)
    train, test = train_test(split)
    write_label_first(train, f"{out}/{TRAIN_FOLDER}", WIDTH)
    write_label_first(test, f"{out}/{TEST_FOLDER}", WIDTH)
    back_train = read_label_first(spark, f"{out}/{TRAIN_FOLDER}", WIDTH)
    back_test = read_label_first(spark, f"{out}/{TEST_FOLDER}", WIDTH)
    return back_train.select(F.lit(TRAIN_FOLDER).alias("folder"), "label", "features").unionByName(
        back_test.select(F.lit(TEST_FOLDER).alias("folder"), "label", "features")
    )


def write_label_first_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scaled rows as label-first text with a trailing id; read back."""
    out = job_dir(spark, "write_label_first_csv")
    scaled = scale_command(read_card_txns(spark, data_dir), out).scaled
    folder = f"{out}/label_first"
    write_label_first(scaled, folder, WIDTH, id_col="txn_id", label_as="int")
    back = read_label_first(spark, folder, WIDTH, with_id=True)
    return back.select(F.col("id").alias("txn_id"), "label", "features")


def store_split(split: DataFrame, out_dir: str) -> DataFrame:
    """Store a split partitioned by side; returns the stored table."""
    return store(split, f"{out_dir}/split", partition_by=["split"])
