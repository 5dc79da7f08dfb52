"""Jobs over landed comma-separated transaction files (one row per line).

Ingest keeps the accepted and the rejected lines in two stored tables, each
partitioned by landed file. Writing uses dynamic partition overwrite: a file
that is ingested again replaces its own partition and leaves the others
alone, so new files append and re-deliveries never duplicate rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardknn.operators.scaler import fit_scaler, scaler_params, standardize
from cardknn.operators.splits import TEST, TRAIN, stratified_split
from cardknn.plans.pipeline import knn_command, scale_points
from cardknn.schemas import FEATURES_29
from cardknn.session import job_dir
from cardknn.sources import csv_lines
from cardknn.sources.labeled_text import read_label_first, write_label_first
from cardknn.sources.stage_lines import TEST_FOLDER, TRAIN_FOLDER
from cardknn.sources.storage import read_published, store
from cardknn.sources.tables import read_table

WIDTH = len(FEATURES_29)
ACCEPTED_SCHEMA = "file_name string, line_no int, features array<double>, label int"
REJECTED_SCHEMA = "file_name string, line_no int, line string, reason string"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_csv_lines")


def read_by_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by ``append_by_file``, without its marker rows.

    The declared schema keeps file names text, also those that look like
    numbers.
    """
    table = spark.read.schema(schema).parquet(path).where(F.col("line_no").isNotNull())
    return table.select([name.split()[0] for name in schema.split(", ")])


def append_by_file(df: DataFrame, files: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by file_name, replacing the rows of ``files``.

    Each of these files gets a marker row (without a line number), so a file
    that has no row in ``df`` any more still replaces its earlier rows.
    """
    marked = df.unionByName(files.select("file_name"), allowMissingColumns=True)
    (
        marked.repartition("file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(path)
    )


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store accepted rows and rejected lines; return both stored tables.

    The lines are classified once (kept while both are written), then written to
    ``<out_dir>/transactions`` and ``<out_dir>/quarantine``, each
    partitioned by landed file.
    """
    spark = lines.sparkSession
    classified = csv_lines.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files = classified.select("file_name").distinct()
        append_by_file(csv_lines.accepted_from(classified), files, f"{out_dir}/transactions")
        append_by_file(csv_lines.rejected_from(classified), files, f"{out_dir}/quarantine")
    finally:
        classified.unpersist()
    return (
        read_by_file(spark, f"{out_dir}/transactions", ACCEPTED_SCHEMA),
        read_by_file(spark, f"{out_dir}/quarantine", REJECTED_SCHEMA),
    )


def ingest_csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landed lines as typed rows, stored by landed file."""
    out = job_dir(spark, "ingest_csv_transactions")
    accepted, _ = ingest_lines(_lines(spark, data_dir), out)
    return accepted


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed lines with their reason, stored as a quarantine table."""
    out = job_dir(spark, "quarantine_csv_lines")
    _, rejected = ingest_lines(_lines(spark, data_dir), out)
    return rejected


def csv_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, lines by outcome."""
    return csv_lines.ingest_summary(_lines(spark, data_dir))


def label_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines rewritten label first, field text unchanged."""
    return csv_lines.label_first_lines(_lines(spark, data_dir))


def scale_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scale command over landed files: 29 features standardized, stored.

    Like the scale command on the feed, it uses the 29 features elapsed_s
    and v1..v28: the amount (field 30) is dropped, and the 29 features are
    standardized over all valid lines.
    """
    out = job_dir(spark, "scale_csv_files")
    accepted = csv_lines.accepted_lines(_lines(spark, data_dir)).select(
        "file_name", "line_no", "label", F.slice("features", 1, WIDTH).alias("features")
    )
    accepted = store(accepted, f"{out}/accepted")
    params = scaler_params(fit_scaler(accepted, "features", WIDTH, names=FEATURES_29))
    scaled = standardize(accepted, "features", params, keep=["file_name", "line_no", "label"])
    scaled.write.mode("overwrite").parquet(f"{out}/scaled")
    return read_published(spark, f"{out}/scaled")


def csv_fraud_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """scale, sample and knn in one job, from raw lines to the metrics report.

    A line's id stands for the transaction id, so the result does not depend on
    the files in which the lines landed. Train and test rows are handed over as
    label-first text folders, from which the knn command reads them.
    """
    out = job_dir(spark, "csv_fraud_evaluation")
    accepted = csv_lines.accepted_lines(_lines(spark, data_dir).withColumn("line_no", F.col("line_id")))
    points = accepted.select(F.col("line_no").alias("txn_id"), "label", F.slice("features", 1, WIDTH).alias("features"))
    scaled = scale_points(points, out, FEATURES_29, ["txn_id", "label"]).scaled
    split = stratified_split(scaled, p=0.7, seed=42)
    sides = []
    for folder, side in ((TRAIN_FOLDER, TRAIN), (TEST_FOLDER, TEST)):
        write_label_first(split.where(F.col("split") == side), f"{out}/{folder}", WIDTH, id_col="txn_id")
        rows = read_label_first(spark, f"{out}/{folder}", WIDTH, with_id=True).withColumnRenamed("id", "txn_id")
        sides.append(rows.withColumn("split", F.lit(side)))
    return knn_command(sides[0].unionByName(sides[1]), out)
