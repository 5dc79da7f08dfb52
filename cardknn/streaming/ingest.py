"""Continuous ingest of landed transaction lines, with validation and quarantine.

Files with the line layout (``line_id, file_name, line_no, line``) land in a
folder; each micro-batch classifies its lines with the batch ingest rules,
appends valid lines to ``<out>/transactions`` and rejected ones, with their
reason, to ``<out>/quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardknn.schemas import TXN_CSV_LINES
from cardknn.sources import csv_lines
from cardknn.streaming.common import read_batches, run_until_caught_up, write_batch

ACCEPTED_SCHEMA = "file_name string, line_no int, features array<double>, label int"
REJECTED_SCHEMA = "file_name string, line_no int, line string, reason string"


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Classify one micro-batch of lines and write both of its outputs.

    Running it again for the same batch id (a replay after a failure)
    replaces that batch's rows instead of adding to them.
    """
    classified = csv_lines.classify_lines(batch).persist()
    try:
        write_batch(csv_lines.accepted_from(classified), f"{out_dir}/transactions", batch_id)
        write_batch(csv_lines.rejected_from(classified), f"{out_dir}/quarantine", batch_id)
    finally:
        classified.unpersist()


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream; returns the running ``StreamingQuery``."""
    reader = spark.readStream.schema(TXN_CSV_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, out_dir)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_landed(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Process every file that has landed so far, then stop."""
    run_until_caught_up(start_csv_ingest(spark, landing_dir, out_dir, checkpoint_dir))


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted transactions so far."""
    return read_batches(spark, f"{out_dir}/transactions", ACCEPTED_SCHEMA).select(
        "file_name", "line_no", "features", "label"
    )


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines so far."""
    return read_batches(spark, f"{out_dir}/quarantine", REJECTED_SCHEMA).select(
        "file_name", "line_no", "line", "reason"
    )
