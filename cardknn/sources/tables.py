"""Reading the input tables with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardknn.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Known tables are read with their declared schema, so a file with a
    drifted layout fails at the scan instead of flowing on with wrong types.
    Filters and projections applied later are pushed into the Parquet scan.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_card_txns(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction feed, as delivered (repeated deliveries included)."""
    return read_table(spark, folder, "card_txns")
