"""Stored tables: write a DataFrame, replacing earlier output, and read it back.

Writing goes through Spark's file committer: task files are staged and only
moved into the folder when the job commits, which also writes a ``_SUCCESS``
marker. ``mode("overwrite")`` replaces whatever the folder held, including
files a stopped run left behind, so a rerun never appends to partial output.
Readers use ``read_published``, which refuses a folder without the marker,
so an incomplete output is never consumed as if it were whole.

Reading the stored table back also cuts the lineage: later stages start
from the files, not from a recomputation of every earlier step, and a lost
executor only costs the tasks of the current stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
#: Spark deletes the shuffle files of a query when it ends, not when the driver next collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    Shuffle files behind the table are deleted at once, since later steps read the table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP)
    conf.set(_CLEAN_UP, "true")
    try:
        writer.parquet(path)
    finally:
        conf.set(_CLEAN_UP, before)


def is_published(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the output of a committed write.

    Naming the marker file resolves it on the driver (a file listing, no
    job): an absent marker is reported as a missing path.
    """
    try:
        spark.read.text(f"{path.rstrip('/')}/{SUCCESS_MARKER}")
    except AnalysisException:
        return False
    return True


def read_published(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a stored output, refusing one that was never committed."""
    if not is_published(spark, path):
        raise FileNotFoundError(f"{path} holds no committed output")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table."""
    write_table(df, path, partition_by)
    return read_published(df.sparkSession, path)
