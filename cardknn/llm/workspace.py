"""Intermediate tables of one run, in the session's shared output folder.

Every run gets a folder of its own, so runs never disturb each other. A
stored table cuts the lineage: later steps read its files again when an
executor is lost, instead of repeating what came before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardknn.session import output_root

#: Spark deletes the shuffle files of a query when it ends, not when the driver next collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new shared folder for the tables that one run of ``job`` writes."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{output_root(spark)}/{job}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the stored table.

        Shuffle files behind the table are deleted at once, since later steps read the table.
        """
        path, before = f"{self.root}/{name}", self.spark.conf.get(_CLEAN_UP)
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run stored and no longer reads."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(conf).delete(path, True)
