"""Shared pieces of the streaming jobs.

Every job reads landed files with a declared schema, processes each
micro-batch in ``foreachBatch`` and writes that batch's output into its own
``batch_id=<n>`` partition with dynamic partition overwrite. Spark replays
a failed batch with the same id and the same input, so a replay replaces
its own partition instead of adding rows: together with the source offsets
kept in the checkpoint, output is exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardknn.schemas import CARD_TXNS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def distinct_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed transactions, each once, however late a file lands.

    The stream remembers every transaction id it has seen, so its state
    grows by one key per transaction. RocksDB keeps it on disk.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)
    return spark.readStream.schema(CARD_TXNS).parquet(landing_dir).dropDuplicates(["txn_id"])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch outputs written to ``path`` (without ``batch_id``).

    A folder that no batch has written yet reads as empty; any other error
    is raised.
    """
    try:
        return spark.read.schema(f"{schema}, batch_id int").parquet(path).drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has landed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
