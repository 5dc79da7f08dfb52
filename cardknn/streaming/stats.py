"""Running scaler statistics over the streaming feed.

A streaming global aggregate keeps, per feature, the count, mean and sample
standard deviation of the valid, de-duplicated rows seen so far; Spark keeps
the aggregation buffers in the checkpointed state store, so a restart
resumes where it stopped. Each trigger publishes the current totals as a
snapshot table (overwritten), which ``current_stats`` reads as one row per
feature, the shape of the batch ``feature_stats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardknn.operators.transactions import valid_features
from cardknn.schemas import FEATURES_29
from cardknn.sources.storage import read_published
from cardknn.streaming.common import distinct_feed, run_until_caught_up


def start_feature_stats(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str):
    """Start the running-statistics stream; returns the query."""
    distinct = distinct_feed(spark, landing_dir)
    valid = distinct.where(F.col("label").isNotNull() & valid_features(FEATURES_29))
    aggs = []
    for i, c in enumerate(FEATURES_29):
        x = F.col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    running = valid.agg(*aggs)

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        snapshot.write.mode("overwrite").parquet(f"{out_dir}/snapshot")

    return (
        running.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest snapshot as ``pos, feature, n, mean, std``."""
    wide = read_published(spark, f"{out_dir}/snapshot")
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("pos"),
                F.lit(c).alias("feature"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
            )
            for i, c in enumerate(FEATURES_29)
        ]
    )
    return wide.select(F.inline(rows))


def run(query) -> None:
    """Wait until a started query has caught up with what has landed."""
    run_until_caught_up(query)
