"""Equally large classes for a kNN vote, by rows made up between real ones.

The method is SMOTE (Chawla et al., 2002) with its random choices replaced by
fixed ones: a row's neighbours take turns, and the place between two rows is a
hash of the row's id and the copy's number. So a rerun gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardknn.functions.hashing import split_u
from cardknn.operators.knn import knn_join
from cardknn.operators.ranks import number_in_order
from cardknn.sources.storage import store

#: Copies of one row that are made together; a row with more is spread over tasks.
COPIES_AT_ONCE = 10_000


def balance(train: DataFrame, width: int, out_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """The rows of two classes, and as many made-up ones as the rarer class lacks.

    ``train`` has a unique ``txn_id``, ``label`` (0 or 1) and ``features``, and is
    read several times. The missing rows are shared evenly among the rare rows, the
    lowest ids taking one more where they do not divide. Each lies between its row
    and one of the row's ``k`` nearest other rare rows (ties to the lower id), or
    on the row if it is the only one. Without rows of both labels, or with
    equally many, nothing is added.

    Returns ``txn_id``, ``copy`` (0 for the real row), ``neighbor_id`` (NULL for
    the real row), ``label`` and ``features``. Steps are stored in ``out_dir``.
    The search compares the rare rows with each other only.
    """
    real = train.select("txn_id", F.lit(0).alias("copy"), F.lit(None).cast("long").alias("neighbor_id"), "label", "features")
    zeros, ones = train.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    missing, rows = abs(zeros - ones), min(zeros, ones)
    if not rows or not missing:
        return real

    rare = train.where(F.col("label") == int(ones < zeros)).select("txn_id", "label", "features")
    ranked = number_in_order(rare, ["label"], ["txn_id"], f"{out_dir}/rare")
    found = knn_join(rare, rare, k, width, id_col="txn_id", exclude_col="txn_id").select("txn_id", "rank", "neighbor_id")
    ends = rare.select(F.col("txn_id").alias("neighbor_id"), F.col("features").alias("end"))
    nearest = found.join(ends, "neighbor_id").groupBy("txn_id")
    nearest = nearest.agg(F.array_sort(F.collect_list(F.struct("rank", "neighbor_id", "end"))).alias("nearest"))
    itself = F.array(F.struct(F.lit(1).alias("rank"), F.col("txn_id").alias("neighbor_id"), F.col("features").alias("end")))

    copies = F.lit(missing // rows) + (F.col("position") < missing % rows).cast("long")
    starts = ranked.join(nearest, "txn_id", "left").withColumn("nearest", F.coalesce("nearest", itself))
    starts = starts.withColumn("copies", copies).where("copies > 0")
    starts = starts.withColumn("start", F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(COPIES_AT_ONCE).cast("long"))))
    starts = store(starts.repartition("txn_id", "start"), f"{out_dir}/starts")

    last = F.least("copies", F.col("start") + (COPIES_AT_ONCE - 1))
    made = starts.withColumn("copy", F.explode(F.sequence("start", last)))
    made = made.withColumn("to", F.get("nearest", ((F.col("copy") - 1) % F.size("nearest")).cast("int")))
    made = made.withColumn("u", split_u(seed, F.concat_ws(":", "txn_id", "copy")))
    between = F.zip_with("features", F.col("to.end"), lambda x, y: x + F.col("u") * (y - x))
    return real.unionByName(
        made.select("txn_id", F.col("copy").cast("int").alias("copy"), F.col("to.neighbor_id"), "label", between.alias("features"))
    )
