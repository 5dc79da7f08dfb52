"""Exact positions in a global order, without sorting a group in one task.

Rows are dealt out by ranges of the order and sorted within each partition.
How many rows of a group lie in the partitions before is a running sum over one
small row per group and partition. So a group that holds most of the table is
spread like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardknn.sources.storage import store


def number_in_order(rows: DataFrame, by: Sequence[str], order: Sequence[str], path: str) -> DataFrame:
    """Add ``position``, the place of each row within its group, from 0 on.

    ``by`` names the columns of a group (NULLs make a group of their own),
    ``order`` those that order it, NULLs first. Rows equal in all of them get
    different positions in any order. The sorted rows are stored at ``path``,
    because the positions must not change when a lost task is run again.
    """
    keys = [*by, *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = store(ordered.withColumn("_row", F.monotonically_increasing_id()), path)
    placed = placed.withColumn("_part", F.shiftright("_row", 33))

    # Within a partition, the rows of a group lie side by side.
    runs = placed.groupBy("_part", *by).agg(F.min("_row").alias("_from"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_from"))
    runs = runs.select(F.col("_part").alias("_p"), *[F.col(c).alias(f"_of_{c}") for c in by], "_before")
    same = F.col("_part") == F.col("_p")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return placed.join(runs, same).select(*rows.columns, (F.col("_row") + F.col("_before")).alias("position"))
