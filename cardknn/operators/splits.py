"""Repeatable train/test splits and cross-validation folds.

Every split is decided per row from ``u(seed, id)`` (see
``cardknn.functions.hashing``): a narrow projection with no shuffle, stable
under any partitioning and any other rows. Only the exact-quota split needs
ranks within a class, and it gets them without funnelling a class into one
task (see ``exact_quota_split``).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardknn.functions.hashing import split_u

TRAIN = "train"
TEST = "test"


def _check_fraction(p: float) -> None:
    if p is None or not (0.0 <= float(p) <= 1.0):
        raise ValueError(f"train fraction must lie in [0, 1], got {p}")


def random_split(
    df: DataFrame, p: float = 0.7, seed: int = 42, id_col: str = "txn_id"
) -> DataFrame:
    """Add ``split``: 'train' when ``u(seed, id) < p``, else 'test'."""
    _check_fraction(p)
    side = F.when(split_u(seed, id_col) < F.lit(float(p)), F.lit(TRAIN)).otherwise(F.lit(TEST))
    return df.withColumn("split", side)


def stratified_split(
    df: DataFrame,
    p: float = 0.7,
    seed: int = 42,
    id_col: str = "txn_id",
    label_col: str = "label",
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """The ``sample`` command: keep ``classes`` and split each at the same p.

    Each class is split independently at the same p, so class shares hold on
    average; rows of other classes go to neither side.
    """
    kept = class_filter(df, classes, label_col)
    return random_split(kept, p=p, seed=seed, id_col=id_col)


def folds(
    df: DataFrame, n_folds: int = 5, seed: int = 42, id_col: str = "txn_id", scale: float = 1.0
) -> DataFrame:
    """Add ``fold = floor(n_folds * u / scale)``.

    With ``scale`` = 1 the folds cover all rows; with ``scale`` = p they cover
    the training rows of a split at p (whose u lies below p).
    """
    u = split_u(seed, id_col)
    return df.withColumn("fold", F.floor(F.lit(float(n_folds)) * u / F.lit(float(scale))).cast("int"))


def exact_quota_split(
    df: DataFrame,
    p: float = 0.7,
    seed: int = 42,
    id_col: str = "txn_id",
    label_col: str = "label",
    classes: Sequence[int] = (0, 1),
    bucket_bits: int = 16,
) -> DataFrame:
    """Per class, exactly ``floor(p * n)`` rows to train, the first by (u, id).

    A single window over a class would put the whole majority class into
    one task. Instead u is cut into 2^bucket_bits buckets by its leading
    bits; a small aggregate counts rows per (class, bucket), a running sum
    over those counts gives each bucket's starting rank, and a window ranks
    rows only within their (class, bucket). Buckets are filled by a hash, so
    they stay even whatever the data, and the count table is bounded by
    classes x 2^bucket_bits rows, so it is broadcast. The quota is a decimal
    product: in doubles 0.7 * 90 is just below 63.
    """
    _check_fraction(p)
    u = split_u(seed, id_col)
    buckets = 1 << bucket_bits
    kept = (
        df.where(F.col(label_col).isin(list(classes)))
        .withColumn("_u", u)
        .withColumn("_bucket", F.floor(F.col("_u") * F.lit(float(buckets))).cast("int"))
    )
    counts = kept.groupBy(label_col, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    class_w = Window.partitionBy(label_col).orderBy("_bucket")
    offsets = counts.select(
        label_col,
        "_bucket",
        (F.sum("_c").over(class_w.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.floor(F.sum("_c").over(Window.partitionBy(label_col)) * F.lit(Decimal(str(p))))
        .cast("bigint")
        .alias("_quota"),
    ).fillna(0, subset=["_before"])
    in_bucket = Window.partitionBy(label_col, "_bucket").orderBy("_u", id_col)
    ranked = kept.join(F.broadcast(offsets), [label_col, "_bucket"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(in_bucket)
    )
    side = F.when(F.col("_rank") <= F.col("_quota"), F.lit(TRAIN)).otherwise(F.lit(TEST))
    return ranked.withColumn("split", side).drop("_u", "_bucket", "_before", "_quota", "_rank")


def split_class_counts(split: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per (split, label) and each side's share of its class."""
    counts = split.groupBy("split", label_col).agg(F.count(F.lit(1)).alias("rows"))
    class_total = F.sum("rows").over(Window.partitionBy(label_col))
    return counts.select(
        "split", label_col, "rows", (F.col("rows") / class_total).alias("class_share")
    )


def split_counts(split: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per (split, label)."""
    return split.groupBy("split", label_col).agg(F.count(F.lit(1)).alias("rows"))


def class_filter(df: DataFrame, classes: Sequence[int], label_col: str = "label") -> DataFrame:
    """Keep the rows of the given classes (a filter pushed to the scan)."""
    return df.where(F.col(label_col).isin(list(classes)))


def union_all(*parts: DataFrame) -> DataFrame:
    """Concatenate parts by column name, keeping duplicates."""
    if not parts:
        raise ValueError("union_all needs at least one part")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
