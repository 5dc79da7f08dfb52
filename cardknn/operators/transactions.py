"""Cleaning the transaction feed: repeated deliveries, validity, quarantine.

A transaction may be delivered more than once, always as an exact copy, so
one row per ``txn_id`` is the transaction. Validity is a property of the row,
hence equal for all copies; filters run before the de-duplication so that the
shuffle only carries rows and columns that are kept. The de-duplication is a
hash aggregate with a map-side partial step, so even a transaction delivered
millions of times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardknn.functions.numbers import all_finite, any_null
from cardknn.schemas import FEATURES_29

QUARANTINE_REASONS = ("missing_feature", "non_finite_feature", "no_label")


def distinct_transactions(feed: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per transaction: repeated deliveries removed, values unchanged."""
    return feed.dropDuplicates([key])


def valid_features(feature_cols: list[str] = FEATURES_29) -> Column:
    """True when every feature column is non-null and finite."""
    return all_finite(feature_cols)


def valid_transactions(
    feed: DataFrame,
    feature_cols: list[str] = FEATURES_29,
    labels: list[int] | None = None,
    extra_cols: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Distinct transactions that a scale job can use.

    A row is valid when its label is not NULL and every feature is non-null
    and finite. ``labels`` keeps only those classes. Returns ``txn_id``,
    ``label``, the feature columns and ``extra_cols`` (such as merchant_id).
    """
    cond = F.col("label").isNotNull() & valid_features(feature_cols)
    if labels is not None:
        cond = cond & F.col("label").isin(list(labels))
    cols = ["txn_id", "label", *feature_cols, *extra_cols]
    return distinct_transactions(feed.select(*cols).where(cond))


def scorable_transactions(
    feed: DataFrame,
    feature_cols: list[str] = FEATURES_29,
    extra_cols: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Distinct transactions with usable features, whatever their label."""
    cols = ["txn_id", "label", *feature_cols, *extra_cols]
    return distinct_transactions(feed.select(*cols).where(valid_features(feature_cols)))


def quarantine_reason(feature_cols: list[str] = FEATURES_29) -> Column:
    """The first reason a row is unusable, or NULL for a usable row.

    In order: a missing feature, a NaN or infinite feature, a missing label.
    """
    return (
        F.when(any_null(feature_cols), F.lit("missing_feature"))
        .when(~all_finite(feature_cols), F.lit("non_finite_feature"))
        .when(F.col("label").isNull(), F.lit("no_label"))
    )


def invalid_transactions(
    feed: DataFrame, feature_cols: list[str] = FEATURES_29
) -> DataFrame:
    """Distinct transactions the scale job rejects: ``txn_id, reason``."""
    tagged = feed.select("txn_id", quarantine_reason(feature_cols).alias("reason"))
    return distinct_transactions(tagged.where(F.col("reason").isNotNull()))


def assemble(
    df: DataFrame,
    feature_cols: list[str],
    id_col: str = "txn_id",
    label_col: str = "label",
    out_col: str = "features",
    keep: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Pack the feature columns, in order, into one ``ARRAY<DOUBLE>`` column."""
    arr = F.array(*[F.col(c).cast("double") for c in feature_cols])
    return df.select(
        F.col(id_col),
        F.col(label_col).cast("int").alias(label_col),
        arr.alias(out_col),
        *[F.col(c) for c in keep],
    )


def label_distribution(feed: DataFrame) -> DataFrame:
    """Distinct transactions per label (NULL included) and their share.

    Per-label counts after de-duplication (the de-duplication and the count
    both aggregate map-side first), and the total as a window over the
    handful of label rows.
    """
    per_label = (
        feed.select("txn_id", "label")
        .dropDuplicates(["txn_id"])
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    # A window over all rows is fine here: there is one row per label.
    total = F.sum("transactions").over(Window.partitionBy())
    return per_label.select(
        "label",
        "transactions",
        (F.col("transactions") / total).alias("share"),
    )
