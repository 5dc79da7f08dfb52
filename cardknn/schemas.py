"""Declared schemas of the inputs and the names of the model features."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 anonymised components of a transaction, in feed order.
COMPONENTS = [f"v{i}" for i in range(1, 29)]

# The 29 model features, in order: seconds into the window, then v1..v28.
# The amount is not a feature by default; the 30-feature variant adds it.
FEATURES_29 = ["elapsed_s", *COMPONENTS]

# The 30-feature variant adds the amount at the end.
FEATURES_30 = [*FEATURES_29, "amount"]

# Field names of a raw comma-separated transaction line, in order.
CSV_FIELDS = [*FEATURES_30, "label"]


def features_for(count: int) -> list[str]:
    """Feature columns for a feature count of 29 or 30."""
    if count == 29:
        return list(FEATURES_29)
    if count == 30:
        return list(FEATURES_30)
    raise ValueError(f"feature count must be 29 or 30, got {count}")


CARD_TXNS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("elapsed_s", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in COMPONENTS],
        T.StructField("amount", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)

TXN_CSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

STAGE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

KNN_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("command", T.StringType()),
        T.StructField("train_fraction", T.DoubleType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("positive_label", T.IntegerType()),
        T.StructField("feature_count", T.IntegerType()),
        T.StructField("requested_ts", T.TimestampType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# The labelled-point form every kNN step works on.
LABELED_POINTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

TABLE_SCHEMAS = {
    "card_txns": CARD_TXNS,
    "txn_csv_lines": TXN_CSV_LINES,
    "stage_lines": STAGE_LINES,
    "knn_runs": KNN_RUNS,
    "embeddings": EMBEDDINGS,
    "events": EVENTS,
}
