"""Missing feature values, filled from the most similar complete rows.

Similarity is the Euclidean distance over the features that a row has, each
divided by its standard deviation. The kNN join leaves missing positions out,
so rows with different gaps are searched together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardknn.functions.numbers import is_finite
from cardknn.operators.knn import knn_join
from cardknn.operators.scaler import fit_scaler, scaler_params
from cardknn.sources.storage import store


def _divided(deviations: Sequence[float | None]) -> Column:
    """Features over their deviations; without one, a feature tells nothing and is 0."""
    return F.array(*[F.col("features")[i] / F.lit(s) if s else F.lit(0.0) for i, s in enumerate(deviations)])


def fill_missing(rows: DataFrame, names: Sequence[str], out_dir: str, k: int = 3) -> DataFrame:
    """Complete the features of every row: ``txn_id``, ``features``, ``filled``.

    ``rows`` has a unique ``txn_id`` and the columns ``names``; NULL, NaN and
    infinite values are missing. Each becomes the mean over the ``k`` nearest
    complete rows (all, if there are fewer; ties to the lower id), and
    ``filled`` counts them. Rows without any value are left out, and so are
    incomplete ones when no row is complete. Works in ``out_dir``.
    """
    values = [F.when(is_finite(c), F.col(c).cast("double")).otherwise(F.lit(float("nan"))) for c in names]
    packed = rows.select("txn_id", F.array(*values).alias("features"))
    gaps = F.size(F.filter("features", F.isnan))
    packed = store(packed.withColumn("filled", gaps).where(F.col("filled") < len(names)), f"{out_dir}/packed")
    complete, partial = packed.where("filled = 0"), packed.where("filled > 0")

    deviations = [std for _, std in scaler_params(fit_scaler(complete, "features", len(names)))]
    base = complete.select("txn_id", F.lit(0).alias("label"), _divided(deviations).alias("features"))
    near = knn_join(partial.select("txn_id", _divided(deviations).alias("features")), base, k, len(names), id_col="txn_id")

    donors = near.select("txn_id", "neighbor_id").join(complete.select(F.col("txn_id").alias("neighbor_id"), "features"), "neighbor_id")
    means = donors.groupBy("txn_id").agg(F.array(*[F.avg(F.col("features")[i]) for i in range(len(names))]).alias("means"))
    either = F.transform(F.arrays_zip("features", "means"), lambda x: F.when(F.isnan(x["features"]), x["means"]).otherwise(x["features"]))
    completed = partial.join(means, "txn_id").select("txn_id", either.alias("features"), "filled")
    return complete.select("txn_id", "features", "filled").unionByName(completed)
