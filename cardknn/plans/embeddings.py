"""Multi-class exact kNN on stored embedding vectors (``vec_id, embedding, label``).

The same scale, split and kNN operators as the fraud job, applied to wider
vectors and ten classes: vote ties go to the lowest label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardknn.functions.numbers import is_finite
from cardknn.operators.knn import knn_join, predict
from cardknn.operators.metrics import per_class_metrics as class_metrics
from cardknn.operators.scaler import fit_scaler, scaler_params, standardize
from cardknn.operators.splits import TEST, TRAIN, random_split
from cardknn.session import job_dir
from cardknn.sources.storage import store
from cardknn.sources.tables import read_table

WIDTH = 64
K = 3


def valid_vectors(vectors: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows with a label and exactly ``width`` non-null finite values.

    Returns ``vec_id, label, features`` with the values as doubles.
    """
    as_double = F.transform("embedding", lambda x: x.cast("double"))
    ok = (
        F.col("label").isNotNull()
        & (F.size("embedding") == width)
        & F.forall(as_double, lambda x: is_finite(x))
    )
    return vectors.where(F.coalesce(ok, F.lit(False))).select("vec_id", "label", as_double.alias("features"))


def vector_split(spark: SparkSession, data_dir: str, job: str, p: float = 0.7, seed: int = 42) -> DataFrame:
    """Valid vectors standardized over all of them, split at p, stored."""
    out = job_dir(spark, job)
    points = store(valid_vectors(read_table(spark, data_dir, "embeddings")), f"{out}/points")
    params = scaler_params(fit_scaler(points, "features", WIDTH))
    scaled = standardize(points, "features", params, keep=["vec_id", "label"])
    split = random_split(scaled, p=p, seed=seed, id_col="vec_id")
    return store(split, f"{out}/split", partition_by=["split"])


def vector_predictions(split: DataFrame) -> DataFrame:
    """3-NN majority label of each test vector."""
    train = split.where(F.col("split") == TRAIN)
    test = split.where(F.col("split") == TEST)
    neighbors = knn_join(test, train, K, WIDTH, id_col="vec_id", carry=["label"])
    return predict(neighbors, ["vec_id", "label"])


def embeddings_knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-class 3-NN prediction of every held-out embedding vector."""
    return vector_predictions(vector_split(spark, data_dir, "embeddings_knn_predictions"))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F-measure of the embedding 3-NN."""
    return class_metrics(vector_predictions(vector_split(spark, data_dir, "per_class_metrics")))
