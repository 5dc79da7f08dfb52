"""A linear fraud model, whose cost per scored row does not depend on the training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardknn.sources.storage import store

#: Weight of the sum of squared feature weights beside the mean log loss.
PENALTY = 0.005


def linear_scores(train: DataFrame, test: DataFrame, names: Sequence[str], out_dir: str) -> DataFrame:
    """Probability of label 1 for every test row: ``txn_id``, ``label``, ``fraud_probability``.

    Both sides have ``txn_id``, ``label`` (0 or 1) and ``features``. The
    logistic model is fitted on all training rows to its minimum and stored as
    ``<out_dir>/weights``: ``pos`` (0 for the intercept), ``feature``, ``weight``.
    Without both labels in ``train`` there is no model, and no row is returned.
    """
    as_vector = lambda rows: rows.select("txn_id", F.col("label").cast("double").alias("actual"), "label", array_to_vector("features").alias("x"))
    columns = ["txn_id", "label", "fraud_probability"]
    if train.select("label").distinct().count() < 2:
        return test.withColumn("fraud_probability", F.lit(None).cast("double")).select(*columns).limit(0)
    # Spark halves its penalty.
    fit = LogisticRegression(
        featuresCol="x", labelCol="actual", family="binomial", regParam=2 * PENALTY, standardization=False, tol=1e-10, maxIter=1000
    )
    model = fit.fit(as_vector(train))
    weights = [model.intercept, *map(float, model.coefficients)]
    rows = [(pos, name, weight) for pos, (name, weight) in enumerate(zip(["intercept", *names], weights))]
    store(train.sparkSession.createDataFrame(rows, "pos int, feature string, weight double"), f"{out_dir}/weights")
    scored = model.transform(as_vector(test))
    return scored.withColumn("fraud_probability", vector_to_array("probability")[1]).select(*columns)
