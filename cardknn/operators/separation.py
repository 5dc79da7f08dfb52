"""How well single features tell two classes apart.

The measure is the area under the ROC curve: over all pairs of a positive and a
negative row, the share in which the positive one has the higher value. Pairs
are never formed. The area follows from the sum of the positive rows' ranks
(Mann and Whitney, 1947), and the ranks are positions in a global order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardknn.operators.ranks import number_in_order


def class_separation(points: DataFrame, names: Sequence[str], out_dir: str, positive: int = 1) -> DataFrame:
    """Area under the ROC curve of each feature: ``pos``, ``feature``, ``auc``.

    ``points`` has ``label`` and ``features``, finite values in the order of
    ``names``; rows with another label than ``positive`` are the negatives.
    Equal values count half. Every feature has a row; ``auc`` is NULL when
    either class has none. The ordered values are stored in ``out_dir``.
    """
    is_positive = (F.col("label") == positive).cast("long").alias("hit")
    values = points.select(is_positive, F.posexplode("features").alias("at", "value"))
    # Adding zero turns -0.0 into 0.0.
    values = values.select("at", (F.col("value") + F.lit(0.0)).alias("value"), "hit")
    ranked = number_in_order(values, ["at"], ["value"], f"{out_dir}/ordered_values")

    # Equal values share the mean of their ranks; doubled, it is a whole number.
    rank = F.min("position") + F.max("position") + 2
    ties = ranked.groupBy("at", "value").agg(rank.cast("decimal(38,0)").alias("twice"), F.sum("hit").alias("hits"), F.count("*").alias("n"))
    sums = ties.groupBy("at").agg(F.sum(F.col("twice") * F.col("hits")).alias("twice"), F.sum("hits").alias("p"), F.sum("n").alias("n"))
    p, n = F.col("p").cast("double"), (F.col("n") - F.col("p")).cast("double")
    above = (F.col("twice") - F.col("p").cast("decimal(38,0)") * (F.col("p") + 1)) / 2
    areas = sums.select("at", F.when((p > 0) & (n > 0), above.cast("double") / p / n).alias("auc"))

    features = points.sparkSession.createDataFrame(list(enumerate(names)), "at int, feature string")
    return features.join(areas, "at", "left").select((F.col("at") + 1).alias("pos"), "feature", "auc")
