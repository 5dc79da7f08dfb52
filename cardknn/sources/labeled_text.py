"""Label-first text folders: the hand-off format between the commands.

Each line is ``label,f1,...,fd`` and optionally a trailing id. Doubles are
written by Spark's CSV writer as the JVM prints them, which reads back to
the identical value, so a round trip is lossless. Reading uses an explicit
schema and FAILFAST: a short, long or non-numeric line is an error, not a
silently shifted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardknn.functions.numbers import all_finite, is_whole


def _flat(df: DataFrame, width: int, label_col: str, features_col: str, id_col: str | None, label_as: str):
    label = F.col(label_col).cast(label_as).alias("label")
    cols = [label, *[F.col(features_col).getItem(i).alias(f"f{i + 1}") for i in range(width)]]
    if id_col:
        cols.append(F.col(id_col).cast("long").alias("id"))
    return df.select(*cols)


def write_label_first(
    df: DataFrame,
    folder: str,
    width: int,
    label_col: str = "label",
    features_col: str = "features",
    id_col: str | None = None,
    label_as: str = "double",
) -> None:
    """Write headerless label-first lines to ``folder``, replacing its content.

    ``label_as`` is ``double`` (``1.0``, as the split stage prints labels) or
    ``int``. With ``id_col`` the id is the last field of each line.
    """
    flat = _flat(df, width, label_col, features_col, id_col, label_as)
    flat.write.mode("overwrite").option("header", False).csv(folder)


def label_first_schema(width: int, with_id: bool) -> T.StructType:
    fields = [T.StructField("label", T.DoubleType())]
    fields += [T.StructField(f"f{i + 1}", T.DoubleType()) for i in range(width)]
    if with_id:
        fields.append(T.StructField("id", T.LongType()))
    return T.StructType(fields)


def read_label_first(
    spark: SparkSession, folder: str, width: int, with_id: bool = False
) -> DataFrame:
    """Read a label-first folder into ``[id,] label, features``.

    Rows whose label is not whole or whose values are missing or not finite
    raise an error when the data is read.
    """
    schema = label_first_schema(width, with_id)
    raw = spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").csv(folder)
    values = ["label", *[f"f{i + 1}" for i in range(width)]]
    checked = raw.withColumn(
        "_ok", all_finite(values) & is_whole("label") & (F.col("id").isNotNull() if with_id else F.lit(True))
    ).withColumn(
        "_ok", F.when(F.col("_ok"), F.lit(True)).otherwise(F.raise_error(F.lit(f"malformed label-first line in {folder}")))
    )
    out = [F.col("label").cast("int").alias("label"), F.array(*[F.col(f"f{i + 1}") for i in range(width)]).alias("features")]
    if with_id:
        out.insert(0, F.col("id"))
    return checked.where(F.col("_ok")).select(*out)
