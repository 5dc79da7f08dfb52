"""Label-first hand-off lines written by a split stage.

A line is ``label,f1,...,f29``: the label printed as a double (``1.0``) and
the features as the JVM prints doubles (``-0.123``, ``1.0E-4``). The folder
(the file name up to its first ``/``) says whether a line is training or
test data. A line is usable when it has exactly 30 comma-separated fields,
all finite numbers, the first one whole and within INT. A stopped writer can leave its last
line cut off; such lines fail the check and are reported per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardknn.functions.numbers import is_decimal_number, is_whole

N_FIELDS = 30
WIDTH = 29
TRAIN_FOLDER = "stratified_train"
TEST_FOLDER = "stratified_test"


def with_usable(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_fields`` (the split line) and ``usable``."""
    split = lines.withColumn("_fields", F.split(F.col(line), ",", -1))
    fields = F.col("_fields")
    ok = (
        (F.size(fields) == F.lit(N_FIELDS))
        & F.forall(fields, is_decimal_number)
        & is_whole(F.try_element_at(fields, F.lit(1)).try_cast("double"))
        & F.try_element_at(fields, F.lit(1)).try_cast("double").try_cast("int").isNotNull()
    )
    return split.withColumn("usable", F.coalesce(ok, F.lit(False)))


def folder(file_name: str = "file_name") -> Column:
    """The folder part of a file name: the text before the first '/'."""
    return F.substring_index(F.col(file_name), "/", 1)


def parse_stage_lines(lines: DataFrame) -> DataFrame:
    """Usable lines as ``line_id, folder, label, features``."""
    fields = F.col("_fields")
    return with_usable(lines).where(F.col("usable")).select(
        "line_id",
        folder().alias("folder"),
        F.try_element_at(fields, F.lit(1)).try_cast("double").cast("int").alias("label"),
        F.transform(F.slice(fields, 2, WIDTH), lambda x: x.try_cast("double")).alias("features"),
    )


def incomplete_files(lines: DataFrame) -> DataFrame:
    """Files with at least one unusable line, and where the first one is."""
    bad = ~F.col("usable")
    return (
        with_usable(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(bad).cast("bigint").alias("bad_lines"),
            F.min(F.when(bad, F.col("line_id"))).alias("first_bad_line_id"),
        )
        .where(F.col("bad_lines") > 0)
    )
