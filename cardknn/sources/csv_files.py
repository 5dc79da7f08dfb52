"""Reading landed comma-separated transaction files from a folder.

Two readers:

* ``read_landed_lines`` - every line of every file as
  ``line_id, file_name, line_no, line``, the layout the line rules of
  ``cardknn.sources.csv_lines`` classify. Files are read in splits like
  any text file, so one huge file spreads over many tasks; line numbers
  come from per-split line counts (see the function).
* ``read_transactions_csv`` - clean files straight into typed columns with
  the declared 31-field schema and FAILFAST, for feeds known to be clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardknn.schemas import CSV_FIELDS

# Most file splits whose line counts are broadcast to number the lines.
MAX_BROADCAST_SPLITS = 2_000_000


def read_landed_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """All lines of the files under ``folder`` (at any depth) matching ``pattern``.

    ``file_name`` is the path of the file relative to ``folder``. Lines end
    at ``\\n`` only, so a stray carriage return stays inside its line.

    Numbering without reading a file in one task: a split's lines reach
    their task in file order with consecutive ``monotonically_increasing_id``
    values, so a line's number is the count of lines in earlier splits of
    its file plus its offset from the first id of its split. The per-split
    counts are one small aggregate (one row per split), and a running sum
    over the splits of each file gives the offsets; the lines themselves are
    never shuffled.
    """
    raw = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern)
    rows = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    numbered = rows.join(splits, ["_path", "_block"])
    root = folder.rstrip("/")
    name = F.regexp_replace(F.col("_path"), r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "")
    line_no = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return numbered.select(
        F.xxhash64(name, line_no).alias("line_id"),
        name.alias("file_name"),
        line_no.alias("line_no"),
        "line",
    )


def _escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + c if c in special else c for c in text)


def transactions_csv_schema() -> T.StructType:
    """The 31 fields of a transaction line: 30 doubles, then the label."""
    fields = [T.StructField(c, T.DoubleType()) for c in CSV_FIELDS[:-1]]
    fields.append(T.StructField("label", T.DoubleType()))
    return T.StructType(fields)


def read_transactions_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Clean transaction files as typed rows; any malformed line is an error.

    The label is read as a number and must be whole (``1``, ``1.0`` and
    ``"1"`` all give 1); empty, NaN or infinite values are errors too.
    """
    raw = (
        spark.read.schema(transactions_csv_schema())
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )
    values = [F.col(c) for c in CSV_FIELDS]
    finite = F.forall(F.array(*values), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    whole = F.col("label") == F.floor("label")
    checked = F.when(finite & whole, F.lit(True)).otherwise(
        F.raise_error(F.lit(f"malformed transaction line in {path}"))
    )
    return raw.where(checked).select(*CSV_FIELDS[:-1], F.col("label").cast("int").alias("label"))
