"""Documents in flat files of token ids, found by their end-of-document id.

Such files hold ids of fixed width and nothing else. They are read in blocks
of bounded size, each searched for the end id at once. A document may begin
blocks before it ends; a scan over the last end of each block, in file order,
tells every block where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardknn.llm.workspace import Workspace

BLOCK_TOKENS = 4_000_000


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme in ("s3a", "s3n"):  # Hadoop's names for it
        scheme, uri = "s3", f"s3:{path}"
    return fs.FileSystem.from_uri(f"{scheme}://{path}" if scheme == "file" and not path.startswith("//") else uri)


def _search(dtype: str, end_id: int):
    width = np.dtype(dtype).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first, last in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at((last - first) * width, first * width), dtype=dtype)
                ends = first + np.flatnonzero(ids == end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([first]), pa.array([last]), pa.array([ends], pa.list_(pa.int64()))],
                    ["file", "first", "last", "ends"],
                )

    return run


def count_tokens(spark: SparkSession, folder: str, dtype: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Find every document in the token files of ``folder`` and count its tokens.

    ``dtype`` is the NumPy type of the ids, such as ``<u2``. Tasks open the
    files by PyArrow, from any store that it and the session share. Returns
    ``file``, ``start`` (ids before the document), ``n_tokens`` (without the
    end id) and ``ended``, false for ids behind the last end id. Two end ids
    in a row enclose a document of no tokens; an empty file has none. Bytes
    behind the last whole id are ignored.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("ids"))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("ids") - 1, F.lit(block_tokens).cast("long")))
    blocks = files.where("ids > 0").select("path", "ids", first.alias("first"))
    blocks = blocks.select("path", "first", F.least(F.col("first") + block_tokens, "ids").alias("last"), "ids")
    spread = blocks.select("path", "first", "last").repartition(spark.sparkContext.defaultParallelism * 4, "path", "first")
    found = spread.mapInArrow(_search(dtype, end_id), "file string, first long, last long, ends array<long>")

    found = Workspace(spark, "token_scan").store(found, "blocks")

    # The scan has one small row per block; the blocks' own ends stay where they are.
    last = found.select("file", "first", "last", F.array_max("ends").alias("last_end"))
    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max("last_end").over(earlier), F.lit(-1).cast("long")).alias("before")
    scanned = last.select("file", "first", before, F.max("last").over(Window.partitionBy("file")).alias("size"))
    stitched = found.join(scanned, ["file", "first"])
    # What follows the last end id of a file is a document without an end.
    tail = F.coalesce(F.array_max("ends"), "before") < F.col("size") - 1
    closed = F.when((F.col("last") == F.col("size")) & tail, F.array_append("ends", F.col("size"))).otherwise(F.col("ends"))
    stitched = stitched.select("file", "size", "before", closed.alias("ends"))
    begins = F.concat(F.array("before"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    documents = stitched.where(F.size("ends") > 0).select("file", "size", F.explode(F.arrays_zip(begins.alias("b"), F.col("ends").alias("e"))).alias("d"))
    return documents.select(
        "file",
        (F.col("d.b") + 1).alias("start"),
        (F.col("d.e") - F.col("d.b") - 1).alias("n_tokens"),
        (F.col("d.e") < F.col("size")).alias("ended"),
    )
