"""Exact duplicates against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
digest. A new delivery is reduced to one row per digest first, then a
sort-merge anti-join drops the digests that the index has (its side is
neither shuffled nor sorted again), and the rest is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardknn.llm.workspace import Workspace

#: Runs of white space, except a lone space, which stays as it is.
_WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text, its white space made single spaces.

    A NULL text counts as empty. Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _WHITE_SPACE, " ")
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))


class DigestIndex:
    """A table of known digests and the document that stays for each.

    ``location`` is a shared folder. An index that lies there already is
    opened with the buckets it was made with; ``buckets`` must then be the
    same. Choose it so that a bucket of the grown index fits a task.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, buckets: int):
        self.spark, self.name = spark, name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, prints: DataFrame) -> None:
        """Append the digests that are new, each with its smallest doc_id."""
        delivered = prints.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        delivered.join(self.rows().hint("merge"), "digest", "left_anti").write.insertInto(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, work: Workspace) -> DataFrame:
    """Add ``docs`` to the index and tell for every row which document stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document that
    stays for this text: one indexed earlier, or else the smallest doc_id),
    ``group_size`` (rows of this delivery with the text), ``kept`` and
    ``text_sha256``. Rows that repeat the staying doc_id and its text are
    kept alike; a NULL doc_id stays only if no other row has its text. An
    empty table gives no rows and leaves the index as it was.
    """
    prints = work.store(fingerprints(docs), "fingerprints")
    index.add(prints)
    sizes = prints.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = work.store(sizes.join(index.rows().hint("merge"), "digest"), "groups")
    return prints.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
