"""The text operators applied to the tables of a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads whole
tables, stored as ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardknn.llm.decontaminate import find_leaks
from cardknn.llm.exact_dedup import DigestIndex, deduplicate
from cardknn.llm.folds import held_out
from cardknn.llm.languages import identify_languages, learn_languages
from cardknn.llm.licenses import scan_licenses
from cardknn.llm.line_dedup import remove_similar_lines
from cardknn.llm.near_dedup import near_duplicates
from cardknn.llm.packing import pack
from cardknn.llm.quality import score_quality
from cardknn.llm.repeats import remove_repeats
from cardknn.llm.simhash import similar_fingerprints
from cardknn.llm.workspace import Workspace
from cardknn.sources.tables import read_table


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and which one stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"), Workspace(spark, "near_duplicates"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark that each document contains."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark, Workspace(spark, "benchmark_leaks"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text, against a digest index that starts empty."""
    work = Workspace(spark, "exact_duplicates")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", f"{work.root}/index", buckets)
    return deduplicate(read_table(spark, data_dir, "documents"), index, work)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document tokenised, cut and placed in training sequences.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, data_dir, "documents")
    return pack(docs, Workspace(spark, "packed_documents"), os.environ["TOKENIZER_DIR"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long passages that an earlier one has."""
    return remove_repeats(read_table(spark, data_dir, "documents"), Workspace(spark, "repeats"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out to judge it."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    fold = held_out(5, 0)
    scored = score_quality(docs, labels.where(~fold), Workspace(spark, "document_quality"))
    return scored.select("doc_id", fold.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of every document; a third of the documents is held out to judge them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(3, 1))
    return identify_languages(docs, learn_languages(docs.where("NOT held_out")))


def documents_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has in the same or similar form."""
    return remove_similar_lines(read_table(spark, data_dir, "documents"), Workspace(spark, "similar_lines"))


def documents_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and its component of nearly equal ones."""
    return similar_fingerprints(read_table(spark, data_dir, "documents"), Workspace(spark, "fingerprints"))
