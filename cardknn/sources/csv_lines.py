"""Raw comma-separated transaction lines: classify, parse, rewrite.

A landed file has one transaction per line with 31 fields: elapsed_s,
v1..v28, amount, label. Deliveries are dirty, so every line gets a status:

* ``blank``   - empty after trimming white space (skipped)
* ``header``  - its first field, trimmed, is ``elapsed_s`` (skipped)
* ``field_count`` - not exactly 31 fields (binary junk lands here)
* ``bad_number``  - one of fields 1-30 is not a finite decimal number
* ``bad_label``   - field 31 is not a finite whole number
* ``ok``      - a valid data line

Before the checks a trailing carriage return is dropped, and each field is
trimmed of spaces and stripped of one pair of enclosing double quotes. The
cleaned fields are computed once per line into an array column; the checks
and the parse then read that array. Everything runs as built-in JVM
expressions, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardknn.functions.numbers import is_decimal_number, is_whole

N_FIELDS = 31
HEADER_FIRST_FIELD = "elapsed_s"
STATUSES = ("blank", "header", "field_count", "bad_number", "bad_label", "ok")
REJECT_REASONS = ("field_count", "bad_number", "bad_label")
INT_MAX = 2147483647


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_text`` (no trailing CR), ``_raw`` (split) and ``_fields`` (cleaned)."""
    text = F.regexp_replace(F.col(line), r"\r\z", "")
    return (
        lines.withColumn("_text", text)
        .withColumn("_raw", F.split(F.col("_text"), ",", -1))
        .withColumn(
            "_fields",
            F.transform("_raw", lambda x: F.regexp_replace(F.trim(x), r'^"(.*)"\z', "$1")),
        )
    )


def _status() -> Column:
    fields = F.col("_fields")
    label_text = F.try_element_at(fields, F.lit(N_FIELDS))
    label_value = label_text.try_cast("double")
    numbers_ok = F.forall(F.slice(fields, 1, N_FIELDS - 1), is_decimal_number)
    label_ok = is_decimal_number(label_text) & is_whole(label_value) & (F.abs(label_value) <= F.lit(float(INT_MAX)))
    return (
        F.when(F.col("_text").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.trim(F.try_element_at(F.col("_raw"), F.lit(1))) == F.lit(HEADER_FIRST_FIELD), F.lit("header"))
        .when(F.size("_raw") != F.lit(N_FIELDS), F.lit("field_count"))
        .when(~F.coalesce(numbers_ok, F.lit(False)), F.lit("bad_number"))
        .when(~F.coalesce(label_ok, F.lit(False)), F.lit("bad_label"))
        .otherwise(F.lit("ok"))
    )


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status`` (and the helper columns ``_text``, ``_raw``, ``_fields``)."""
    return with_fields(lines, line).withColumn("status", _status())


def _features() -> Column:
    return F.transform(F.slice("_fields", 1, N_FIELDS - 1), lambda x: x.try_cast("double"))


def _label() -> Column:
    return F.try_element_at(F.col("_fields"), F.lit(N_FIELDS)).try_cast("double").cast("int")


def accepted_from(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid lines of a classified table."""
    return classified.where(F.col("status") == "ok").select(
        "file_name", "line_no", _features().alias("features"), _label().alias("label")
    )


def rejected_from(classified: DataFrame) -> DataFrame:
    """Rejected lines of a classified table, with the first rule they break."""
    return classified.where(F.col("status").isin(list(REJECT_REASONS))).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed rows: ``file_name, line_no, features, label``."""
    return accepted_from(classify_lines(lines))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-skipped invalid lines with the first rule they break."""
    return rejected_from(classify_lines(lines))


def ingest_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: total lines and counts per status."""
    s = F.col("status")
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(s == "header").cast("bigint").alias("header_lines"),
            F.count_if(s == "blank").cast("bigint").alias("blank_lines"),
            F.count_if(s == "ok").cast("bigint").alias("accepted_lines"),
            F.count_if(s == "field_count").cast("bigint").alias("field_count_lines"),
            F.count_if(s == "bad_number").cast("bigint").alias("bad_number_lines"),
            F.count_if(s == "bad_label").cast("bigint").alias("bad_label_lines"),
        )
    )


def label_first_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line``: valid lines with the label moved first.

    Fields keep their text (only trimmed and unquoted), so no number is
    reformatted.
    """
    fields = F.col("_fields")
    text = F.concat_ws(
        ",", F.try_element_at(fields, F.lit(N_FIELDS)), F.slice(fields, 1, N_FIELDS - 1)
    )
    return (
        classify_lines(lines)
        .where(F.col("status") == "ok")
        .select("file_name", "line_no", text.alias("line"))
    )
