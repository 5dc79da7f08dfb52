"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["card_txns", "txn_csv_lines", "stage_lines", "knn_runs", "embeddings", "events"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardknn-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cardknn-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.cardknn.output.dir", os.path.join(scratch, "outputs"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def rows_of(values, columns, places: int = 6):
    """Order-insensitive, rounded rows for comparing engines."""
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in values), key=repr)


def assert_same_as_sql(df, con, sql: str, places: int = 6):
    """The DataFrame and the SQL give the same rows (doubles to ``places``)."""
    cols = df.columns
    got = rows_of([r.asDict() for r in df.collect()], cols, places)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rows_of([dict(zip(names, r)) for r in rel.fetchall()], cols, places)
    assert len(got) == len(want)
    assert got == want
